"""Paths on any Hadoop file system: local disk, HDFS or an object store."""

from __future__ import annotations

import re
import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A file or folder. Handles paths and small metadata files; row I/O goes through Spark."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(f"{self.path}/")

    @cached_property
    def file_system(self):
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def literal(self) -> str:
        """The path with glob characters escaped for Spark readers."""
        return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", self.path)

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    @property
    def absolute(self) -> str:
        """The absolute path, without scheme or host."""
        return self.file_system.makeQualified(self.hadoop_path).toUri().getPath()

    def relation(self, file_format: str, pattern: str = "") -> str:
        """Return a Spark SQL relation for this path, optionally filtered by a glob pattern."""
        path = f"{self.literal}/{pattern}" if pattern else self.literal
        return f"{file_format}.`{path.replace('`', '``')}`"

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def is_folder(self) -> bool:
        return self.file_system.getFileStatus(self.hadoop_path).isDirectory()

    def state(self) -> tuple[int, int]:
        """Return the size and modification time."""
        status = self.file_system.getFileStatus(self.hadoop_path)
        return status.getLen(), status.getModificationTime()

    def entries(self) -> dict[str, bool]:
        """Map each entry name to whether it is a folder; empty if this path does not exist."""
        if not self.exists():
            return {}
        listing = self.file_system.listStatus(self.hadoop_path)
        return {status.getPath().getName(): status.isDirectory() for status in listing}

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def move_to(self, target: Location) -> None:
        """Rename within one file system. An existing target is never overwritten."""
        if target.exists():
            raise FileExistsError(target.path)
        self.file_system.mkdirs(target.hadoop_path.getParent())
        fs = self.file_system
        if ":" in self.name + target.name and fs.getScheme() == "file":
            # On local disk, Hadoop cannot build the checksum file path for a name with a colon.
            fs = fs.getRawFileSystem()
        if not fs.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"could not move {self} to {target}")

    def read_text(self) -> str:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically; fail if it already exists."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self.file_system.create(temp_file.hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)
