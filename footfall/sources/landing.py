"""The landing folder for incoming hit files."""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.concurrency import map_in_parallel
from footfall.operators.conform import (
    BAD_VALUE_MESSAGE,
    SchemaMismatch,
    validate_source_schema,
)
from footfall.sources.literals import create_literal_df
from footfall.sources.locations import Location
from footfall.sources.scratch import new_scratch_folder

SUFFIX = ".parquet"
SPARK_ERRORS = (PySparkException, Py4JJavaError)
# The directory where Hadoop writers stage in-progress files.
_TEMPORARY_DIR = "_temporary"
# Small row groups let Spark split a single-file load across several tasks.
_ROW_GROUP_BYTES = 2 * 1024 * 1024

# Spark skips names starting with "_" or ".", and Hadoop parses a colon as a URI scheme separator.
_UNREADABLE_NAME_PATTERN = re.compile("^[_.]|:")
_ALIAS_PREFIX = "loading~"

# Error patterns that indicate bad file content, mapped to the rejection status. Any other read
# failure may be a storage outage, so it does not reject the file.
_FILE_ERROR_STATUSES = {
    rf"\[USER_RAISED_EXCEPTION\] {BAD_VALUE_MESSAGE}": "bad_value",
    "PARQUET_COLUMN_DATA_TYPE_MISMATCH|PARQUET_TYPE_": "wrong_type",
    "is not a Parquet file|corrupted file|can not read class org.apache.parquet": "unreadable",
    # Parquet checks footer length before the magic number; truncated files end in arbitrary bytes.
    "footer is too large": "unreadable",
    r"\.parquet\.[\w.]*Exception|could not decompress|FAILED_TO_UNCOMPRESS": "unreadable",
    "(?s)FAILED_READ_FILE.*(Checksum|Zstd|Zip|OutOfBounds|NegativeArraySize)(IO)?Exception": (
        "unreadable"
    ),
}


@dataclass(frozen=True)
class ValidFile:
    """A landing file whose Parquet footer declares all source columns."""

    file_name: str
    schema: StructType


@dataclass(frozen=True)
class RejectedFile:
    """A landing file that cannot be loaded and is left in place."""

    file_name: str
    status: str
    detail: str


def classify_file_error(error: Exception) -> str | None:
    """Return the rejection status for an error caused by file content, otherwise None."""
    message = str(error)
    return next(
        (
            status
            for pattern, status in _FILE_ERROR_STATUSES.items()
            if re.search(pattern, message)
        ),
        None,
    )


class LandingFolder:
    """A folder of pending '.parquet' files, each identified by its relative path.

    A directory with that suffix, as written by Spark, counts as one file. Loaded files are never
    deleted; they move to an archive on the same file system. The archive defaults to
    ``<path>_archive``, or to the ``_archive`` subfolder if ``path`` is a bucket root.

    A file whose name Spark cannot read is renamed in place for loading and archived under that
    alias. Its original name is used everywhere else.
    """

    def __init__(
        self, spark: SparkSession, path: object, archive: object | None = None
    ):
        self.spark = spark
        self.location = Location(spark, path)
        archive_suffix = "/_archive" if self.location.absolute == "/" else "_archive"
        self.archive_location = Location(
            spark, archive or f"{self.location}{archive_suffix}"
        )
        self._schemas: dict[str, StructType] = {}

    def waiting(self, limit: int | None = None) -> list[str]:
        """List pending file names recursively in code-point order, up to an optional limit."""
        return list(
            islice(self._walk(self.location, "", self.archive_location.absolute), limit)
        )

    def _walk(self, folder: Location, prefix: str, archive: str) -> Iterator[str]:
        """Yield pending file names in sorted order, listing subfolders lazily."""
        entry_names = set()
        for name, is_folder in folder.entries().items():
            if name.endswith(SUFFIX):
                if not is_folder or _list_part_files(folder / name):
                    entry_names.add(_get_original_name(name))
            elif (
                is_folder
                and name != _TEMPORARY_DIR
                and (folder / name).absolute != archive
            ):
                entry_names.add(f"{name}/")
        for name in sorted(entry_names):
            if name.endswith("/"):
                yield from self._walk(folder / name, prefix + name, archive)
            else:
                yield prefix + name

    def state_of(self, name: str) -> tuple[int, int] | None:
        """Return a file's size and modification time to detect re-uploads, or None if missing."""
        file = self.location / name
        return file.state() if file.exists() else None

    def check(self, names: Sequence[str]) -> list[ValidFile | RejectedFile]:
        """Validate each file's footer schema, ignoring extra columns and column order."""
        return map_in_parallel(self.spark, self._check_one, names)

    def _check_one(self, name: str) -> ValidFile | RejectedFile:
        file = self.location / _get_readable_name(name)
        if _get_readable_name(name) != name and not file.exists():
            (self.location / name).move_to(file)
        try:
            part_files = (
                [file / part for part in _list_part_files(file)]
                if file.is_folder()
                else [file]
            )
            schemas = {
                validate_source_schema(self._schema_of(part)) for part in part_files
            }
        except SchemaMismatch as mismatch:
            return RejectedFile(name, mismatch.status, str(mismatch))
        except SPARK_ERRORS as error:
            if not (status := classify_file_error(error)):
                raise
            return RejectedFile(name, status, "the file has no readable Parquet footer")
        if len(schemas) > 1:
            return RejectedFile(
                name, "wrong_type", "its parts differ in their column types"
            )
        return ValidFile(name, *schemas)

    def _schema_of(self, file: Location) -> StructType:
        """Return a file's schema from its footer; only uncached schemas trigger a Spark job."""
        reader = getattr(self.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        footer = reader.readFooter(
            self.spark._jsc.hadoopConfiguration(), file.hadoop_path
        )
        parquet_schema = footer.getFileMetaData().getSchema().toString()
        if parquet_schema not in self._schemas:
            self._schemas[parquet_schema] = self.spark.read.parquet(file.literal).schema
        return self._schemas[parquet_schema]

    def scan_hits(self, files: Sequence[ValidFile]) -> list[DataFrame]:
        """Read the source columns plus ``file_name``, with one scan per distinct schema."""
        paths_by_schema: dict[StructType, list[str]] = {}
        for file in files:
            path = self.location / _get_readable_name(file.file_name)
            paths_by_schema.setdefault(file.schema, []).append(path.literal)
        scans = [
            self.spark.read.schema(schema)
            .option("ignoreCorruptFiles", False)
            .parquet(*paths)
            for schema, paths in paths_by_schema.items()
        ]
        names = [file.file_name for file in files]
        original_names = F.map_from_arrays(
            F.lit(list(map(_get_readable_name, names))), F.lit(names)
        )
        return [
            scan.withColumn("file_name", original_names[self._file_name()])
            for scan in scans
        ]

    def _file_name(self) -> Column:
        """Return the relative path of a row's source file, or of its folder for a part file."""
        encoded_path = F.regexp_replace("_metadata.file_path", "^[^:/]+:(//[^/]*)?", "")
        path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
        relative_path = F.substr(
            path, F.lit(len(self.location.absolute.rstrip("/")) + 2)
        )
        return F.regexp_extract(relative_path, r"(?s)^.*?\.parquet(?=/|\z)", 0)

    def archive(self, name: str, run_id: str) -> None:
        """Move a loaded file to ``<archive>/<run id>/<name>``. Idempotent within a run."""
        file = self.location / _get_readable_name(name)
        target = self.archive_location / run_id / _get_readable_name(name)
        if not target.exists() and file.exists():
            file.move_to(target)

    def put_back(self, name: str) -> None:
        """Restore a rejected file's original name, or archive it if a newer file has that name."""
        if _get_readable_name(name) == name:
            return
        if (self.location / name).exists():
            self.archive(name, f"refused_{uuid.uuid4().hex}")
        else:
            (self.location / _get_readable_name(name)).move_to(self.location / name)

    def deliver(self, df: DataFrame, target_names: Mapping[str, str]) -> None:
        """Write the rows of each ``file_name`` in ``target_names`` to its mapped landing file.

        A name with no rows produces an empty file. Output too large for one task becomes a folder
        of part files. Files are staged first and published only once complete.
        """
        if unsafe_names := [
            name for name in target_names.values() if ".." in name.split("/")
        ]:
            raise ValueError(
                f"file names lead out of the landing folder: {unsafe_names}"
            )
        self.location.make_folder()
        if not target_names:
            return
        staging = new_scratch_folder(self.spark, "delivery")
        file_numbers_df = create_literal_df(
            self.spark, enumerate(target_names), "number int, file_name string"
        )
        numbered_df = df.join(file_numbers_df, "file_name").drop("file_name")
        writer = numbered_df.hint("rebalance", "number").write.partitionBy("number")
        writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(staging.path)

        def publish_file(entry: tuple[int, str]) -> None:
            file_number, name = entry
            folder = staging / f"number={file_number}"
            if not folder.exists():
                numbered_df.drop("number").limit(0).write.parquet(folder.path)
            part_files = _list_part_files(folder)
            (folder / part_files[0] if len(part_files) == 1 else folder).move_to(
                self.location / name
            )

        map_in_parallel(self.spark, publish_file, enumerate(target_names.values()))


def _list_part_files(folder: Location) -> list[str]:
    return [name for name in folder.entries() if name.endswith(SUFFIX)]


def _get_readable_name(name: str) -> str:
    """Return the file name unchanged if Spark can read it, otherwise a readable alias."""
    folder, separator, basename = name.rpartition("/")
    if not _UNREADABLE_NAME_PATTERN.search(basename):
        return name
    return (
        folder
        + separator
        + _ALIAS_PREFIX
        + basename.replace("%", "%25").replace(":", "%3A")
    )


def _get_original_name(stored_name: str) -> str:
    name = unquote(stored_name.removeprefix(_ALIAS_PREFIX))
    return name if _get_readable_name(name) == stored_name else stored_name
