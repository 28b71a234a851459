"""Snapshots of the warehouse and pending landing files, exported as one Parquet dataset per table.

Reports read a snapshot in place. Jobs that write run against a scratch copy, so the snapshot is
never modified. A live warehouse folder can be used instead of a snapshot for the three layers and
the load runs.
"""

from pyspark.sql import DataFrame, SparkSession

from footfall.concurrency import map_in_parallel
from footfall.sources.landing import SUFFIX, LandingFolder
from footfall.sources.locations import Location
from footfall.sources.scratch import new_scratch_folder
from footfall.sources.warehouse import Warehouse

TABLES = (
    "landing_hits",
    "landing_files",
    "bronze_hits",
    "silver_hits",
    "quarantine_hits",
    "load_runs",
    "ad_spend",
    "erasure_requests",
)


class Snapshot:
    """Read-only access to the tables in a snapshot folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.location = Location(spark, data_dir)
        self._live = Warehouse(spark, data_dir)

    def _path(self, table: str) -> str:
        return (self.location / f"{table}.parquet").literal

    def relation(self, layer: str) -> str:
        """Return a SQL relation for a layer, so views over it include rows appended later."""
        table = self._live.layers[layer]
        if table.exists():
            return f"({table.query()})"
        return (self.location / f"{layer}_hits.parquet").relation("parquet")

    def layer(self, name: str) -> DataFrame:
        """Read the 'bronze', 'silver' or 'quarantine' layer."""
        table = self._live.layers[name]
        if table.exists():
            return table.read()
        return self.spark.read.schema(table.layout.schema).parquet(
            self._path(f"{name}_hits")
        )

    @property
    def landing_hits(self) -> DataFrame:
        """The raw rows of the pending files, each with its ``file_name``."""
        return self.spark.read.parquet(self._path("landing_hits"))

    @property
    def landing_files(self) -> DataFrame:
        """The landing folder listing: ``file_name`` and ``uploaded_at``."""
        return self.spark.read.parquet(self._path("landing_files"))

    @property
    def bronze(self) -> DataFrame:
        return self.layer("bronze")

    @property
    def silver(self) -> DataFrame:
        return self.layer("silver")

    @property
    def quarantine(self) -> DataFrame:
        return self.layer("quarantine")

    @property
    def load_runs(self) -> DataFrame:
        """Load history: ``run_id``, ``file_name``, ``started_at`` and ``audited_at``."""
        if self._live.audit_log.exists():
            timestamp_exprs = "processed_at AS started_at", "processed_at AS audited_at"
            return self._live.audit_log.read().selectExpr(
                "run_id", "file_name", *timestamp_exprs
            )
        return self.spark.read.parquet(self._path("load_runs"))

    @property
    def ad_spend(self) -> DataFrame:
        """Billing lines: ``event_date``, ``utm_source``, ``utm_campaign`` and ``cost``."""
        return self.spark.read.parquet(self._path("ad_spend"))

    @property
    def erasure_requests(self) -> DataFrame:
        """Data deletion requests by ``user_id``."""
        return self.spark.read.parquet(self._path("erasure_requests"))

    def restore_warehouse(self, *layers: str) -> Warehouse:
        """Create a scratch warehouse containing copies of only the given layers."""
        warehouse = Warehouse(self.spark, new_scratch_folder(self.spark, "warehouse"))

        def copy_layer(layer: str) -> None:
            warehouse.layers[layer].append(self.layer(layer), rebalance=False)

        map_in_parallel(self.spark, copy_layer, layers)
        return warehouse

    def restore_landing(self) -> LandingFolder:
        """Create a scratch landing folder with every listed file under its original name."""
        landing = LandingFolder(self.spark, new_scratch_folder(self.spark, "landing"))
        landing.deliver(
            self.landing_hits,
            {name: name for name in _collect_file_names(self.landing_files)},
        )
        return landing

    def numbered_files(self) -> dict[str, str]:
        """Map each non-empty file's name to a numbered Parquet name, preserving sort order."""
        names = _collect_file_names(self.landing_hits)
        return {
            name: f"{number:08d}{SUFFIX}" for number, name in enumerate(names, start=1)
        }


def _collect_file_names(df: DataFrame) -> list[str]:
    return sorted(name for (name,) in df.select("file_name").distinct().collect())
