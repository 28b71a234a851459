"""Warehouse tables and their layouts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import schemas
from footfall.operators.groups import union_all
from footfall.sources.locations import Location
from footfall.sources.tables import TableLayout, Table

RAW_LAYOUT = TableLayout(
    schemas.BRONZE, "event_date", sort_by=("event_date", "user_id")
)
SILVER_LAYOUT = TableLayout(schemas.SILVER, "event_date", sort_by=schemas.VIEW_KEY)
MART_LAYOUT = TableLayout(
    schemas.MARKETING_MART, "event_date", sort_by=("event_date", "utm_source")
)
AUDIT_LAYOUT = TableLayout(schemas.AUDIT_LOG)

# The load timestamp column of each layer.
LOAD_TIME_COLUMNS = {
    "bronze": "_ingestion_time",
    "silver": "_processed_time",
    "quarantine": "_ingestion_time",
}
EXPIRING_LAYERS = ("silver", "quarantine")


def union_layers(**layers: DataFrame) -> DataFrame:
    """Union the given layers, adding the ``layer`` name and ``loaded_at`` timestamp."""
    labelled_dfs = [
        df.withColumns(
            {"layer": F.lit(name), "loaded_at": F.col(LOAD_TIME_COLUMNS[name])}
        )
        for name, df in layers.items()
    ]
    return union_all(*labelled_dfs)


class Warehouse:
    """Warehouse tables: raw hits in bronze, cleaned valid hits in silver, rejects in quarantine."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self.location = Location(spark, path)
        self.bronze = Table(self.location / "bronze", RAW_LAYOUT)
        self.silver = Table(self.location / "silver", SILVER_LAYOUT)
        self.quarantine = Table(self.location / "quarantine", RAW_LAYOUT)
        self.audit_log = Table(self.location / "audit_log", AUDIT_LAYOUT)
        self.marketing_mart = Table(self.location / "marketing_mart", MART_LAYOUT)

    @property
    def layers(self) -> dict[str, Table]:
        """The three hit tables, by name."""
        return {
            "bronze": self.bronze,
            "silver": self.silver,
            "quarantine": self.quarantine,
        }

    @property
    def tables(self) -> dict[str, Table]:
        """All tables, by name."""
        return {
            **self.layers,
            "audit_log": self.audit_log,
            "marketing_mart": self.marketing_mart,
        }

    def all_hits(self) -> DataFrame:
        """Return all three layers combined by :func:`union_layers`."""
        return union_layers(
            **{name: table.read() for name, table in self.layers.items()}
        )

    def setup(self) -> None:
        """Create missing tables and truncate bronze; other tables keep their rows."""
        for table in self.tables.values():
            table.create()
        self.bronze.truncate()
