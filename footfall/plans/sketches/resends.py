"""Detection of already loaded page-view ids in pending landing files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators import bloom
from footfall.sources.locations import Location
from footfall.sources.tables import TableLayout, Table


class LoadedIdFilter:
    """A persisted Bloom filter of silver's page-view ids, using about two bytes per id."""

    def __init__(self, location: Location):
        self.table = Table(location, TableLayout(bloom.SCHEMA, sort_by=("block",)))

    def rebuild(self, silver: DataFrame) -> None:
        (num_ids,) = silver.agg(F.approx_count_distinct("watch_id")).first()
        num_blocks = bloom.required_block_count(num_ids)
        self.table.replace(
            bloom.build(silver, "watch_id", num_blocks), marks={"blocks": num_blocks}
        )

    def screen(self, hits: DataFrame) -> DataFrame:
        """Count distinct ids and possibly loaded ids per ``file_name``, with no false negatives."""
        ids = hits.select("file_name", "watch_id").distinct()
        has_id = F.col("watch_id") != 0
        return (
            bloom.probe(
                ids, "watch_id", self.table.read(), self.table.mark("blocks", 1)
            )
            .groupBy("file_name")
            .agg(
                F.count_if(has_id).alias("ids"),
                F.count_if(has_id & F.col("maybe_known")).alias("maybe_loaded"),
            )
        )
