"""Create small DataFrames from Python literals."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_or_ddl: StructType | str
) -> DataFrame:
    """Create a DataFrame with the given schema, using Arrow so no Python worker is needed."""
    schema = (
        StructType.fromDDL(schema_or_ddl)
        if isinstance(schema_or_ddl, str)
        else schema_or_ddl
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
