"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.groups import unique_column_name


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing null with '' and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def content_hash(content: Column) -> Column:
    """Return a 16-byte hash of the content, used as a join key to match exact duplicates."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def single_eval_udf(udf: Callable[..., Column]) -> Callable[..., Column]:
    """Mark an expensive UDF nondeterministic so a filter on its result does not re-evaluate it."""
    return udf.asNondeterministic()


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into columns, replacing existing columns with the same names."""
    temp_column = unique_column_name("fields", df)
    df = df.withColumn(temp_column, struct)
    fields = df.schema[temp_column].dataType.names
    return df.withColumns({field: F.col(temp_column)[field] for field in fields}).drop(
        temp_column
    )
