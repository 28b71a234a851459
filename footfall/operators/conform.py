"""Validate source rows and conform them to the bronze schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from footfall.schemas import HIT_COLUMNS, UNSIGNED_IDS, HitColumn

# Source system recorded when a load does not specify one.
DEFAULT_SOURCE_SYSTEM = "MinIO S3"
BAD_VALUE_MESSAGE = "A sent value does not fit its column"

# Source types that can be converted to each target type.
_NUMERIC_TYPES = (IntegralType, DecimalType, BooleanType)
_COMPATIBLE_SOURCE_TYPES = {
    StringType: (StringType, BinaryType),
    DateType: (DateType, IntegralType),
    TimestampType: (TimestampType, TimestampNTZType, IntegralType),
}
# Default that replaces null for each type; numeric types use 0.
_EMPTY_VALUES = {
    StringType: "''",
    DateType: "DATE'1970-01-01'",
    TimestampType: "timestamp_seconds(0)",
    ArrayType: "array()",
}


class SchemaMismatch(ValueError):
    """Raised when a source column is missing or has an incompatible type."""

    def __init__(self, status: str, columns: list[str]):
        super().__init__(f"{status.replace('_', ' ')}: {', '.join(columns)}")
        self.status = status


def validate_source_schema(schema: StructType) -> StructType:
    """Return the required source columns in table order, or raise :class:`SchemaMismatch`."""
    types = {field.name: field.dataType for field in schema}
    if missing := [c.sent_as for c in HIT_COLUMNS if c.sent_as not in types]:
        raise SchemaMismatch("missing_column", missing)
    if incompatible := [
        c.sent_as for c in HIT_COLUMNS if not _is_convertible(types[c.sent_as], c.type)
    ]:
        raise SchemaMismatch("wrong_type", incompatible)
    return StructType([StructField(c.sent_as, types[c.sent_as]) for c in HIT_COLUMNS])


def conform(source_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Rename and cast source columns to the bronze schema, replacing nulls with type defaults.

    Other columns are dropped unless listed in ``passthrough_cols``. A value that does not fit its
    type fails the job, regardless of ANSI mode. Prices are not rescaled: 1999 becomes 1999.00.
    """
    schema = validate_source_schema(source_df.schema)
    columns = [
        f"{_conversion_sql(c.sent_as, schema[c.sent_as].dataType, c.type, c)} AS {c.name}"
        for c in HIT_COLUMNS
    ]
    return source_df.selectExpr(*columns, *passthrough_cols)


def add_load_metadata(
    hits: DataFrame, ingestion_time: Column, source_system: str = DEFAULT_SOURCE_SYSTEM
) -> DataFrame:
    """Add the bronze ingestion time and source system columns to conformed rows."""
    return hits.withColumns(
        {"_ingestion_time": ingestion_time, "_source_system": F.lit(source_system)}
    )


def empty_value_sql(data_type: DataType) -> str:
    """Return SQL for the default that replaces null in a type: 0, '', [] or the epoch."""
    return (
        f"CAST({_EMPTY_VALUES.get(type(data_type), 0)} AS {data_type.simpleString()})"
    )


def _is_convertible(source_type: DataType, target_type: DataType) -> bool:
    if isinstance(target_type, ArrayType):
        return isinstance(source_type, ArrayType) and _is_convertible(
            source_type.elementType, target_type.elementType
        )
    return isinstance(
        source_type, _COMPATIBLE_SOURCE_TYPES.get(type(target_type), _NUMERIC_TYPES)
    )


def _conversion_sql(
    expr: str, source_type: DataType, target_type: DataType, column: HitColumn
) -> str:
    """Return SQL that converts ``expr`` to a non-null value of the target type."""
    if isinstance(target_type, ArrayType):
        item_sql = _conversion_sql(
            "item", source_type.elementType, target_type.elementType, column
        )
        expr = f"transform({expr}, item -> {item_sql})"
    elif source_type != target_type:
        cast_sql = f"try_cast({_pre_cast_sql(expr, source_type, target_type, column)} AS {target_type.simpleString()})"
        error_sql = (
            f"raise_error('{BAD_VALUE_MESSAGE} {column.sent_as}: ' || string({expr}))"
        )
        expr = f"if({expr} IS NULL, NULL, coalesce({cast_sql}, {error_sql}))"
    return f"coalesce({expr}, {empty_value_sql(target_type)})"


def _pre_cast_sql(
    expr: str, source_type: DataType, target_type: DataType, column: HitColumn
) -> str:
    """Interpret NTZ timestamps as UTC, integer dates as epoch days and unsigned ids as int64."""
    if isinstance(source_type, TimestampNTZType):
        return f"string({expr}) || 'Z'"
    if isinstance(target_type, DateType):
        return f"date_from_unix_date(try_cast({expr} AS INT))"
    if isinstance(source_type, DecimalType) and column.name in UNSIGNED_IDS:
        return f"if({expr} BETWEEN {2**63} AND {2**64 - 1}, {expr} - {2**64}, {expr})"
    return expr
