"""Checks of stored UTM tags against the URL, to detect tags the tracker dropped or changed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.measures import is_entry
from footfall.functions.text import (
    decode_form_value,
    normalize_text,
    extract_url_parameter,
)
from footfall.operators.groups import unpivot_values
from footfall.schemas import VIEW_KEY

UTM_TAGS = ("utm_source", "utm_medium", "utm_campaign", "utm_content", "utm_term")


def url_tag_mismatches(silver: DataFrame) -> DataFrame:
    """Return stored UTM tags that differ from the URL, across all versions of each entry hit.

    ``corrected`` indicates whether the latest version of the view has the correct tag. Only entry
    hits with a tagged URL are shuffled, and their duplicates are combined before the shuffle.
    """
    tags = {
        tag: F.struct(
            F.col(tag).alias("stored"),
            extract_url_parameter("url", tag).alias("written"),
        )
        for tag in UTM_TAGS
    }
    stored_value = F.col("stored_value")
    url_value = F.col("url_value")
    tag_window = Window.partitionBy(*VIEW_KEY, "tag_name")
    last_correct_version = F.max(
        F.when(stored_value == url_value, F.col("version"))
    ).over(tag_window)
    return (
        silver.filter(is_entry() & F.col("url").rlike("(?i)[?&]utm_"))
        .select(*VIEW_KEY, "_processed_time", unpivot_values(tags, "tag_name", "tag"))
        .withColumn(
            "url_value", normalize_text(decode_form_value(F.col("tag.written")))
        )
        .filter(url_value != "")
        .groupBy(
            *VIEW_KEY, "tag_name", F.col("tag.stored").alias("stored_value"), url_value
        )
        .agg(F.max("_processed_time").alias("version"))
        .withColumn(
            "kind", F.when(stored_value == "", "missing").otherwise("different")
        )
        .withColumn(
            "corrected",
            last_correct_version.eqNullSafe(F.max("version").over(tag_window)),
        )
        .filter(stored_value != url_value)
        .drop("version")
    )
