"""Check that queries with exact results match their reference SQL."""

import pytest
from footfall.plans.quality import queries as quality
from footfall.sqltext import load_sql
from tests.comparing import assert_same_result, run_sql
from tests.made_up import make_hit, write_snapshot


def test_parses_utm_tags_from_edge_case_urls(spark, tmp_path):
    # Synthetic query strings mapped to their expected utm_source.
    sources = {
        "a=1&UTM_Source&utm_SOURCE=+Mail%2B+&utm_source=b#c": "mail+",
        "utm_source=%D0%A7%2541=?": "Ч%41=?",
        "utm_source=%41%FF+%EF%BF%BD": "%41%ff %ef%bf%bd",
        "utm_source=%41%EF%BF%BD": "a\N{REPLACEMENT CHARACTER}",
        "utm_source=%41%-0": "%41%-0",
        "utm_source=&utm_source=b": None,
        "xutm_source=a?utm_source=b#&utm_source=c": None,
    }
    rows = [make_hit(url=f"/?{query}") for query in sources]
    rows += [
        rows[0] | make_hit(loaded=9, url=rows[0]["url"], utm_source=tag)
        for tag in ("mail+", "x")
    ]
    data_dir = write_snapshot(tmp_path, silver_hits=rows)
    mismatches_df = quality.url_tag_mismatches(spark, data_dir)
    assert_same_result(
        mismatches_df, run_sql(data_dir, load_sql("tags_against_addresses"))
    )
    assert {(row.url_value, row.corrected) for row in mismatches_df.collect()} == {
        (source, source == "mail+") for source in sources.values() if source
    }
