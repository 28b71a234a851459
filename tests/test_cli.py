import pytest

from footfall.cli import main
from tests.comparing import to_sorted_rows
from tests.made_up import make_hit, write_landing_file


@pytest.fixture
def footfall(spark, warehouse):
    """Provide a function that runs a CLI command on the test warehouse and returns its exit code."""
    return lambda command, *args: main(
        [command, str(warehouse.location), *map(str, args)], spark
    )


def test_live_table_processes_new_loads_and_ignores_compaction(
    spark, footfall, landing, tmp_path
):
    write_landing_file(landing.location, "a.parquet", [make_hit(0), make_hit(3600)])
    assert footfall("ingest", landing.location) == footfall("follow", "visits") == 0
    write_landing_file(landing.location, "b.parquet", [make_hit(1800)])
    assert footfall("ingest", landing.location) == footfall("compact") == 0
    footfall("follow", "visits", "--output", tmp_path / "visits")
    assert to_sorted_rows(
        spark.read.parquet(str(tmp_path / "visits")).select("views")
    ) == [(3,)]
