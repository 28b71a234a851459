"""Test data builders for hits. All IDs, URLs, orders and malformed text are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from footfall.schemas import BRONZE, HIT_COLUMNS, LANDING, SILVER

START = datetime(2024, 2, 1, tzinfo=UTC)
DAY = 86_400

_TEXT, _TIME = StringType(), TimestampType()
_SCHEMAS = {
    "landing_hits": StructType([StructField("file_name", _TEXT), *LANDING]),
    "landing_files": StructType().add("file_name", _TEXT).add("uploaded_at", _TIME),
    "bronze_hits": BRONZE,
    "silver_hits": SILVER,
    "quarantine_hits": BRONZE,
    "load_runs": StructType(
        [StructField(name, _TEXT) for name in ("run_id", "file_name")]
        + [StructField(name, _TIME) for name in ("started_at", "audited_at")]
    ),
    "ad_spend": StructType(
        [SILVER[c] for c in ("event_date", "utm_source", "utm_campaign")]
    ).add("cost", DecimalType(18, 2)),
    "erasure_requests": StructType().add("user_id", LongType()),
}


def at(seconds: int) -> datetime:
    return START + timedelta(seconds=seconds)


def make_hit(second: int = 0, loaded: int = 0, **overrides) -> dict:
    """Build a valid desktop hit and apply overrides. Event and load times are seconds after ``START``."""
    event_time = overrides.get("event_time") or at(second)
    defaults = {
        column.name: "" if column.type == _TEXT else 0 for column in HIT_COLUMNS
    }
    return defaults | {
        "event_date": event_time.date(),
        "event_time": event_time,
        "watch_id": 1_000_000_000 + second,
        "user_id": 7,
        "region_id": 1,
        "resolution_width": 1280,
        "resolution_height": 720,
        "url": "https://shop.example/",
        "url_domain": "shop.example",
        "is_not_bounce": 1,
        "goals_reached": [],
        "_ingestion_time": at(loaded),
        "_processed_time": at(loaded),
        "_source_system": "test",
        **overrides,
    }


def to_landing_row(row: dict) -> dict:
    """Map a hit's column names to the landing schema."""
    return {"file_name": row.get("file_name")} | {
        c.sent_as: row[c.name] for c in HIT_COLUMNS
    }


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_silver_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, SILVER))


def make_bronze_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, BRONZE))


def make_landing_table(rows: list[dict]) -> pa.Table:
    return make_arrow_table([to_landing_row(row) for row in rows], LANDING)


def write_landing_file(folder: object, name: str, rows: list[dict] | pa.Table) -> Path:
    """Write hits to a single Parquet file in the landing folder."""
    path = Path(str(folder), name)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_landing_table(rows) if isinstance(rows, list) else rows, path)
    return path


def write_snapshot(folder: Path, **tables: list[dict]) -> str:
    """Write a Parquet snapshot of all tables. Omitted tables are written empty."""
    for name, schema in _SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


_URLS = [
    "https://shop.example/",
    "https://shop.example/?from=mail",
    "http://WWW.Shop.example",
    "https://shop.example/tea/item-1",
    "https://shop.example/tea/item-1#reviews",
    "https://shop.example/tea/item-2",
    "//guest@www.www.shop.example:8080/cart",
    "shop.example\n",
    "https://магазин.example/чай",
    "?only=query",
    " ",
    "/\N{REPLACEMENT CHARACTER}",
    "/\N{TEACUP WITHOUT HANDLE}",
]
_TAGS = ["", "", "mail", "Mail ", "mail\t", "ЧАЙ", "чай", " ", "start", "buy"]
_PHRASES = ["", "Green  TEA tea", "ЧАЙ\N{NO-BREAK SPACE}чай\r\nÉ", "\t", "tea, please"]
_INVALID_OVERRIDES = [
    {"is_robot": 2},
    {"is_robot": -1},
    {"region_id": 0},
    {"region_id": 0, "resolution_height": 10},
    {"user_id": 0, "is_robot": 1},
    {"watch_id": 0},
    {"event_time": datetime(1970, 1, 1, 23, 59, 59, tzinfo=UTC)},
    {"event_time": datetime(1969, 12, 31, 23, 0, tzinfo=UTC), "region_id": 0},
    {"event_time": datetime(1970, 1, 2, tzinfo=UTC)},
    {"url": ""},
    {"trafic_source_id": 261},
    {"trafic_source_id": -300},
    {"is_not_bounce": 2},
    {"param_price": -1},
    {"param_price": 5, "param_order_id": "0"},
    {"is_mobile": 1, "mobile_phone": 0},
    {"is_mobile": 2},
    {"is_mobile": 2, "resolution_width": 0},
]
_FILES = [
    "B.parquet",
    "a+b%20.parquet",
    "a.parquet",
    "sub dir/é[1].parquet",
    "z=1/*.parquet",
]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate low-cardinality tables to force duplicate keys, version ties and boundary time gaps."""
    rng = random.Random(seed)
    choice = rng.choice
    # Load times at the morning report, retention cutoffs around a leap day, and a mart refresh.
    boundaries = [
        DAY + 6 * 3600,
        8 * DAY,
        27 * DAY + 12 * 3600,
        28 * DAY + 12 * 3600,
        39 * DAY,
    ]
    load_times = [
        boundary + offset for boundary in boundaries for offset in (-1, 0, 1, 300)
    ]

    def make_random_hit() -> dict:
        day = choice([0, 0, 0, 1, 1, 7, 14, 21, 27, 28, 30, 33])
        order_id = choice(["", "", "0", " ", "00", *(f"order-{n}" for n in range(40))])
        return make_hit(
            day * DAY
            + choice([0, 0, 1800, 3600, 7200])
            + choice([-1, 0, 0, 1, 59, 60, 900]),
            choice(load_times),
            watch_id=choice([-(2**63), 2**63 - 1, *range(1, 250)]),
            user_id=choice([5, 5, 5, -3, 2**63 - 1, rng.randrange(10, 70)]),
            region_id=choice([1, 2, 2**32 - 1]),
            os=choice([0, 1, rng.randrange(300)]),
            is_mobile=choice([0, 0, 1]),
            mobile_phone=3,
            mobile_phone_model=choice([" ", "Model X", "model x "]),
            trafic_source_id=choice([-1, -1, 0, 3, 10]),
            utm_source=choice(_TAGS),
            utm_medium=choice(["", "CPC"]),
            utm_campaign=choice(_TAGS[:5]),
            utm_content=choice(["", "a", "b"]),
            utm_term=choice(_PHRASES),
            search_phrase=choice(_PHRASES),
            referer=choice(["", *_URLS]),
            referer_domain=choice(
                ["", "www.", "News.example", "www.news.example", "shop.example"]
            ),
            url=choice(_URLS),
            url_domain=choice(["", "shop.example", "shop.example", "WWW.Shop.example"]),
            is_not_bounce=choice([0, 1]),
            goals_reached=choice(
                [[], [], [101], [102, None], [103], [103, 101, 102, 101], [7]]
            ),
            param_order_id=order_id,
            param_price=(
                0 if order_id in ("", "0") else choice([0, 0, 5, 1999, 10**15 + 1])
            ),
        )

    def add_duplicates(rows: list[dict]) -> list[dict]:
        """Append duplicates of sampled rows, with up to two data columns taken from a random hit."""
        columns = [
            "watch_id",
            "event_time",
            "event_date",
            "url",
            "goals_reached",
            "param_price",
        ]
        for row in rng.choices(rows, k=len(rows) // 2):
            other_hit, changed_columns = make_random_hit(), rng.sample(
                columns, choice([0, 1, 1, 2])
            )
            changed_columns += choice([[], ["_processed_time", "_ingestion_time"]])
            rows.append(row | {name: other_hit[name] for name in changed_columns})
        rng.shuffle(rows)
        return rows

    def make_raw_hits(existing_hits: list[dict]) -> list[dict]:
        rows = [make_random_hit() for _ in range(150)] + rng.sample(existing_hits, 50)
        return add_duplicates(
            rows
            + [make_random_hit() | overrides for overrides in _INVALID_OVERRIDES * 2]
        )

    silver = add_duplicates(
        [make_random_hit() for _ in range(500)]
        + [make_hit(param_price=Decimal("0.01"))]
    )
    bronze = make_raw_hits(silver)
    first_batch = [row for row in bronze if row["_ingestion_time"] == at(load_times[0])]
    for delay, rows in [
        (9, first_batch),
        (500, first_batch[::-1]),
        (700, first_batch[1:]),
    ]:
        bronze += [row | {"_ingestion_time": at(load_times[0] + delay)} for row in rows]
    landing_hits = [
        row | {"file_name": choice(_FILES)} for row in make_raw_hits(silver)
    ]
    landing_hits += [
        choice(landing_hits) | {column.name: None} for column in HIT_COLUMNS
    ]
    file_names = [*_FILES, "empty.parquet", "A.PARQUET", "a.parquet.tmp", "_notes.json"]
    runs = [
        {
            "run_id": f"run-{index}",
            "file_name": choice([None, "", "old.parquet"]),
            "started_at": at(load_time - choice([0, 20, 40 * DAY, -1000])),
            "audited_at": at(load_time + choice([0, 30, 299, 300, 301, 900])),
        }
        for index, load_time in enumerate(load_times * 2)
    ]
    spend = [
        make_random_hit()
        | {
            "utm_source": choice([None, *_TAGS]),
            "cost": choice([None, -9, 0, 7, 10**15]),
        }
        for _ in range(150)
    ]
    return {
        "landing_hits": [to_landing_row(row) for row in landing_hits],
        "landing_files": [
            {"file_name": name, "uploaded_at": at(choice(load_times))}
            for name in file_names
        ],
        "bronze_hits": bronze,
        "silver_hits": silver,
        "quarantine_hits": [
            row | choice(_INVALID_OVERRIDES) for row in make_raw_hits(silver)
        ],
        "load_runs": runs,
        "ad_spend": spend * 2,
        "erasure_requests": [
            {"user_id": user} for user in (5, 5, -3, 2**63 - 2, 0, None)
        ],
    }


def make_journey_hits(seed: int = 0) -> list[dict]:
    """Generate long journeys over a few pages, with gaps at visit, funnel and attribution window limits."""
    choice = random.Random(seed).choice
    short_gaps = [0, 1, 3, 59, 60, 900, 1799, 1800]
    long_gaps = [
        1801,
        3600,
        3601,
        DAY - 1800,
        DAY,
        DAY + 1,
        30 * DAY - 1,
        30 * DAY,
        30 * DAY + 1,
    ]
    rows = []
    for user in range(1, 120):
        second = choice(short_gaps)
        gaps = choice(
            [
                short_gaps[:3],
                short_gaps,
                short_gaps[5:],
                short_gaps * 3 + long_gaps,
                long_gaps,
            ]
        )
        pages = choice(["/a /b /c", "/a /a /a?x /a#y /a /a /b"]).split()
        for _ in range(40):
            second += choice(gaps)
            price = choice([0, 0, 0, 3, 70_001])
            row = make_hit(
                second,
                loaded=second + choice([0, DAY, 3 * DAY]),
                watch_id=user * 100 + choice(range(25)),
                user_id=user,
                url=choice(pages),
                referer=choice(pages),
                utm_source=choice(["", "", "mail", f"partner-{user}"]),
                goals_reached=choice([[], [], [], [101], [102], [103]]),
                param_price=price,
                param_order_id=f"order-{len(rows)}" if price else "",
            )
            rows.append(row)
    return rows
