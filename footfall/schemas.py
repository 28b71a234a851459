"""Column definitions for a hit (one page view) and schemas for the warehouse tables.

Stored hits contain no nulls: missing values are stored as 0, '', [] or the epoch.
"""

from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


class HitColumn(NamedTuple):
    name: str
    sent_as: str
    type: DataType
    comment: str


_TEXT = StringType()
_SHORT = ShortType()
_INT = IntegerType()
_LONG = LongType()
_DATE = DateType()
_TIME = TimestampType()
_DOUBLE = DoubleType()
PRICE = DecimalType(18, 2)
REVENUE = DecimalType(28, 2)

# Tracker fields in table order, with their source column names in landing files.
HIT_COLUMNS = (
    HitColumn(
        "event_date", "EventDate", _DATE, "Day of the view; as sent until silver"
    ),
    HitColumn(
        "event_time", "EventTime", _TIME, "Time of the view by the device's clock"
    ),
    HitColumn(
        "watch_id", "WatchID", _LONG, "Page-view id; 64 unsigned bits in a signed value"
    ),
    HitColumn(
        "user_id", "UserID", _LONG, "Visitor id; 64 unsigned bits in a signed value"
    ),
    HitColumn("region_id", "RegionID", _LONG, "Region code"),
    HitColumn("os", "OS", _SHORT, "Operating system code"),
    HitColumn("user_agent", "UserAgent", _SHORT, "Browser code"),
    HitColumn("is_mobile", "IsMobile", _SHORT, "1 mobile, 0 desktop"),
    HitColumn("mobile_phone", "MobilePhone", _SHORT, "Phone vendor code"),
    HitColumn("mobile_phone_model", "MobilePhoneModel", _TEXT, "Phone model"),
    HitColumn("resolution_width", "ResolutionWidth", _INT, "Screen width in pixels"),
    HitColumn("resolution_height", "ResolutionHeight", _INT, "Screen height in pixels"),
    HitColumn("is_robot", "IsRobot", _SHORT, "0 human, 1 to 4 kinds of robot"),
    HitColumn(
        "trafic_source_id", "TraficSourceID", _SHORT, "Kind of arrival; -1 is internal"
    ),
    HitColumn("utm_source", "UTMSource", _TEXT, "Campaign tag: who sent the visitor"),
    HitColumn("utm_medium", "UTMMedium", _TEXT, "Campaign tag: kind of channel"),
    HitColumn("utm_campaign", "UTMCampaign", _TEXT, "Campaign tag: campaign name"),
    HitColumn("utm_content", "UTMContent", _TEXT, "Campaign tag: ad variant"),
    HitColumn("utm_term", "UTMTerm", _TEXT, "Campaign tag: paid keyword"),
    HitColumn("referer", "Referer", _TEXT, "Previous address"),
    HitColumn("referer_domain", "RefererDomain", _TEXT, "Host of the previous address"),
    HitColumn("search_phrase", "SearchPhrase", _TEXT, "Search text that led here"),
    HitColumn("url", "URL", _TEXT, "Address viewed"),
    HitColumn("url_domain", "URLDomain", _TEXT, "Host of the address viewed"),
    HitColumn("is_not_bounce", "IsNotBounce", _SHORT, "0 for a bounce, else 1"),
    HitColumn(
        "goals_reached", "GoalsReached", ArrayType(_LONG), "Ids of the goals reached"
    ),
    HitColumn(
        "param_order_id", "ParamOrderID", _TEXT, "Order number; '' and '0' mean none"
    ),
    HitColumn("param_price", "ParamPrice", PRICE, "Order amount"),
)

# Natural key of a page view; stable across resends, even if the page-view id changes.
VIEW_KEY = ("user_id", "event_time", "url")
UNSIGNED_IDS = ("watch_id", "user_id")

# Codes with a fixed meaning in the tracker.
NO_ORDER_IDS = ("", "0")
INTERNAL_CLICK = -1
CART_GOAL = 101
CHECKOUT_GOAL = 102
PURCHASE_GOAL = 103


def _field(name: str, data_type: DataType, comment: str) -> StructField:
    return StructField(name, data_type, metadata={"comment": comment})


_SOURCE_SYSTEM = _field("_source_system", _TEXT, "Where the load came from")

LANDING = StructType(
    [
        _field(c.sent_as, _LONG if c.type == PRICE else c.type, c.comment)
        for c in HIT_COLUMNS
    ]
)

BRONZE = StructType(
    [
        *(_field(c.name, c.type, c.comment) for c in HIT_COLUMNS),
        _field("_ingestion_time", _TIME, "Load time; one value per run"),
        _SOURCE_SYSTEM,
    ]
)

SILVER = StructType(
    [
        *(
            _field(
                c.name,
                ByteType() if c.name == "trafic_source_id" else c.type,
                c.comment,
            )
            for c in HIT_COLUMNS
            if c.name != "is_robot"
        ),
        _field("_processed_time", _TIME, "Load time; the version of the row"),
        _SOURCE_SYSTEM,
    ]
)

AUDIT_LOG = StructType(
    [
        _field("run_id", _TEXT, "The load run"),
        _field("file_name", _TEXT, "The landing file that it loaded"),
        _field("b_rows", _LONG, "Rows in bronze"),
        _field("s_rows", _LONG, "Distinct views in silver"),
        _field("d_rows", _LONG, "Rows in quarantine"),
        _field(
            "dropped_duplicates", _LONG, "Bronze rows counted in neither other layer"
        ),
        _field(
            "valid_percent", _DOUBLE, "s_rows as a share of b_rows; null without rows"
        ),
        _field(
            "invalid_percent", _DOUBLE, "d_rows as a share of b_rows; null without rows"
        ),
        _field("processed_at", _TIME, "Time of the run"),
    ]
)

MARKETING_MART = StructType(
    [
        _field("event_date", _DATE, "UTC day"),
        _field("utm_source", _TEXT, "Cleaned source tag; '' is a group"),
        _field("utm_medium", _TEXT, "Cleaned medium tag; '' is a group"),
        _field("utm_campaign", _TEXT, "Cleaned campaign tag; '' is a group"),
        _field("unique_users", _LONG, "Distinct visitors; cannot be summed over rows"),
        _field("total_views", _LONG, "Hits"),
        _field("total_revenue", REVENUE, "Order amounts, summed per hit"),
        _field("total_orders", _LONG, "Distinct order ids; cannot be summed over rows"),
        _field("bounce_rate", _DOUBLE, "Percentage of hits that bounced"),
    ]
)
