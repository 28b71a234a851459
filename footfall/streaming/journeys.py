"""Streaming jobs that maintain visits and shopping carts from silver rows.

State is keyed by visitor and time, never by visitor alone, so a shared cookie is distributed across
all state partitions instead of causing skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.functions.measures import reaches
from footfall.functions.times import HOUR, seconds_between
from footfall.operators.groups import union_all
from footfall.operators.intervals import TimeRanges
from footfall.plans.behaviour.visits import VISIT_GAP, assign_visit_numbers, visit_slot
from footfall.schemas import CART_GOAL, PURCHASE_GOAL, VIEW_KEY
from footfall.sources.changelog import KeyedTable
from footfall.sources.locations import Location
from footfall.sources.scratch import materialize
from footfall.sources.tables import TableLayout, CommitMetadata
from footfall.streaming.job import StreamJob, is_first_seen_in_batch, with_batch_time

_CLOCK = "latest_event_second"
_LONGEST = "longest_visit_seconds"


class LiveVisits(StreamJob):
    """Incrementally sessionize views into visits; a late view can merge two existing visits.

    Visits are stored by end time. Late views are never dropped, but a view can only affect visits
    that end shortly before it, or after it by at most the longest visit duration so far. Reads are
    pruned to that range.
    """

    inputs = (*VIEW_KEY, "goals_reached")

    def __init__(self, location: Location, gap: int = VISIT_GAP):
        self.gap = gap
        schema = StructType.fromDDL(
            "user_id bigint, started_at timestamp, ended_at timestamp, views bigint,"
            " purchased boolean"
        )
        layout = TableLayout(schema, "ended_at", sort_by=("ended_at",))
        self.visits = KeyedTable(location / "visits", layout, schema.names[:3])
        super().__init__(location, self.visits.table)

    def changes(self, df: DataFrame) -> DataFrame:
        purchased = F.bool_or(reaches(PURCHASE_GOAL)).alias("purchased")
        grouped_views = with_batch_time(df).groupBy(*VIEW_KEY)
        return grouped_views.agg(is_first_seen_in_batch().alias("is_new"), purchased)

    def apply(self, changes: DataFrame, metadata: CommitMetadata) -> None:
        """Merge the micro-batch's partial visits with overlapping or adjacent stored visits."""
        partial_visits = self._settle(
            changes.groupBy("user_id", visit_slot(self.gap)).agg(
                F.min("event_time").alias("started_at"),
                F.max("event_time").alias("ended_at"),
                F.count_if("is_new").alias("views"),
                F.bool_or("purchased").alias("purchased"),
            )
        )
        visitors = partial_visits.select("user_id")
        max_duration = self.output.mark(_LONGEST, 0)
        # A partial visit is always shorter than the inactivity gap.
        end_ranges = TimeRanges(
            partial_visits,
            "started_at",
            before=self.gap,
            after=2 * self.gap + max_duration,
        )
        stored_visits = self.visits.read(
            lambda log: log.filter(end_ranges.contain("ended_at")).join(
                visitors, "user_id", "left_semi"
            ),
            end_ranges.months(),
        )
        visit_window = Window.partitionBy("user_id", "visit_number")
        affected_visits = (
            assign_visit_numbers(union_all(partial_visits, stored_visits), self.gap)
            .withColumn("fresh_stretches", F.count("slot").over(visit_window))
            .filter("fresh_stretches > 0")
        )
        affected_visits = materialize(affected_visits)
        merged_visits = affected_visits.groupBy("user_id", "visit_number").agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("views").alias("views"),
            F.bool_or("purchased").alias("purchased"),
        )
        batch_max_duration = F.max(seconds_between("started_at", "ended_at"))
        (max_duration,) = merged_visits.agg(
            F.greatest(batch_max_duration, F.lit(max_duration))
        ).first()
        self.visits.merge(
            merged_visits,
            affected_visits.filter("slot IS NULL"),
            {**metadata, _LONGEST: max_duration},
        )

    def read(self) -> DataFrame:
        return self.visits.read()


class AbandonedCarts(StreamJob):
    """Match each cart to the visitor's next purchase, if it occurs within ``timeout`` seconds.

    State is keyed by visitor and time slot of ``timeout`` seconds. It holds the cart timestamps in
    that slot and the purchase timestamps in that slot or the next, in whole seconds, so the slot
    length bounds the size of both sets. A stream-stream join would instead pair every cart of a
    high-volume visitor with every nearby purchase.
    """

    inputs = ("user_id", "event_time", "goals_reached")

    def __init__(self, location: Location, timeout: int = HOUR):
        self.patience = timeout
        schema = StructType.fromDDL(
            "user_id bigint, carted_at timestamp, bought_at timestamp"
        )
        self.carts = KeyedTable(
            location / "carts", TableLayout(schema), schema.names[:2]
        )
        super().__init__(location, self.carts.table)

    def changes(self, df: DataFrame) -> DataFrame:
        event_second = F.unix_seconds("event_time")
        slot = F.floor(event_second / self.patience)
        is_cart = reaches(CART_GOAL)
        is_purchase = reaches(PURCHASE_GOAL)
        # Other hits only advance the max event time. They share one group with a null user and slot.
        slots = F.when(is_purchase, F.array(slot - 1, slot)).when(
            is_cart, F.array(slot)
        )
        return (
            df.withColumn("slot", F.explode_outer(slots))
            .groupBy(
                F.when(is_cart | is_purchase, F.col("user_id")).alias("user_id"), "slot"
            )
            .agg(
                F.collect_set(
                    F.when(is_cart & (F.col("slot") == slot), event_second)
                ).alias("carts"),
                F.collect_set(F.when(is_purchase, event_second)).alias("purchases"),
                F.max(event_second).alias("latest"),
            )
        )

    def apply(self, changes: DataFrame, metadata: CommitMetadata) -> None:
        changes = self._settle(changes)
        (max_event_second,) = changes.agg(
            F.greatest(F.max("latest"), F.lit(self.output.mark(_CLOCK)))
        ).first()
        carts, purchases = (
            changes.select("user_id", "slot", F.explode(column).alias("second"))
            for column in ("carts", "purchases")
        )
        lookahead_window = Window.partitionBy("user_id", "slot").orderBy(
            F.desc("second")
        )
        within_timeout = F.col("next_purchase") <= F.col("second") + self.patience
        matched_carts = (
            union_all(carts, purchases.withColumn("purchase", F.col("second")))
            .withColumn("next_purchase", F.min("purchase").over(lookahead_window))
            .filter("purchase IS NULL")
            .select(
                "user_id",
                F.timestamp_seconds("second").alias("carted_at"),
                F.when(within_timeout, F.timestamp_seconds("next_purchase")).alias(
                    "bought_at"
                ),
            )
        )
        self.carts.merge(matched_carts, marks={**metadata, _CLOCK: max_event_second})

    def read(self) -> DataFrame:
        """Return carts with a status derived from the max event time, so expiry rewrites no rows."""
        timed_out = F.unix_seconds("carted_at") + self.patience < self.output.mark(
            _CLOCK
        )
        status = F.when(F.col("bought_at").isNotNull(), "bought").when(
            timed_out, "abandoned"
        )
        return self.carts.read().withColumn("status", status.otherwise("open"))
