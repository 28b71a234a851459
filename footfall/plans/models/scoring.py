"""Logistic regression models for robot detection, bounce prediction and purchase propensity."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.measures import is_bounce, is_entry, has_order_amount, reaches
from footfall.functions.text import page_of
from footfall.functions.times import HOUR, time_slot
from footfall.schemas import CART_GOAL, CHECKOUT_GOAL
from footfall.sources.scratch import materialize

PURCHASE_HORIZON = timedelta(days=28)
_HASHED_FEATURES = 2**13


def train_and_score(
    training_df: DataFrame,
    scoring_df: DataFrame,
    label_col: str,
    features: Mapping[str, Column],
    penalty: float,
) -> DataFrame:
    """Fit a binary classifier on ``training_df`` and add its probability ``score`` to ``scoring_df``.

    Numeric features are treated as continuous and the rest as categorical. Feature hashing keeps
    the model size fixed and handles unseen values. Identical examples are aggregated into weighted
    rows before fitting. If the training data has fewer than two classes, the score is constant.
    """
    features = {f"feature_{name}": value for name, value in features.items()}
    hasher = FeatureHasher(
        numFeatures=_HASHED_FEATURES, inputCols=list(features), outputCol="features"
    )
    examples = training_df.withColumns(
        {**features, "label": F.col(label_col).cast("double")}
    )
    group_cols = [*features, "label"]
    examples = materialize(
        examples.groupBy(group_cols).count().sortWithinPartitions(group_cols)
    )
    total, positives = examples.agg(
        F.sum("count"), F.expr("sum(count * label)")
    ).first()
    if not positives or positives == total:
        return scoring_df.withColumn("score", F.lit(1.0 if positives else 0.0))

    # Skip standardisation so that regularisation shrinks rare categories the most.
    estimator = LogisticRegression(
        weightCol="count",
        regParam=penalty / total,
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    model = estimator.fit(hasher.transform(examples))
    predictions = model.transform(hasher.transform(scoring_df.withColumns(features)))
    return predictions.select(
        *scoring_df.columns, vector_to_array("probability")[1].alias("score")
    )


def score_robots(bronze: DataFrame, is_training: Column) -> DataFrame:
    """Train a robot classifier on device and traffic source features and score the held-out rows."""
    labelled = bronze.withColumn("flagged", F.col("is_robot") > 0)
    no_referer = F.col("referer") == ""
    features = {
        **_categorical_features(
            "os", "user_agent", "is_mobile", "mobile_phone", "is_not_bounce"
        ),
        "screen": F.concat_ws("x", "resolution_width", "resolution_height"),
        "arrival": F.concat_ws(" ", "trafic_source_id", no_referer),
        "no_referer": no_referer,
        "has_goals": F.size("goals_reached") > 0,
        "is_tagged": F.col("utm_source") != "",
        "time_of_day": _time_of_day(),
    }
    scored = train_and_score(
        labelled.filter(is_training),
        labelled.filter(~is_training),
        "flagged",
        features,
        penalty=10.0,
    )
    return scored.select("watch_id", "user_id", "event_time", "flagged", "score")


def score_bounces(hits: DataFrame, is_training: Column) -> DataFrame:
    """Train a bounce classifier on features known at landing time and score held-out entry hits."""
    entry_features = {
        **_categorical_features(
            "trafic_source_id", "is_mobile", "utm_source", "utm_medium", "url_domain"
        ),
        "campaign": F.concat_ws("/", "utm_source", "utm_campaign"),
        "ad": F.concat_ws("/", "utm_campaign", "utm_content"),
        "page_kind": F.regexp_extract(page_of("url"), "[^/:]/([^/]*)", 1),
        "page_depth": F.regexp_count(page_of("url"), F.lit("/[^/]")).cast("string"),
        "time_of_day": _time_of_day(),
    }
    entries = materialize(
        hits.filter(is_entry()).select(
            "watch_id",
            is_bounce().alias("bounced"),
            is_training.alias("is_training"),
            *[value.alias(name) for name, value in entry_features.items()],
        )
    )
    training_df = entries.filter("is_training")
    scoring_df = entries.filter("NOT is_training")
    features = _categorical_features(*entry_features)
    scored = train_and_score(training_df, scoring_df, "bounced", features, penalty=20.0)
    return scored.select("watch_id", "bounced", "score")


def score_purchase_propensity(
    history: DataFrame, today: date, horizon: timedelta = PURCHASE_HORIZON
) -> DataFrame:
    """Predict each known visitor's purchase probability over ``horizon`` from hits before ``today``.

    The model is trained as of one horizon earlier, so its labels are already known from history.
    """
    day = F.col("event_date")
    events = {
        "carts": reaches(CART_GOAL),
        "checkouts": reaches(CHECKOUT_GOAL),
        "orders": has_order_amount(),
    }
    daily_activity = materialize(
        history.filter(day < today)
        .groupBy("user_id", day)
        .agg(*[F.bool_or(condition).alias(name) for name, condition in events.items()])
    )

    def build_visitor_profiles(cutoff_date: date) -> DataFrame:
        is_past = day < cutoff_date
        metrics = {
            "days": F.count_if(is_past),
            "absence": F.datediff(F.lit(cutoff_date), F.max(F.when(is_past, day))),
            **{name: F.count_if(is_past & F.col(name)) for name in events},
        }
        profiles = daily_activity.groupBy("user_id").agg(
            F.bool_or(~is_past & F.col("orders")).alias("buys"),
            *[F.log1p(metric).alias(name) for name, metric in metrics.items()],
        )
        return profiles.filter("days > 0")

    features = {name: F.col(name) for name in ("days", "absence", *events)}
    training_df = build_visitor_profiles(today - horizon)
    scored = train_and_score(
        training_df, build_visitor_profiles(today), "buys", features, penalty=3.0
    )
    return scored.select("user_id", "score")


def _categorical_features(*names: str) -> dict[str, Column]:
    return {name: F.col(name).cast("string") for name in names}


def _time_of_day() -> Column:
    return F.pmod(time_slot("event_time", 3 * HOUR), F.lit(8)).cast("string")
