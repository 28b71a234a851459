"""Test the models for holdout accuracy, data leakage and edge-case handling."""

import re
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from footfall.plans.models import forecast, queries, scoring, segments, topics
from footfall.sources.snapshot import Snapshot
from footfall.sqltext import load_sql
from tests.comparing import assert_same_result, to_sorted_rows, run_sql, stored_silver
from tests.made_up import DAY, make_bronze_df, make_hit, make_silver_df, write_snapshot

TODAY = date(2024, 2, 19)
MODELS = [
    queries.robot_classifier,
    queries.bounce_prediction,
    queries.purchase_propensity,
    queries.visitor_segments,
    queries.traffic_forecast,
    queries.page_recommendations,
    queries.search_phrase_topics,
]


def as_pandas(df):
    return df.toArrow().to_pandas()


def area_under_roc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def products_by_visitor(data_dir):
    """Return two mappings of visitor to viewed products: before ``TODAY``, and on or after it."""
    before, after = defaultdict(set), defaultdict(set)
    for row in stored_silver(data_dir).to_pylist():
        page = re.split("[?#]", row["url"])[0]
        if "/item-" in page:
            (before if row["event_date"] < TODAY else after)[row["user_id"]].add(page)
    return before, after


@pytest.mark.parametrize("query", MODELS, ids=lambda query: query.__name__)
def test_output_is_non_null_for_edge_cases_and_empty_for_empty_input(
    spark, query, tangled_dir, empty_dir
):
    result_pdf = as_pandas(query(spark, tangled_dir))
    assert len(result_pdf) and result_pdf.notna().all(axis=None)
    assert query(spark, empty_dir).isEmpty()


@pytest.mark.parametrize(
    ("query", "label", "least_area"),
    [
        (queries.robot_classifier, "flagged", 0.9),
        (queries.bounce_prediction, "bounced", 0.65),
        (queries.purchase_propensity, "bought", 0.74),
    ],
)
def test_scores_meet_min_auc_and_are_calibrated(
    spark, large_sample_dir, query, label, least_area
):
    scored_pdf = as_pandas(query(spark, large_sample_dir))
    assert scored_pdf.score.between(0, 1).all()
    assert area_under_roc(scored_pdf[label], scored_pdf.score) >= least_area
    assert scored_pdf.score.mean() == pytest.approx(scored_pdf[label].mean(), rel=0.3)


def test_robot_is_detected_by_user_agent_despite_unseen_feature_values(spark, tmp_path):
    train_rows = [
        make_hit(n, user_agent=n % 3, is_robot=4 * (n % 3 == 0)) for n in range(90)
    ]
    unseen_values = {
        "os": -5,
        "url": "",
        "resolution_width": 0,
        "goals_reached": [None],
    }
    test_rows = [
        make_hit(
            n, 40 * DAY, user_agent=n % 4, is_robot=int(n % 4 == 0), **unseen_values
        )
        for n in range(8)
    ]
    data_dir = write_snapshot(tmp_path, bronze_hits=train_rows + test_rows * 2)
    scored_pdf = as_pandas(queries.robot_classifier(spark, data_dir))
    assert (
        len(scored_pdf) == 16
        and area_under_roc(scored_pdf.flagged, scored_pdf.score) == 1
    )


def test_source_with_past_bounces_has_higher_bounce_score(spark, tmp_path):
    sources = ["ЧАЙ\t", "", "mail"]
    rows = [
        make_hit(n * DAY // 3, utm_source=sources[n % 3], is_not_bounce=min(n % 3, 1))
        for n in range(90)
    ]
    internal_click = make_hit(29 * DAY + 1, trafic_source_id=-1)
    data_dir = write_snapshot(tmp_path, silver_hits=[*rows, *rows, internal_click])
    scored_pdf = as_pandas(queries.bounce_prediction(spark, data_dir))
    assert (
        len(scored_pdf) == 15
        and area_under_roc(scored_pdf.bounced, scored_pdf.score) == 1
    )


def test_visitors_who_add_to_cart_have_higher_purchase_propensity(spark, tmp_path):
    rows = [make_hit(-19_000 * DAY, user_id=-1)]
    for user_id in range(60):
        first_day = -30 if user_id < 40 else 5
        rows.append(
            make_hit(
                first_day * DAY, user_id=user_id, goals_reached=[101] * (user_id % 2)
            )
        )
        if user_id % 2:
            rows.append(
                make_hit((first_day + 25) * DAY, user_id=user_id, param_price=5)
            )
    data_dir = write_snapshot(tmp_path, silver_hits=rows)
    new_visitors_pdf = as_pandas(queries.purchase_propensity(spark, data_dir)).query(
        "user_id >= 40"
    )
    assert (
        len(new_visitors_pdf) == 20
        and area_under_roc(new_visitors_pdf.bought, new_visitors_pdf.score) == 1
    )


def test_forecast_captures_weekly_seasonality_and_skips_inactive_sites(spark, tmp_path):
    rows = [
        make_hit(day * DAY + n)
        for day in range(-59, 46)
        for n in range(9 if day % 7 < 5 else 2)
    ]
    data_dir = write_snapshot(
        tmp_path, silver_hits=[*rows * 2, make_hit(-5000 * DAY, url_domain="")]
    )
    forecast_pdf = as_pandas(queries.traffic_forecast(spark, data_dir))
    assert len(forecast_pdf) == 28
    assert list(forecast_pdf.forecast_views) == pytest.approx(
        list(forecast_pdf.actual_views), abs=0.1
    )


def test_recommendations_rank_visited_section_above_popular_products(spark, tmp_path):
    urls_by_user = {
        1: ["tea/item-1?a", "tea/item-1#b"],
        2: ["tea/item-1", "tea/item-2", "?/item-9"],
    }
    urls_by_user |= {user_id: ["pans/item-1"] for user_id in (3, 4)}
    urls_by_user |= {user_id: [f"pans/item-{user_id}"] for user_id in range(10, 30)}
    rows = [
        make_hit(user_id=user_id, url=url)
        for user_id, urls in urls_by_user.items()
        for url in urls
    ]
    recommendations_df = queries.page_recommendations(
        spark, write_snapshot(tmp_path, silver_hits=rows)
    )
    assert to_sorted_rows(recommendations_df)[:2] == [
        (1, 1, "tea/item-2"),
        (1, 2, "pans/item-1"),
    ]


def test_robot_scores_ignore_holdout_labels(spark, tangled_dir):
    bronze_df = Snapshot(spark, tangled_dir).bronze
    is_training = F.col("os") == 0
    relabelled_df = bronze_df.withColumn(
        "is_robot", F.when(is_training, F.col("is_robot")).otherwise(1)
    )
    expected_df, actual_df = (
        scoring.score_robots(df, is_training) for df in (bronze_df, relabelled_df)
    )
    assert_same_result(expected_df.drop("flagged"), actual_df.drop("flagged"))


def test_purchase_scores_and_forecasts_ignore_future_data(spark, sample_dir):
    silver_df = Snapshot(spark, sample_dir).silver
    input_dfs = silver_df, silver_df.where(F.col("event_date") < TODAY)
    assert_same_result(
        *[scoring.score_purchase_propensity(df, TODAY) for df in input_dfs]
    )
    assert_same_result(
        *[
            forecast.forecast_daily_views(forecast.count_daily_views(df), TODAY)
            for df in input_dfs
        ]
    )


@pytest.mark.parametrize("flag", [0, 1])
def test_single_class_training_data_gives_constant_scores(spark, flag):
    bronze_df = make_bronze_df(
        spark,
        [make_hit(os=0, is_robot=flag), make_hit(os=1), make_hit(os=2, is_robot=3)],
    )
    assert (
        to_sorted_rows(
            scoring.score_robots(bronze_df, F.col("os") == 0).select("score")
        )
        == [(flag,)] * 2
    )


def test_segments_are_compact_and_converged(spark, large_sample_dir):
    segments_df = queries.visitor_segments(spark, large_sample_dir)
    expected_activity = run_sql(large_sample_dir, load_sql("visitor_activity"))
    assert_same_result(segments_df.drop("segment"), expected_activity)
    visitors_pdf = as_pandas(segments_df)
    features = np.log1p(visitors_pdf[list(segments.ACTIVITY_COLUMNS)])
    centroids = features.groupby(visitors_pdf.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.sum(axis=1).is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) == visitors_pdf.segment).all()
    assert squared_distances.min(axis=1).mean() <= 0.3 * features.var(ddof=0).sum()


def test_fewer_distinct_visitors_than_segments(spark):
    rows = [
        make_hit(user_id=1),
        make_hit(user_id=2),
        make_hit(0, user_id=3),
        make_hit(1, user_id=3),
    ]
    segments_df = segments.segment_visitors(
        segments.visitor_activity(make_silver_df(spark, rows))
    )
    assert to_sorted_rows(segments_df.select("user_id", "segment")) == [
        (1, 0),
        (2, 0),
        (3, 1),
    ]


def test_forecast_beats_thirteen_week_mean_baseline(spark, large_sample_dir):
    forecast_pdf = as_pandas(queries.traffic_forecast(spark, large_sample_dir))
    mean_by_domain = dict(
        to_sorted_rows(run_sql(large_sample_dir, load_sql("mean_daily_views")))
    )
    assert Counter(forecast_pdf.url_domain) == dict.fromkeys(mean_by_domain, 14)
    baseline_error = (
        (forecast_pdf.actual_views - forecast_pdf.url_domain.map(mean_by_domain))
        .abs()
        .sum()
    )
    assert (
        forecast_pdf.actual_views - forecast_pdf.forecast_views
    ).abs().sum() < 0.9 * baseline_error


def test_short_history_does_not_bias_forecast_downward(spark):
    daily_views_df = forecast.count_daily_views(
        make_silver_df(spark, [make_hit(day * DAY) for day in range(4, 18)])
    )
    forecast_pdf = as_pandas(forecast.forecast_daily_views(daily_views_df, TODAY))
    assert list(forecast_pdf.forecast_views) == pytest.approx([1] * 14)


@pytest.mark.parametrize("snapshot", ["large_sample_dir", "tangled_dir"])
def test_recommendations_are_complete_unseen_and_beat_popularity_baseline(
    spark, request, snapshot
):
    data_dir = request.getfixturevalue(snapshot)
    past_views, future_views = products_by_visitor(data_dir)
    popularity = Counter(
        sorted(page for pages in past_views.values() for page in pages)
    )
    popular_pages = [page for page, _ in popularity.most_common()]
    recommendations = defaultdict(dict)
    for user_id, rank, page in to_sorted_rows(
        queries.page_recommendations(spark, data_dir)
    ):
        recommendations[user_id][page] = rank

    model_matches = baseline_matches = 0
    for user_id, pages in past_views.items():
        baseline_pages = [
            page for page in popular_pages[: len(pages) + 5] if page not in pages
        ][:5]
        assert list(recommendations[user_id].values()) == list(
            range(1, len(baseline_pages) + 1)
        )
        assert all(
            page in popularity and page not in pages
            for page in recommendations[user_id]
        )
        model_matches += len(
            future_views[user_id].intersection(recommendations[user_id])
        )
        baseline_matches += len(future_views[user_id].intersection(baseline_pages))
    assert model_matches >= baseline_matches * (1.5 if len(popular_pages) > 5 else 1)


def test_topics_group_phrases_by_landing_section(spark):
    phrases_by_section = {
        "tea": ["green", "oolong green", "buy sencha"],
        "pans": ["wok", "buy skillet wok"],
    }
    rows = [
        make_hit(
            search_phrase=phrase, url=f"https://shop.example/{section}/item-{item_id}"
        )
        for section, phrases in phrases_by_section.items()
        for item_id, phrase in enumerate(phrases * 2)
    ]
    rows += [make_hit(utm_term="Skillet"), make_hit(search_phrase="\t")]
    topics_pdf = as_pandas(
        topics.assign_phrase_topics(make_silver_df(spark, rows), topics=2)
    )
    pans, tea = sorted(topics_pdf.groupby("topic_label").phrase.apply(sorted))
    assert (pans, tea) == (
        ["Skillet", *sorted(phrases_by_section["pans"])],
        sorted(phrases_by_section["tea"]),
    )


def test_topics_predict_landing_section_of_holdout_searches(spark, large_sample_dir):
    silver_df = Snapshot(spark, large_sample_dir).silver
    topics_pdf = as_pandas(
        topics.assign_phrase_topics(silver_df.where(F.col("event_date") < TODAY))
    )
    hits_pdf = stored_silver(large_sample_dir).to_pandas()
    holdout_pdf = hits_pdf[hits_pdf.event_date >= TODAY]
    landings_pdf = holdout_pdf.merge(
        topics_pdf, left_on="search_phrase", right_on="phrase"
    )
    counts = pd.crosstab(
        landings_pdf.topic, landings_pdf.url.str.extract("/catalog/([a-z]+)")[0]
    )
    assert counts.max(axis=1).sum() > 2 * counts.sum().max()
