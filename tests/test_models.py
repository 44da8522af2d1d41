"""Tests for model quality on the holdout week, data leakage and handling of insufficient training data."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_same_rows
from tests.rows import (
    SECONDS_PER_DAY,
    collect_dicts,
    make_event,
    create_df,
    silver,
    collect_sorted_tuples,
)
from tillwatch.events import EVENT_ORDER, FUNNEL_STEPS, SESSION_KEY
from tillwatch.fraud.labels import get_latest_labels
from tillwatch.models.anomalies import score_anomalies
from tillwatch.models.conversion import score_conversion
from tillwatch.models.fraud_score import score_fraud
from tillwatch.models.holdout import get_holdout_start
from tillwatch.models.recommendations import recommend_products
from tillwatch.models.segments import segment_users
from tillwatch.sources import schemas
from tillwatch.sources.datasets import read_dataset, read_silver


@pytest.fixture(scope="module")
def events(spark, larger_dir):
    return read_silver(spark, larger_dir)


@pytest.fixture(scope="module")
def labels(spark, larger_dir):
    return read_dataset(spark, larger_dir, "purchase_labels")


def area_under_roc(df, label_col: str, score_col: str) -> float:
    """Compute ROC AUC (the probability that a positive row outranks a negative one) from the rank sum."""
    labelled = pd.DataFrame(collect_dicts(df.dropna(subset=label_col)))
    positives = labelled[label_col].sum()
    negatives = (~labelled[label_col]).sum()
    return (
        labelled[score_col].rank()[labelled[label_col]].sum()
        - positives * (positives + 1) / 2
    ) / (positives * negatives)


def test_fraud_score_meets_auc_threshold_on_holdout(events, labels, caplog):
    with caplog.at_level("INFO", "tillwatch"):
        result = score_fraud(events, labels)
    assert (
        f"fraud_score: area under the ROC curve on held-out rows is {result.area_under_roc}"
        in caplog.text
    )
    holdout_purchases = events.where(
        (col("event_type") == "purchase")
        & (col("event_date") >= get_holdout_start(events))
    )
    assert_same_rows(
        result.scores.select("run_id", "event_id"),
        holdout_purchases.select("run_id", "event_id"),
    )
    assert all(
        0 <= score <= 1
        for (score,) in collect_sorted_tuples(result.scores, "fraud_score")
    )
    assert result.area_under_roc == pytest.approx(
        area_under_roc(result.scores, "is_fraud", "fraud_score")
    )
    assert result.area_under_roc >= 0.75


def test_holdout_labels_do_not_leak_into_fraud_score(
    spark, awkward_dir, awkward_events
):
    labels = read_dataset(spark, awkward_dir, "purchase_labels")
    scores = score_fraud(awkward_events, labels).scores
    scores_without_holdout_labels = score_fraud(
        awkward_events, labels.join(scores, "event_id", "left_anti")
    ).scores
    assert_same_rows(
        scores.drop("is_fraud"), scores_without_holdout_labels.drop("is_fraud")
    )


def test_conversion_score_beats_random_baseline(events, caplog):
    sessions = defaultdict(list)
    holdout_start = get_holdout_start(events)
    for row in collect_dicts(
        events.orderBy(*EVENT_ORDER).select(*SESSION_KEY, "event_date", "event_type")
    ):
        sessions[tuple(row[column] for column in SESSION_KEY)].append(
            (row["event_date"], row["event_type"] == "purchase")
        )
    expected = [
        (*key, any(is_purchase for _, is_purchase in steps))
        for key, steps in sessions.items()
        if len(steps) >= 3
        and steps[0][0] >= holdout_start
        and not any(is_purchase for _, is_purchase in steps[:3])
    ]
    with caplog.at_level("INFO", "tillwatch"):
        result = score_conversion(events)
    assert (
        f"conversion_score: area under the ROC curve on held-out rows is {result.area_under_roc}"
        in caplog.text
    )
    assert collect_sorted_tuples(result.scores, *SESSION_KEY, "converted") == sorted(
        expected
    )
    assert area_under_roc(result.scores, "converted", "conversion_score") >= 0.6


def test_anomaly_scores_detect_fraud_without_labels(events, labels):
    scores = score_anomalies(events).join(get_latest_labels(labels), "event_id", "left")
    assert scores.count() == events.where("event_type = 'purchase'").count()
    assert area_under_roc(scores, "is_fraud", "anomaly_score") >= 0.7


def test_main_cause_identifies_anomalous_feature(spark):
    normal_events = [make_event(f"e{n}", 0, user_id=f"u{n}") for n in range(20)]
    scores = score_anomalies(
        silver(spark, *normal_events, make_event("odd", 0, user_id="u", amount=-3.0))
    )
    assert Counter(collect_sorted_tuples(scores, "main_cause", "has_alert")) == {
        (None, False): 20,
        ("amount_band", False): 1,
    }


def test_segments_have_low_variance_and_most_users_match_nearest_centroid(events):
    event_counts = Counter(
        row[:2]
        for row in set(
            collect_sorted_tuples(events, "user_id", "event_type", "event_id")
        )
    )
    users = [list(row.values()) for row in collect_dicts(segment_users(events))]
    assert {user_id: counts for user_id, *counts, _ in users} == {
        user_id: [event_counts[user_id, step] for step in FUNNEL_STEPS]
        for user_id, _ in event_counts
    }
    features = np.log1p([row[1:5] for row in users])
    segments = np.array([row[5] for row in users])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert ((features - centroids[segments]) ** 2).sum() <= 0.3 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() >= 0.9


def test_five_distinct_feature_vectors_yield_five_segments_despite_duplicates(spark):
    majority_events = [
        make_event(f"c{n}", 0, "view", user_id=f"crowd{n}") for n in range(300)
    ]
    other_events = [
        make_event(f"e{count}-{n}", 0, "view", user_id=f"u{count}")
        for count in (2, 3, 40, 41)
        for n in range(count)
    ]
    segments = set(
        collect_sorted_tuples(
            segment_users(silver(spark, *majority_events, *other_events)),
            "view_count",
            "segment_id",
        )
    )
    assert segments == {(1, 0), (2, 1), (3, 2), (40, 3), (41, 4)}


@pytest.mark.parametrize("folder", ["larger_dir", "awkward_dir"])
def test_recommendations_exclude_seen_products_and_beat_popularity_baseline(
    spark, request, folder, caplog
):
    events = read_silver(spark, request.getfixturevalue(folder))
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    holdout_start = get_holdout_start(events)
    interactions = events.where("event_type != 'search' AND product_id IS NOT NULL")
    for user_id, product_id, day in collect_sorted_tuples(
        interactions, "user_id", "product_id", "event_date"
    ):
        (holdout_items if day >= holdout_start else train_items)[user_id].add(
            product_id
        )
    user_counts = Counter(
        product for products in train_items.values() for product in products
    )
    by_popularity = sorted(
        user_counts, key=lambda product: (-user_counts[product], product)
    )
    baseline = {
        user: [p for p in by_popularity[: 10 + len(seen)] if p not in seen][:10]
        for user, seen in train_items.items()
    }

    with caplog.at_level("INFO", "tillwatch"):
        result = recommend_products(events)
    assert (
        f"{result.hits} users with a hit, against {result.popularity_hits}"
        in caplog.text
    )
    recommended = defaultdict(list)
    for user_id, rank, product_id in collect_sorted_tuples(
        result.suggestions, "user_id", "suggestion_rank", "product_id"
    ):
        assert (
            product_id in user_counts
            and product_id not in train_items[user_id]
            and product_id not in recommended[user_id]
        )
        recommended[user_id].append(product_id)
        assert rank == len(recommended[user_id])
    assert {user: len(items) for user, items in recommended.items()} == {
        user: len(items) for user, items in baseline.items() if items
    }

    hits = [
        sum(not holdout_items[user].isdisjoint(items) for user, items in recs.items())
        for recs in (recommended, baseline)
    ]
    assert [result.hits, result.popularity_hits] == hits
    if len(train_items) >= 1000:
        assert result.hits > result.popularity_hits


def test_models_handle_empty_training_data(spark):
    events = silver(
        spark,
        *(make_event(f"v{n}", n, "view") for n in range(3)),
        make_event("p", SECONDS_PER_DAY, amount=None, country=None),
    )
    fraud_result = score_fraud(events, create_df(spark, [], schemas.PURCHASE_LABELS))
    assert (
        collect_sorted_tuples(fraud_result.scores, "is_fraud", "fraud_score"),
        fraud_result.area_under_roc,
    ) == ([(None, 0.5)], None)
    assert collect_sorted_tuples(
        score_conversion(events).scores, "converted", "conversion_score"
    ) == [(True, 0.5)]
    assert collect_sorted_tuples(segment_users(events), "segment_id") == [(0,)]
    assert recommend_products(events).suggestions.isEmpty()
