"""Tests that tasks stay balanced when a hot key holds a third of the rows, regardless of their time distribution."""

import pytest
from pyspark.sql.functions import col, floor

from tests.rows import SECONDS_PER_DAY, make_event, silver
from tests.sessions import UNOPTIMISED_CONF, measured, session_settings
from tillwatch.behaviour.journeys import build_purchase_paths, transitions
from tillwatch.behaviour.products import cart_matches
from tillwatch.behaviour.sessions import summarise_sessions
from tillwatch.fraud.rules import raise_alerts
from tillwatch.funnel.ordered import strict_session_funnel, windowed_user_funnel
from tillwatch.models.recommendations import recommend_products
from tillwatch.operators.graph import find_nearest_sources

ROW_COUNT = 9600
MEAN_ROWS_PER_PARTITION = ROW_COUNT // int(
    UNOPTIMISED_CONF["spark.sql.shuffle.partitions"]
)


@pytest.fixture(autouse=True)
def unaided(spark):
    with session_settings(spark, UNOPTIMISED_CONF):
        yield


def create_skewed_events(spark, burst_seconds: int, event_type: str):
    hot_key_events = [
        make_event(f"b{n}", n % burst_seconds, event_type, user_id="bot")
        for n in range(ROW_COUNT // 3)
    ]
    other_events = [
        make_event(f"e{n}", n * 37, event_type, user_id=f"user_{n % 2000}")
        for n in range(ROW_COUNT - len(hot_key_events))
    ]
    return silver(spark, *hot_key_events, *other_events)


def run(df) -> None:
    df.write.format("noop").mode("overwrite").save()


@pytest.mark.parametrize("seconds", [1, 1200])
def test_alerts_avoid_task_skew_and_shuffle_each_purchase_once(spark, seconds):
    with measured(spark) as metrics:
        run(raise_alerts(create_skewed_events(spark, seconds, "purchase")))
    assert (
        metrics.largest_task <= 3 * MEAN_ROWS_PER_PARTITION
        and metrics.shuffled < 1.05 * ROW_COUNT
    )


@pytest.mark.parametrize(
    "analysis", [strict_session_funnel, windowed_user_funnel, transitions, cart_matches]
)
def test_ordered_analyses_avoid_task_skew_with_identical_timestamps(spark, analysis):
    with measured(spark) as metrics:
        run(analysis(create_skewed_events(spark, 1, "add_to_cart")))
    assert metrics.largest_task <= 3 * MEAN_ROWS_PER_PARTITION


def test_purchase_paths_skip_sorting_sessions_without_purchases(spark):
    with measured(spark) as metrics:
        assert build_purchase_paths(create_skewed_events(spark, 1200, "view")).isEmpty()
    assert (
        metrics.shuffled < ROW_COUNT
        and metrics.largest_task <= 3 * MEAN_ROWS_PER_PARTITION
    )


def test_session_summaries_do_not_shuffle_a_row_per_product(spark):
    views = [
        make_event(f"e{n}", n, "view", session_id=f"s{n // 20}", product_id=f"prod_{n}")
        for n in range(ROW_COUNT)
    ]
    with measured(spark) as metrics:
        run(summarise_sessions(silver(spark, *views)))
    assert metrics.shuffled < ROW_COUNT / 4


@pytest.mark.parametrize("products", [1, ROW_COUNT // 3])
def test_session_summaries_distribute_hot_session_products_across_tasks(
    spark, products
):
    hot_key_events = [
        make_event(f"b{n}", n, user_id="bot", product_id=f"prod_{n % products}")
        for n in range(ROW_COUNT // 3)
    ]
    other_events = [
        make_event(f"e{n}", n, user_id=f"user_{n // 20}")
        for n in range(ROW_COUNT - len(hot_key_events))
    ]
    with measured(spark) as metrics:
        sessions = summarise_sessions(
            silver(spark, *hot_key_events, *other_events)
        ).collect()
    assert [row.product_count for row in sessions if row.user_id == "bot"] == [products]
    assert sum(row.purchase_count for row in sessions) == ROW_COUNT
    assert (
        metrics.shuffled >= products
        and metrics.largest_task <= 3 * MEAN_ROWS_PER_PARTITION
    )


def test_catalogue_recommendations_distribute_users_across_tasks(spark):
    interactions = [
        make_event(
            f"e{n}", n, "view", user_id=f"user_{n}", product_id=f"prod_{n % 997}"
        )
        for n in range(ROW_COUNT)
    ]
    with measured(spark) as metrics:
        recommend_products(
            silver(spark, *interactions, make_event("held_out", 30 * SECONDS_PER_DAY)),
            count=1,
        )
    assert metrics.largest_task < ROW_COUNT / 3


def test_nearest_sources_avoid_full_membership_scan_per_hop(spark):
    hops = 8
    chain_df = spark.range(2 * hops).selectExpr(
        "id DIV 2 AS group", "(id + 1) DIV 2 AS node"
    )
    unreachable_df = spark.range(100, ROW_COUNT).select(floor(col("id") / 2), "id")
    with session_settings(spark, {"spark.tillwatch.broadcastBytes": "1000"}), measured(
        spark
    ) as metrics:
        assert (
            find_nearest_sources(
                chain_df.union(unreachable_df), ["group"], spark.range(1).toDF("node")
            ).count()
            == hops + 1
        )
    assert metrics.scanned < hops * ROW_COUNT
