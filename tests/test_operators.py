"""Tests for generic operators against brute-force results, with a hot key that holds a third of the rows."""

from collections import Counter, defaultdict
from fractions import Fraction
from math import ceil
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    lead,
    lit,
    nullif,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tests.comparison import assert_same_rows
from tests.rows import collect_dicts, collect_sorted_tuples
from tests.sessions import session_settings
from tillwatch.behaviour.value import compute_purchase_probabilities
from tillwatch.events import EVENT_ORDER, SESSION_KEY
from tillwatch.operators import absorption
from tillwatch.operators.absorption import compute_absorption_probabilities
from tillwatch.operators.graph import connected_components, find_nearest_sources
from tillwatch.operators.joins import (
    BROADCAST_SETTING,
    broadcast_if_small,
    diff_rows,
    join_by_hash,
    lookup_join,
    bloom_prefilter,
)
from tillwatch.operators.keys import is_hot_key
from tillwatch.operators.quantiles import exact_quantiles
from tillwatch.operators.timeline import Timeline, accumulate, with_next, with_previous
from tillwatch.sources.datasets import read_silver

ROW_COUNT = 6_000


@pytest.fixture(scope="module")
def skewed(spark):
    key = when(col("id") % 3 == 0, "hot").otherwise((col("id") % 701).cast("string"))
    value = nullif(pmod(F.hash("id"), lit(9)), lit(0))
    return spark.range(ROW_COUNT).withColumns(
        {"key": key, "time": xxhash64("id") % 500, "value": value}
    )


@pytest.mark.parametrize("slice_rows", [1, 7, 10_000])
def test_previous_and_next_match_window_lag_and_lead(skewed, slice_rows):
    timeline = Timeline(("key",), ("time", "id"), slice_rows)
    value = struct("value")
    window = Window.partitionBy("key").orderBy("time", "id")
    lags = {"previous": lag(value).over(window), "earlier": lag(value, 2).over(window)}
    lag_df = with_previous(skewed, timeline, ["value"], list(lags))
    assert collect_dicts(lag_df.orderBy("id")) == collect_dicts(
        skewed.withColumns(lags).orderBy("id")
    )
    lead_df = with_next(skewed, timeline, ["value"])
    assert collect_dicts(lead_df.orderBy("id")) == collect_dicts(
        skewed.withColumn("next", lead(value).over(window)).orderBy("id")
    )


@pytest.mark.parametrize("slice_rows", [1, 7, 10_000])
def test_running_totals_match_window_sum(skewed, slice_rows):
    totals = accumulate(
        skewed, Timeline(("key",), ("time",), slice_rows), {"value": F.sum}
    )
    assert_same_rows(
        totals,
        skewed.withColumn(
            "value", F.sum("value").over(Window.partitionBy("key").orderBy("time"))
        ),
    )


def test_hot_key_is_distributed_across_partitions(spark, skewed):
    timeline = Timeline(("key",), ("time", "id"), 20)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        for operator, columns in (
            (with_previous, ["value"]),
            (with_next, ["value"]),
            (accumulate, {"value": F.sum}),
        ):
            result = operator(skewed, timeline, columns)
            partition_sizes = Counter(
                row["task"]
                for row in collect_dicts(
                    result.withColumn("task", spark_partition_id())
                )
            )
            assert max(partition_sizes.values()) < ROW_COUNT / 5


def test_hot_key_is_detected_with_few_false_positives(skewed):
    hot_keys = {
        key
        for (key,) in collect_sorted_tuples(
            skewed.filter(is_hot_key(skewed, ["key"])), "key"
        )
    }
    assert "hot" in hot_keys and len(hot_keys) < 5


@pytest.mark.parametrize("how", ["inner", "left", "full", "left_semi", "left_anti"])
def test_join_by_hash_matches_plain_join(spark, how):
    left = spark.createDataFrame(
        [("a", "b", 1), ("ab", "", 2), ("a", None, 3)], ["x", "y", "l"]
    )
    right = spark.createDataFrame(
        [("a", "b", 4), ("a", "b", 5), ("a", None, 6), ("", "ab", 7)], ["x", "y", "r"]
    )
    assert_same_rows(
        join_by_hash(left, right, ["x", "y"], how), left.join(right, ["x", "y"], how)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", ["0", "1000000"])
def test_lookup_join_matches_plain_join_with_or_without_broadcast(
    spark, skewed, how, limit
):
    lookup_df = (
        skewed.filter("id < 300")
        .select("key", (col("id") % 2).alias("side"))
        .distinct()
    )
    with session_settings(spark, {BROADCAST_SETTING: limit}):
        assert_same_rows(
            lookup_join(skewed, lookup_df, ["key"], how),
            skewed.join(lookup_df, "key", how),
        )


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(100_000)
    keys_df = spark.range(0, 200_000, 100)
    assert 1000 <= bloom_prefilter(df, keys_df, ["id"]).count() < 1010
    assert bloom_prefilter(df, keys_df, ["id"]).filter("id % 100 = 0").count() == 1000
    with pytest.raises(TypeError, match="hash alike"):
        bloom_prefilter(df, keys_df.selectExpr("INT(id) AS id"), ["id"])


def test_broadcast_if_small_respects_row_limit(spark, capsys):
    for max_rows, expect_broadcast in ((10, True), (9, False)):
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            joined_df = spark.range(100).join(
                broadcast_if_small(spark.range(10), max_rows), "id"
            )
            joined_df.explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == expect_broadcast
        assert joined_df.count() == 10


def test_diff_rows_is_null_safe_and_skips_ignored_columns(spark):
    schema = "id int, value int, seen int"
    old_df = spark.createDataFrame([(1, None, 0), (2, None, 0), (3, 7, 0)], schema)
    new_df = spark.createDataFrame([(1, None, 1), (2, 5, 1), (4, None, 1)], schema)
    assert collect_sorted_tuples(
        diff_rows(old_df, new_df, ["id"], ignore=["seen"]), "id", "change_type", "value"
    ) == [
        (2, "updated", 5),
        (3, "deleted", 7),
        (4, "inserted", None),
    ]


def test_exact_quantiles_match_full_sort(spark):
    rng = Random(3)
    groups = {
        "single": [-4.0],
        "equal": [0.0] * 40,
        "narrow": [1 + rng.random() / 1e6 for _ in range(200)],
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-9, 200) for _ in range(301)],
    }
    df = spark.createDataFrame(
        [(key, value) for key in groups for value in groups[key]],
        "key string, value double",
    )
    quantiles = {"median": Fraction(1, 2), "p90": Fraction(9, 10)}
    assert collect_sorted_tuples(
        exact_quantiles(df, ["key"], "value", quantiles), "key", *quantiles
    ) == [
        (
            key,
            *(
                sorted(values)[ceil(len(values) * quantile) - 1]
                for quantile in quantiles.values()
            ),
        )
        for key, values in sorted(groups.items())
    ]


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    rng = Random(5)
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(300, n) for n in range(250, 400)]
        + [(7, 8), (8, 7), (999, 999)]
    )
    edges += [tuple(rng.sample(range(500, 700), 2)) for _ in range(90)]
    component_by_node = {}
    for a, b in edges:
        if a != b:
            merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
            component_by_node.update(dict.fromkeys(merged, merged))
    actual = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert collect_sorted_tuples(actual, "node", "component") == sorted(
        (node, min(component)) for node, component in component_by_node.items()
    )


def test_nearest_source_is_selected_with_ties_broken_by_smallest_id(spark):
    groups = ["Ab", "bc", "cZ", "bZ", "cdef", "fg", "xy"]
    memberships = spark.createDataFrame(
        [(group, node) for group in groups for node in group],
        "group string, node string",
    )
    sources = spark.createDataFrame([("A",), ("Z",), ("Z",), ("alone",)], "node string")
    assert collect_sorted_tuples(
        find_nearest_sources(memberships, ["group"], sources), "hops", "node", "source"
    ) == [
        *[(0, node, node) for node in ("A", "Z", "alone")],
        (1, "b", "A"),
        (1, "c", "Z"),
        *[(2, node, "Z") for node in "def"],
        (3, "g", "Z"),
    ]


def test_absorption_probabilities_converge_on_long_chain_and_rarely_exited_cycle(spark):
    transitions = [(f"step{n}", f"step{n + 1}", 1) for n in range(30)] + [
        ("step30", "a", 1)
    ]
    transitions += [
        ("a", "b", 9_999),
        ("a", "won", 1),
        ("a", "a", 500),
        ("b", "a", 9_999),
        ("b", None, 1),
    ]
    transitions += [("lost", "lost", 5), ("lost", None, 1)]
    df = spark.createDataFrame(
        transitions, "state string, next_state string, count long"
    )
    probabilities = dict(
        collect_sorted_tuples(
            compute_absorption_probabilities(df, "won"), "state", "chance"
        )
    )
    assert probabilities["step0"] == pytest.approx(1 / 1.9999, abs=1e-6)
    assert probabilities["lost"] == 0.0 and "won" not in probabilities


@pytest.mark.parametrize(("states", "steps"), [(81, [1]), (81, [1, 2]), (3000, [1])])
def test_absorption_probabilities_converge_in_few_iterations(
    spark, monkeypatch, states, steps
):
    calls, original_advance = [], absorption._advance
    monkeypatch.setattr(
        absorption, "_advance", lambda *args: calls.append(1) or original_advance(*args)
    )
    transitions = [
        (f"s{n}", f"s{n + step}" if n + step < states else "won", 1)
        for n in range(states)
        for step in steps
    ]
    transitions += [("round", "about", 1), ("about", "round", 1), ("about", None, 1)]
    df = spark.createDataFrame(
        transitions, "state string, next_state string, count long"
    )
    probabilities = dict(
        collect_sorted_tuples(
            compute_absorption_probabilities(df, "won"), "state", "chance"
        )
    )
    assert (probabilities["s0"], probabilities["round"]) == (
        pytest.approx(1),
        0,
    ) and len(calls) <= 12


def test_purchase_probabilities_match_linear_system_solution(spark, data_dir):
    events = read_silver(spark, data_dir)
    sessions = defaultdict(list)
    for row in collect_dicts(events.orderBy(*EVENT_ORDER)):
        state = (
            "purchase"
            if row["event_type"] == "purchase"
            else f"{row['event_type']}:{row['product_id'] or ''}"
        )
        sessions[tuple(row[column] for column in SESSION_KEY)].append(state)
    transitions = [
        pair
        for path in sessions.values()
        for pair in zip(path, [*path[1:], None])
        if pair[0] != "purchase"
    ]
    visit_counts = Counter(state for state, _ in transitions)
    state_index = {state: index for index, state in enumerate(sorted(visit_counts))}
    matrix = np.diag([float(visit_counts[state]) for state in state_index])
    purchase_counts = np.zeros(len(state_index))
    for state, next_state in transitions:
        if next_state in state_index:
            matrix[state_index[state], state_index[next_state]] -= 1
        purchase_counts[state_index[state]] += next_state == "purchase"

    actual = collect_sorted_tuples(
        compute_purchase_probabilities(events),
        "state_name",
        "visit_count",
        "purchase_probability",
    )
    assert [row[:2] for row in actual] == sorted(visit_counts.items())
    assert [row[2] for row in actual] == pytest.approx(
        np.linalg.solve(matrix, purchase_counts), abs=1e-8
    )
