"""Incremental refresh of the stored layers for new, late and corrected events, without a full rebuild."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from tillwatch.cleaning.merge import SilverDelta
from tillwatch.cleaning.silver import to_silver
from tillwatch.events import EVENT_KEY, PURCHASE, USER_KEY
from tillwatch.fraud.rules import DEFAULT_RULES, RULE_COLUMNS, FraudRules, raise_alerts
from tillwatch.functions.shop import is_step
from tillwatch.funnel.mart import daily_funnel
from tillwatch.operators.joins import DELETED, INSERTED, diff_rows, join_by_hash
from tillwatch.operators.ranking import collect_run_ids
from tillwatch.plans.layers import build_fraud_mart, build_funnel_mart
from tillwatch.sources.lake import Lake
from tillwatch.sources.scratch import materialize
from tillwatch.sources.table import PartitionedTable

KEPT = "kept"


def catch_up(
    lake: Lake, bronze: DataFrame, rules: FraudRules = DEFAULT_RULES
) -> SilverDelta:
    """Merge new bronze records into silver and refresh both marts, building any missing mart first.

    Silver is updated last, so a retry after a failure computes the same delta and
    finishes refreshing the marts.
    """
    run_ids = collect_run_ids(bronze)
    delta = plan_merge(lake, bronze, run_ids)
    if missing_runs := sorted(set(run_ids) - set(lake.funnel_mart.runs())):
        build_funnel_mart(lake, delta.stored, missing_runs)
    if missing_runs := sorted(set(run_ids) - set(lake.fraud_mart.runs())):
        build_fraud_mart(lake, delta.stored, missing_runs, rules)
    refresh_funnel_mart(lake, delta)
    refresh_fraud_mart(lake, delta, rules)
    apply_merge(lake, delta)
    return delta


def plan_merge(lake: Lake, bronze: DataFrame, run_ids: Sequence[str]) -> SilverDelta:
    """Compute the delta between `bronze` and the existing silver data for the given runs."""
    lake.silver.recover(run_ids)
    return SilverDelta.between(
        lake.silver.read(run_ids), bronze.filter(col("run_id").isin(run_ids))
    )


def apply_merge(lake: Lake, delta: SilverDelta) -> None:
    """Write new and corrected events to silver, rewriting only the date partitions with replaced events."""
    lake.silver.change(delta.new_rows(), delta.replaced_rows(), EVENT_KEY)


def merge_into_silver(lake: Lake, bronze: DataFrame) -> DataFrame:
    """Upsert bronze records and return all silver events with their `merge_action`: inserted, updated or kept.

    Runs with no existing silver data skip the comparison and are written directly.
    """
    table, run_id = lake.silver, col("run_id")
    incoming_runs = set(collect_run_ids(bronze))
    existing_runs = set(table.runs())
    in_new_run = run_id.isin(sorted(incoming_runs - existing_runs))
    default_action = when(in_new_run, INSERTED).otherwise(KEPT)
    if incoming_runs - existing_runs:
        table.write(to_silver(bronze.filter(in_new_run)))
    if not incoming_runs & existing_runs:
        return table.read().withColumn("merge_action", default_action)

    delta = plan_merge(lake, bronze, sorted(incoming_runs & existing_runs))
    apply_merge(lake, delta)
    events = table.read()
    in_changed_partition = table.within(delta.days)
    joined = join_by_hash(
        events.filter(in_changed_partition), delta.actions(), EVENT_KEY, "left"
    )
    result = joined.unionByName(
        events.filter(~in_changed_partition), allowMissingColumns=True
    )
    return result.withColumn("merge_action", coalesce("merge_action", default_action))


def refresh_funnel_mart(lake: Lake, delta: SilverDelta) -> None:
    """Recompute the funnel for dates with inserted, updated or deleted events, clearing dates with no events left."""
    mart = lake.funnel_mart
    events = delta.merged().filter(
        col("run_id").isin(delta.run_ids) & mart.within(delta.days)
    )
    mart.replace_partitions(daily_funnel(events), delta.days)


def refresh_fraud_mart(
    lake: Lake, delta: SilverDelta, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Re-evaluate the fraud rules for users whose purchases changed and return the changed alerts.

    All of a user's purchases in the run are evaluated, since a late purchase also affects the next one on any date.
    Unchanged alerts keep their `detected_at`.
    """
    mart = lake.fraud_mart
    mart.recover(delta.run_ids)
    affected_users = materialize(delta.buyers())
    purchases = delta.merged().filter(
        col("run_id").isin(delta.run_ids) & is_step(PURCHASE)
    )
    events = materialize(
        join_by_hash(
            purchases.select(*RULE_COLUMNS), affected_users, USER_KEY, "left_semi"
        )
    )
    existing_alerts = join_by_hash(
        mart.read(delta.run_ids), affected_users, USER_KEY, "left_semi"
    )
    changes = apply_diff(
        mart,
        existing_alerts,
        raise_alerts(events, rules),
        ["alert_id"],
        ignore=["detected_at"],
    )
    return changes.select(
        "run_id",
        "change_type",
        *changes.select(mart.columns).drop("run_id", "detected_at").columns,
    )


def apply_diff(
    table: PartitionedTable,
    existing_df: DataFrame,
    desired_df: DataFrame,
    key: Sequence[str],
    ignore: Sequence[str] = (),
    at_once: bool = False,
) -> DataFrame:
    """Apply the diff between `existing_df` (a subset of the table) and `desired_df`, and return the changes.

    Only the differences are written, so the operation is idempotent. For `at_once`, see `PartitionedTable.change`.
    """
    join_keys = list(dict.fromkeys([*key, *table.partition_columns]))
    changes = materialize(diff_rows(existing_df, desired_df, join_keys, ignore))
    change_type = col("change_type")
    table.change(
        changes.filter(change_type != DELETED),
        changes.filter(change_type != INSERTED),
        key,
        at_once,
    )
    return changes
