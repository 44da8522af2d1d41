"""Full rebuilds of the lake's layers, per run.

Each build overwrites the runs in `run_ids` (by default, those found in its input),
leaves all other runs unchanged, and returns the written data.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwatch.cleaning.silver import rejected_records, to_silver
from tillwatch.fraud.rules import DEFAULT_RULES, FraudRules, raise_alerts
from tillwatch.funnel.mart import daily_funnel
from tillwatch.funnel.sketches import daily_sketches
from tillwatch.operators.ranking import collect_run_ids
from tillwatch.sources.lake import Lake
from tillwatch.sources.table import PartitionedTable

log = logging.getLogger(__name__)

RunIds = Sequence[str] | None


def build_silver(lake: Lake, bronze: DataFrame, run_ids: RunIds = None) -> DataFrame:
    """Clean bronze records, write them to silver partitioned by date, and log the row count."""
    silver = _rebuild(lake.silver, bronze, to_silver, run_ids)
    log.info("silver: %d rows written", silver.count())
    return silver


def build_quarantine(
    lake: Lake, bronze: DataFrame, run_ids: RunIds = None
) -> DataFrame:
    """Write rejected records and their rejection reasons to quarantine for inspection and replay."""
    return _rebuild(lake.quarantine, bronze, rejected_records, run_ids)


def build_funnel_mart(
    lake: Lake, events: DataFrame, run_ids: RunIds = None
) -> DataFrame:
    """Write the daily funnel mart, partitioned by date."""
    return _rebuild(lake.funnel_mart, events, daily_funnel, run_ids)


def build_fraud_mart(
    lake: Lake,
    events: DataFrame,
    run_ids: RunIds = None,
    rules: FraudRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the alerts raised by `rules` to the fraud mart, partitioned by date."""
    return _rebuild(
        lake.fraud_mart, events, partial(raise_alerts, rules=rules), run_ids
    )


def build_user_sketches(
    lake: Lake, events: DataFrame, run_ids: RunIds = None
) -> DataFrame:
    """Write one compact distinct-user sketch per date and funnel step."""
    return _rebuild(lake.user_sketches, events, daily_sketches, run_ids)


def _rebuild(
    table: PartitionedTable,
    source: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    run_ids: RunIds,
) -> DataFrame:
    if run_ids is None:
        run_ids = collect_run_ids(source)
    else:
        source = source.filter(col("run_id").isin(list(run_ids)))
    table.replace_runs(transform(source), run_ids)
    return table.read(run_ids)
