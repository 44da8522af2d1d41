"""CSV extracts for dashboards that show trends across runs."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, desc, lit

from tillwatch.fraud.reports import rank_user_days_by_risk, summarise_alerts_by_rule
from tillwatch.functions.shop import step_order
from tillwatch.operators.joins import broadcast_if_small
from tillwatch.sources import schemas
from tillwatch.sources.extracts import write_extract
from tillwatch.sources.lake import Lake

FIRST_SNAPSHOT_DATE = "2026-04-20"
HAS_FUNNEL = "has_funnel_mart"
HAS_FRAUD = "has_fraud_mart"


class NothingToExportError(LookupError):
    """Raised when no run on the export list has the data an extract requires."""


class Snapshots:
    """Assigns consecutive snapshot dates to exported runs in run ID order.

    A run is exported if it is on the export list and its folder exists. The dates are synthetic and only position
    runs on a dashboard's time axis. Runs without marts still get a date, so building their marts later does not
    shift the other runs' dates.
    """

    def __init__(self, catalog: DataFrame, start_date: str = FIRST_SNAPSHOT_DATE):
        start = datetime.strptime(start_date, "%Y-%m-%d").date()
        # The catalog has one row per run, so a single-partition window is fine.
        row_number = F.row_number().over(
            Window.partitionBy("export_listed").orderBy("run_id")
        )
        exported = catalog.filter(col("export_listed") & col("folder_exists"))
        self._runs = exported.withColumn(
            "snapshot_date", date_add(lit(start), row_number - 1)
        )
        self._marts = exported.select("run_id", HAS_FUNNEL, HAS_FRAUD).collect()
        if not self._marts:
            raise NothingToExportError("no listed run has a folder")

    def mapping(self) -> DataFrame:
        """Return the `snapshot_date` of each exported run."""
        return self._runs.select("run_id", "snapshot_date")

    def runs_with(self, mart_flag: str) -> list[str]:
        """Return the IDs of exported runs where `mart_flag` (`HAS_FUNNEL` or `HAS_FRAUD`) is true.

        Raises `NothingToExportError` if there are none.
        """
        run_ids = [row.run_id for row in self._marts if row[mart_flag]]
        if not run_ids:
            raise NothingToExportError(f"{mart_flag} is false for every exported run")
        return run_ids

    def tag(self, df: DataFrame, mart_flag: str) -> DataFrame:
        """Filter `df` to exported runs that have the given mart and add their `snapshot_date`."""
        snapshot_dates = broadcast_if_small(
            self._runs.filter(mart_flag).select("run_id", "snapshot_date")
        )
        return snapshot_dates.join(df, "run_id")


def build_run_catalog(lake: Lake, export_run_ids: Collection[str]) -> DataFrame:
    """Build the run catalog from the lake's folders, marking `export_run_ids` as listed for export."""
    run_id_sets = [
        set(export_run_ids),
        set(lake.runs()),
        set(lake.funnel_mart.runs()),
        set(lake.fraud_mart.runs()),
    ]
    rows = [
        (run_id, *(run_id in run_ids for run_ids in run_id_sets))
        for run_id in sorted(set().union(*run_id_sets))
    ]
    return lake.spark.createDataFrame(rows, schemas.RUN_CATALOG)


def read_snapshot_alerts(lake: Lake, snapshots: Snapshots) -> DataFrame:
    """Read the stored alerts of all exported runs, adding each run's `snapshot_date`."""
    return snapshots.tag(
        lake.fraud_mart.read(snapshots.runs_with(HAS_FRAUD)), HAS_FRAUD
    )


def export_mapping(snapshots: Snapshots, export_dir: str) -> DataFrame:
    """Export the mapping from run ID to snapshot date."""
    return write_extract(
        snapshots.mapping(), export_dir, "run_snapshot_mapping", ["run_id"]
    )


def export_funnels(lake: Lake, snapshots: Snapshots, export_dir: str) -> DataFrame:
    """Export the stored funnel mart of each run in `snapshots`."""
    funnels = snapshots.tag(
        lake.funnel_mart.read(snapshots.runs_with(HAS_FUNNEL)), HAS_FUNNEL
    )
    return write_extract(
        funnels,
        export_dir,
        "funnel_runs",
        ["snapshot_date", "run_id", step_order(), "event_date"],
    )


def export_rule_summaries(
    lake: Lake, snapshots: Snapshots, export_dir: str
) -> DataFrame:
    """Export alert counts and amounts per run, date and rule."""
    summaries = snapshots.tag(
        summarise_alerts_by_rule(lake.fraud_mart.read(snapshots.runs_with(HAS_FRAUD))),
        HAS_FRAUD,
    )
    order_by = [
        "snapshot_date",
        "run_id",
        desc("alert_count"),
        "rule_name",
        "event_date",
    ]
    return write_extract(summaries, export_dir, "fraud_rule_summary_runs", order_by)


def export_risky_users(lake: Lake, snapshots: Snapshots, export_dir: str) -> DataFrame:
    """Export the user-days in the top five risk ranks of each run."""
    risky_users = snapshots.tag(
        rank_user_days_by_risk(lake.fraud_mart.read(snapshots.runs_with(HAS_FRAUD))),
        HAS_FRAUD,
    )
    order_by = ["snapshot_date", "run_id", "risk_rank", "user_id", "event_date"]
    return write_extract(
        risky_users, export_dir, "suspicious_users_top5_runs", order_by
    )


def export_all(lake: Lake, snapshots: Snapshots, export_dir: str) -> None:
    """Export all four extracts. Fails before writing anything if any extract would have no runs."""
    for mart_flag in (HAS_FUNNEL, HAS_FRAUD):
        snapshots.runs_with(mart_flag)
    export_mapping(snapshots, export_dir)
    export_funnels(lake, snapshots, export_dir)
    export_rule_summaries(lake, snapshots, export_dir)
    export_risky_users(lake, snapshots, export_dir)
