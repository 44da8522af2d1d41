"""Storage layout of the data lake. All run-specific data is stored under that run's folder.

<root>/run_id=<run>/checkpoints/raw_events                     ingestion checkpoint
<root>/run_id=<run>/table=raw_events                           bronze
<root>/run_id=<run>/table=clean_events/event_date=<day>        silver
<root>/run_id=<run>/table=funnel_mart/event_date=<day>         gold
<root>/run_id=<run>/table=fraud_mart/event_date=<day>          gold
<root>/table=event_history/event_date=<day>                    all runs merged
<root>/checkpoints/<stream>                                    checkpoints for cross-run streams
"""

import re

from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources import schemas
from tillwatch.sources.bronze import BronzeTable
from tillwatch.sources.files import HadoopFileSystem
from tillwatch.sources.scratch import create_scratch_folder
from tillwatch.sources.table import (
    PartitionedTable,
    format_partition_folder,
    parse_partition_value,
)

# Most jobs filter by event type or time range.
_EVENT_FILE_ORDER = ("event_type", "event_time")


class MissingLayerError(LookupError):
    """Raised when a required layer does not exist for a run."""


def require_run_id(run_id: str | None) -> str:
    """Return the run ID, raising `ValueError` if it is missing or not a valid folder name."""
    if not run_id or not re.fullmatch(r"\w[\w.-]*", run_id):
        raise ValueError(
            f"a run id of letters, digits, '_', '.' and '-' is required, got {run_id!r}"
        )
    return run_id


class Lake:
    """The data lake tables under a single root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bronze = BronzeTable(spark, self.root)
        self.quarantine = self.table(
            "quarantine", schemas.QUARANTINE, levels=("run_id", "table")
        )
        self.silver = self.table(
            "clean_events", schemas.CLEAN_EVENTS, order=_EVENT_FILE_ORDER
        )
        self.funnel_mart = self.table("funnel_mart", schemas.FUNNEL_MART)
        self.fraud_mart = self.table("fraud_mart", schemas.FRAUD_MART)
        self.user_sketches = self.table("user_sketches", schemas.USER_SKETCHES)
        self.traffic = self.table("hourly_traffic", schemas.TRAFFIC)
        self.bursts = self.table("purchase_bursts", schemas.BURSTS)
        self.sessions = self.table("sessions", schemas.SESSIONS)
        self.cart_conversions = self.table("cart_conversions", schemas.CART_CONVERSIONS)
        self.history = self.table(
            "event_history",
            schemas.EVENT_HISTORY,
            levels=("table", "event_date"),
            order=_EVENT_FILE_ORDER,
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake on shared storage for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark, "lake"))

    def table(self, name: str, schema: str, **options) -> PartitionedTable:
        """Return a table in this lake, forwarding `options` to `PartitionedTable`."""
        return PartitionedTable(self.spark, self.root, name, schema, **options)

    def read_layer(self, layer: str, run_id: str) -> DataFrame:
        """Read a layer for the given run. The layer must already be built."""
        return self.require_layer(layer, run_id).read([run_id])

    def require_layer(self, layer: str, run_id: str) -> BronzeTable | PartitionedTable:
        """Return a layer's table, raising `MissingLayerError` if the run is not in it (e.g. a mistyped ID)."""
        layers = {
            "bronze": self.bronze,
            "quarantine": self.quarantine,
            "silver": self.silver,
            "funnel": self.funnel_mart,
            "fraud": self.fraud_mart,
        }
        if run_id not in layers[layer].runs():
            raise MissingLayerError(
                f"run {run_id} has no {layer} layer under {self.root}"
            )
        return layers[layer]

    def create_views(self) -> list[str]:
        """Register each table's current contents as a temporary view of the same name and return the view names."""
        tables = [
            table
            for table in vars(self).values()
            if isinstance(table, PartitionedTable)
        ]
        views = {self.bronze.landed.name: self.bronze.read()} | {
            table.name: table.read() for table in tables
        }
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return list(views)

    def runs(self) -> list[str]:
        """Return the IDs of all runs that have a folder in the lake."""
        return [
            parse_partition_value(folder)
            for folder in HadoopFileSystem(self.spark, self.root).glob(
                f"{self.root}/run_id=*"
            )
        ]

    def checkpoint(self, stream_name: str, run_id: str | None = None) -> str:
        """Return a stream's checkpoint location, under the run's folder if `run_id` is given."""
        base_path = (
            self.root
            if run_id is None
            else f"{self.root}/{format_partition_folder('run_id', run_id)}"
        )
        return f"{base_path}/checkpoints/{stream_name}"
