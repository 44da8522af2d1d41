"""The bronze layer: raw files landed by ingestion and the compacted files that supersede them."""

import json
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwatch.sources import schemas
from tillwatch.sources.files import HadoopFileSystem
from tillwatch.sources.table import PartitionedTable

_MANIFEST_FILE = "_covers.json"


class BronzeTable:
    """Raw message storage for all runs.

    Each compaction writes a *generation* of large files. Readers ignore a generation until it is
    published with a manifest listing the landed files it supersedes.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._files = HadoopFileSystem(spark, root)
        self.landed = PartitionedTable(
            spark,
            root,
            "raw_events",
            schemas.RAW_EVENTS,
            ("run_id", "table"),
            rebalance=False,
        )
        self.compacted = PartitionedTable(
            spark,
            root,
            "raw_events_compacted",
            f"{schemas.RAW_EVENTS}, generation string, ingest_date date",
            ("run_id", "table", "generation", "ingest_date"),
        )

    def runs(self) -> list[str]:
        """Return the IDs of all ingested runs."""
        return self.landed.runs()

    def read(self, run_ids: Collection[str] | None = None) -> DataFrame:
        """Read messages for the given runs (all by default), preferring compacted files over landed files."""
        dfs = [self.landed.read([])]
        for run_id in self.runs() if run_ids is None else run_ids:
            if generations := self.generations(run_id):
                dfs.append(
                    self.compacted.read_folders(generations).select(self.landed.columns)
                )
                dfs.append(
                    self.read_landed(run_id, self.uncovered_files(run_id, generations))
                )
            elif self._files.exists(self.landed.folder(run_id)):
                dfs.append(self._scan(run_id, self.landed.folder(run_id)))
        return reduce(DataFrame.unionByName, dfs)

    def stream(self, run_id: str) -> DataFrame:
        """Stream a run's messages as they are ingested."""
        stream_df = self._spark.readStream.schema(schemas.RAW_EVENTS).parquet(
            self.landed.folder(run_id)
        )
        return stream_df.withColumn("run_id", lit(run_id))

    def read_landed(self, run_id: str, file_names: Sequence[str]) -> DataFrame:
        """Read a run's messages from the given landed files."""
        if not file_names:
            return self.landed.read([])
        return self._scan(
            run_id, *(f"{self.landed.folder(run_id)}/{name}" for name in file_names)
        )

    def read_compacted(self, run_ids: Collection[str]) -> DataFrame:
        """Read the published generations for the given runs, including the `ingest_date` column."""
        return self.compacted.read_folders(
            [folder for run_id in run_ids for folder in self.generations(run_id)]
        )

    def generations(self, run_id: str) -> list[str]:
        """Return the folder paths of a run's published generations."""
        manifest_paths = self._files.glob(
            f"{self.compacted.folder(run_id)}/generation=*/{_MANIFEST_FILE}"
        )
        return [path.rpartition("/")[0] for path in manifest_paths]

    def uncovered_files(self, run_id: str, generations: Sequence[str]) -> list[str]:
        """Return the names of a run's landed files that have not been compacted into any of `generations`."""
        folder = self.landed.folder(run_id)
        if not self._files.exists(folder):
            return []
        # List files through Spark rather than the file system to exclude uncommitted ingestion output.
        paths = self._scan(run_id, folder).inputFiles()
        compacted = {
            name
            for gen in generations
            for name in json.loads(self._files.read_text(f"{gen}/{_MANIFEST_FILE}"))
        }
        return sorted({path.rpartition("/")[2] for path in paths} - compacted)

    def publish(self, run_id: str, generation: str, file_names: Sequence[str]) -> None:
        """Atomically publish a generation's manifest so that it supersedes the given landed files."""
        self._files.publish_text(
            f"{self.compacted.folder(run_id, generation)}/{_MANIFEST_FILE}",
            json.dumps(file_names),
        )

    def _scan(self, run_id: str, *paths: str) -> DataFrame:
        return (
            self._spark.read.schema(schemas.RAW_EVENTS)
            .parquet(*paths)
            .withColumn("run_id", lit(run_id))
        )
