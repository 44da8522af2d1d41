"""A partitioned Parquet table in the lake, with append, upsert and partition overwrite operations.

Appends add new files and replacements use Spark's partition overwrite, so existing files stay readable until all tasks
have succeeded and unaffected partitions are never modified. Each table supports only one writer per run at
a time.
"""

import json
import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, concat_ws, lit
from pyspark.sql.types import StructType

from tillwatch.operators.joins import join_by_hash, lookup_join, bloom_prefilter
from tillwatch.operators.projection import with_column_barrier
from tillwatch.session import WRITE_SETTINGS, with_sql_settings
from tillwatch.sources.files import HadoopFileSystem
from tillwatch.sources.scratch import materialize

# The values of a table's partition columns, as strings.
Partition = tuple[str, ...]

# Characters that Spark percent-encodes in partition folder names.
_ESCAPE_PATTERN = re.compile(r"""["#%'*/:=?\\\[\]^{\x01-\x1f\x7f]""")

# Opening a file costs more than writing a small one, so parallelize even small writes across all cores.
_SETTINGS = {
    **WRITE_SETTINGS,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
}

_SPARE_FILES = 64
_SMALL_FILE_BYTES = 8 << 20


def format_partition_folder(column: str, value: str) -> str:
    """Return the `column=value` partition folder name, using Spark's escaping rules."""
    return f"{column}=" + _ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", value
    )


def parse_partition_value(path: str) -> str:
    """Return the unescaped partition value from the last segment of a path."""
    return unquote(path.rpartition("=")[2])


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table stored under `root`, with one partition folder level per entry in `levels`.

    The `table` level holds the table name. This lets all of a run's tables share the run's folder
    while still allowing a single job to write multiple runs.

    `rebalance` shuffles rows by the partition columns before writing to produce well-sized files. Disable
    it to avoid the shuffle when tasks already have enough rows per partition. Rows within each
    file are sorted by `order`, so filters on those columns can skip row groups.
    """

    spark: SparkSession
    root: str
    name: str
    schema: str
    levels: tuple[str, ...] = ("run_id", "table", "event_date")
    rebalance: bool = True
    order: tuple[str, ...] = ()

    @property
    def partition_columns(self) -> list[str]:
        return [level for level in self.levels if level != "table"]

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def runs(self) -> list[str]:
        """Return the IDs of the runs that have this table, even if it is empty."""
        return [
            parse_partition_value(folder.rpartition("/")[0])
            for folder in self._table_folders(None)
        ]

    def partitions(self, run_ids: Collection[str] | None = None) -> set[Partition]:
        """Return the existing partitions for the given runs (all by default)."""
        partition_glob = "".join(f"/{level}=*" for level in self._inner_levels)
        paths = [
            path
            for folder in self._table_folders(run_ids)
            for path in self._files.glob(folder + partition_glob)
        ]
        return {self._partition_at(path) for path in paths}

    def has_partition(self, *values: str) -> bool:
        """Return whether the partition's folder exists."""
        return self._files.exists(self.folder(*values))

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct table partitions that the rows in `df` belong to."""
        partitions_df = (
            df.select(self.partition_columns)
            .distinct()
            .select(*self._partition_values())
        )
        return {tuple(row) for row in partitions_df.collect()}

    def within(self, partitions: Collection[Partition]) -> Column:
        """Build a predicate for the given partitions that supports partition pruning and row group skipping."""
        if not partitions:
            return lit(False)
        filters = [
            col(name).isin(*set(values))
            for name, values in zip(self.partition_columns, zip(*partitions))
        ]
        if len(filters) > 1:
            filters.append(
                concat_ws("/", *self._partition_values()).isin(
                    ["/".join(values) for values in partitions]
                )
            )
        return reduce(and_, filters)

    def folder(self, *values: str) -> str:
        """Return a partition's path or, given only a run ID, the table's path for that run."""
        spec = {**dict(zip(self.partition_columns, values)), "table": self.name}
        return "/".join(
            [
                self.root,
                *(
                    format_partition_folder(level, spec[level])
                    for level in self.levels
                    if level in spec
                ),
            ]
        )

    def read(self, run_ids: Collection[str] | None = None) -> DataFrame:
        """Read the rows for the given runs (all by default)."""
        return self.read_folders(self._table_folders(run_ids))

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read the given partitions, skipping any that do not exist. No other folders are listed."""
        return self.read_folders(
            [
                self.folder(*values)
                for values in sorted(partitions)
                if self.has_partition(*values)
            ]
        )

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read the rows stored under the given table folders."""
        if not folders:
            return self._no_rows
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.root)
            .parquet(*folders)
            .select(self.columns)
        )

    def write(self, df: DataFrame) -> None:
        """Replace the partitions present in `df` using dynamic partition overwrite."""
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.root)

    def append(self, df: DataFrame) -> None:
        """Append rows as new files. An interrupted append may add only some files, but never a partial file."""
        # Spark's native appends under one root share a temporary folder, so concurrent runs would conflict.
        with self._files.work_folder(self.root, f"_append-{self.name}") as staging_dir:
            self._writer(df).parquet(f"{staging_dir}/rows")
            for path in self._files.glob(
                f"{staging_dir}/rows/{'*/' * len(self.levels)}*.parquet"
            ):
                source_dir, _, file_name = path.rpartition("/")
                target_dir = self.folder(*self._partition_at(source_dir))
                self._files.make_folder(target_dir)
                self._files.rename(path, f"{target_dir}/{file_name}")

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[Partition]
    ) -> None:
        """Like `write`, but also clear any of `partitions` that have no rows in `df`."""
        old_files = {
            values: self._files.first_match(f"{self.folder(*values)}/*.parquet")
            for values in partitions
        }
        self.write(df)
        # Each write generates new file names, so a remaining old file means the partition received no rows.
        for values, old_file in old_files.items():
            if old_file and self._files.exists(old_file):
                self._overwrite_with_nothing(values)

    def replace_runs(self, df: DataFrame, run_ids: Collection[str]) -> None:
        """Overwrite the given runs with `df`. After a failure and `recover`, they hold either the old or new data."""
        self.recover(run_ids)
        if existing_partitions := self.partitions(run_ids):
            self.rewrite(df, existing_partitions)
        else:
            self.write(df)
        for run_id in run_ids:
            self._files.make_folder(self.folder(run_id))

    def upsert(self, df: DataFrame, key: Sequence[str]) -> None:
        """Upsert rows, matching on `key` and the partition columns. `df` should already be materialized."""
        join_keys = self._identity(key)
        existing_keys = bloom_prefilter(
            self.read_partitions(self.partitions_of(df)).select(join_keys),
            df,
            join_keys,
        )
        self.change(
            df,
            materialize(
                join_by_hash(
                    existing_keys, df.select(join_keys), join_keys, "left_semi"
                )
            ),
            key,
        )

    def change(
        self,
        inserts: DataFrame,
        deletes: DataFrame,
        key: Sequence[str],
        at_once: bool = False,
    ) -> None:
        """Delete the rows that match `deletes` on `key` and the partition columns, then add `inserts`.

        Only partitions with deletes or too many small files are rewritten. Inserts into other partitions are appended
        afterwards. If a retry could not recompute the inserts without the deleted rows, set `at_once` to apply both
        in a single rewrite. The inputs are read several times, so they should be materialized.
        """
        join_keys = self._identity(key)
        insert_partitions = self.partitions_of(inserts)
        delete_partitions = self.partitions_of(deletes)
        to_rewrite = delete_partitions | (
            insert_partitions
            if delete_partitions and at_once
            else set(filter(self._is_scattered, insert_partitions))
        )
        rewrite_filter = self.within(to_rewrite)
        if to_rewrite:
            retained_df = lookup_join(
                self.read_partitions(to_rewrite),
                deletes.select(join_keys),
                join_keys,
                "left_anti",
            )
            self.rewrite(
                retained_df.unionByName(
                    inserts.select(self.columns).filter(rewrite_filter)
                ),
                to_rewrite,
            )
        if insert_partitions - to_rewrite:
            self.append(inserts.filter(~rewrite_filter))

    def rewrite(self, df: DataFrame, partitions: Collection[Partition]) -> None:
        """Replace `partitions`, and any other partitions present in `df`, as an all-or-nothing operation.

        The data is staged first, since a failure during the overwrite could destroy the input needed to recompute it.
        `recover` completes an interrupted overwrite from the staged data.
        """
        with self._files.work_folder(self.root, f"_rewrite-{self.name}") as staging_dir:
            staged_df = materialize(df.select(self.columns), f"{staging_dir}/rows")
            self._files.publish_text(
                f"{staging_dir}/pending.json", json.dumps(sorted(partitions))
            )
            self._finish_rewrite(staging_dir, staged_df, partitions)

    def recover(self, run_ids: Collection[str] | None = None) -> None:
        """Complete any interrupted rewrites. Call this before a read-modify-write operation."""
        for marker in self._files.glob(
            f"{self.root}/_rewrite-{self.name}-*/pending.json"
        ):
            staging_dir = marker.rpartition("/")[0]
            partitions = [
                tuple(values) for values in json.loads(self._files.read_text(marker))
            ]
            if run_ids is None or any(values[0] in run_ids for values in partitions):
                self._finish_rewrite(
                    staging_dir,
                    self.spark.read.schema(self.schema).parquet(f"{staging_dir}/rows"),
                    partitions,
                )

    def _finish_rewrite(
        self, staging_dir: str, df: DataFrame, partitions: Collection[Partition]
    ) -> None:
        self.replace_partitions(df, partitions)
        self._files.rename(f"{staging_dir}/pending.json", f"{staging_dir}/done.json")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Use several input splits per core so all cores stay busy when processing just one of many runs.
        split_settings = {
            "spark.sql.files.minPartitionNum": str(
                4 * self.spark.sparkContext.defaultParallelism
            )
        }
        df = with_sql_settings(df.select(self.columns), _SETTINGS | split_settings)
        if self.rebalance:
            df = df.hint("rebalance", *self.partition_columns)
        # A plain literal would be optimized out of the sort, making the writer re-sort by the partition levels only.
        df = with_column_barrier(df, "table", lit(self.name))
        return df.sortWithinPartitions(*self.levels, *self.order).write.partitionBy(
            *self.levels
        )

    def _overwrite_with_nothing(self, values: Partition) -> None:
        """Clear a partition and remove its folder, unless that is the run's top-level table folder."""
        if not self._inner_levels:
            self._no_rows.drop(*self.levels).write.mode("overwrite").parquet(
                self.folder(*values)
            )
            return
        num_outer_levels = len(values) - len(self._inner_levels)
        reader = self.spark.read.schema(self.schema).option(
            "partitionOverwriteMode", "static"
        )
        target_df = reader.parquet(self.folder(*values[:num_outer_levels]))
        spec = ", ".join(f"{level} = :{level}" for level in self._inner_levels)
        self.spark.sql(
            f"INSERT OVERWRITE {{part}} PARTITION ({spec}) TABLE {{nothing}}",
            dict(zip(self._inner_levels, values[num_outer_levels:])),
            part=target_df,
            nothing=self._no_rows.drop(*self._inner_levels),
        )

    def _is_scattered(self, values: Partition) -> bool:
        """Return whether a partition has too many small files. The limit grows with its size to amortize compaction."""
        file_count, total_bytes = self._files.usage(self.folder(*values))
        return file_count > _SPARE_FILES + total_bytes // _SMALL_FILE_BYTES

    def _identity(self, key: Sequence[str]) -> list[str]:
        return list(dict.fromkeys([*key, *self.partition_columns]))

    def _table_folders(self, run_ids: Collection[str] | None) -> list[str]:
        if run_ids is not None:
            return [
                folder
                for folder in map(self.folder, sorted(set(run_ids)))
                if self._files.exists(folder)
            ]
        outer_globs = [
            f"{level}=*" for level in self.levels[: self.levels.index("table")]
        ]
        return self._files.glob(
            "/".join(
                [self.root, *outer_globs, format_partition_folder("table", self.name)]
            )
        )

    def _partition_at(self, path: str) -> Partition:
        segments = path.split("/")[-len(self.levels) :]
        return tuple(
            parse_partition_value(segment)
            for level, segment in zip(self.levels, segments)
            if level != "table"
        )

    def _partition_values(self) -> list[Column]:
        return [col(column).cast("string") for column in self.partition_columns]

    @property
    def _inner_levels(self) -> tuple[str, ...]:
        return self.levels[self.levels.index("table") + 1 :]

    @cached_property
    def _files(self) -> HadoopFileSystem:
        return HadoopFileSystem(self.spark, self.root)

    @cached_property
    def _no_rows(self) -> DataFrame:
        # limit(0) tells the optimizer that the DataFrame is empty, so it can eliminate joins against it.
        return self.spark.createDataFrame([], self.schema).limit(0)
