"""A directory of Parquet tables with atomic multi-table commits.

Plain Parquet has no atomic append or overwrite, so every change is written to a new directory. A small
versioned JSON manifest, committed with a single rename, lists the directories that make up each table::

    commits/00000003.json                  current manifest; the only source of truth for readers
    raw_extractions/<id>/                  one directory per appended batch
    snapshot_fact/<id>/quarter=2025Q2/     one partition per quarter, each file sorted by the table's key

Keyed tables are rewritten by quarter partition, so a job reads and writes only the affected partitions.
Files are never overwritten or deleted. A failed job leaves only orphan directories that no commit references.
A warehouse supports a single writer and any number of concurrent readers.
"""

import hashlib
import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from figuremill.functions.periods import quarter_code
from figuremill.sources.filesystem import FileSystem
from figuremill.sources.key_filter import split_by_keys

# Partitions at least this large use a Bloom filter to avoid a full shuffle. Smaller ones are shuffled into one file.
LARGE_QUARTER_BYTES = 2**19

# Target file size when compacting the small files of a large partition.
_FILE_BYTES = 8 * 2**20
_QUARTER = "quarter"


class TableLayout(NamedTuple):
    """A keyed table's ``key`` columns and the key column (``dated_by``) from which a row's quarter is parsed."""

    key: Sequence[str]
    dated_by: str


@dataclass(frozen=True)
class _Table:
    columns: dict
    key: Sequence[str] = ()
    dated_by: str = ""
    batches: Sequence[str] = ()
    quarters: Mapping[str, str] = field(default_factory=dict)

    def schema(self) -> StructType:
        return StructType.fromJson(self.columns)


class Warehouse:
    """A snapshot of the tables under ``root`` at the latest commit, plus this instance's own changes.

    ``progress`` holds small JSON values, such as job offsets. It is committed in the same transaction
    as the table changes, so the two are always consistent.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = FileSystem(spark, root)
        self.root = self._files.absolute(root)
        self._in_transaction = False
        self.version = self._latest_version()
        self._restore(
            self._files.read_text(self._commit_path(self.version))
            if self.version
            else "{}"
        )

    @property
    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def has(self, name: str) -> bool:
        return name in self._tables

    def batch_count(self, name: str) -> int:
        """Return the number of batches in a table, counting from its last full overwrite."""
        return len(self._tables[name].batches)

    def read(self, name: str, skip_batches: int = 0) -> DataFrame:
        """Read a table, optionally skipping its first ``skip_batches`` batches."""
        table = self._tables[name]
        return self._scan(
            name, [*table.batches[skip_batches:], *table.quarters.values()]
        )

    def quarters_of(self, name: str, df: DataFrame) -> list[str]:
        """Return the quarter partitions of a keyed table that the rows of ``df`` belong to."""
        return [
            quarter
            for (quarter,) in df.select(quarter_code(self._tables[name].dated_by))
            .distinct()
            .collect()
        ]

    def read_quarters(self, name: str, quarters: Sequence[str]) -> DataFrame:
        """Read the given quarter partitions of a keyed table, without listing files in other partitions."""
        partition_dirs = self._tables[name].quarters
        return self._scan(
            name,
            [
                partition_dirs[quarter]
                for quarter in quarters
                if quarter in partition_dirs
            ],
        )

    def read_keys(
        self, name: str, quarters: Sequence[str], keys: DataFrame
    ) -> DataFrame:
        """Read the rows of a keyed table that match ``keys``. The keys must fall within ``quarters``."""
        df = self.read_quarters(name, quarters)
        keys = keys.select(*self._tables[name].key)
        if self._large_quarters(name, quarters):
            return split_by_keys(df, keys).matching
        return df.join(keys, keys.columns, "left_semi").select(*df.columns)

    def create(
        self, name: str, schema: StructType, layout: TableLayout | None = None
    ) -> None:
        """Create an empty table if it doesn't exist. Tables with a ``layout`` take upserts; others take appends."""
        if not self.has(name):
            self._set(name, _Table(schema.jsonValue(), *layout or ()))

    def attach(self, name: str, path: str, schema: StructType) -> None:
        """Register existing Parquet data as a table without copying or modifying its files."""
        self._set(
            name, _Table(schema.jsonValue(), batches=[self._files.absolute(path)])
        )

    def replace(
        self, name: str, df: DataFrame, layout: TableLayout | None = None
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return the stored rows. See :meth:`create` for ``layout``."""
        table = _Table(df.schema.jsonValue(), *layout or ())
        if layout:
            self._set(
                name, replace(table, quarters=self._write_quarters(name, table, df))
            )
        else:
            self._set(name, replace(table, batches=[self._write(name, df)]))
        return self.read(name)

    def replace_clustered(
        self, name: str, df: DataFrame, layout: TableLayout
    ) -> DataFrame:
        """Like :meth:`replace`, but without a shuffle. Use when each partition of ``df`` spans only a few quarters."""
        table = _Table(df.schema.jsonValue(), *layout)
        clustered_df = df.withColumn(_QUARTER, quarter_code(table.dated_by))
        self._set(
            name, replace(table, quarters=self._write_sorted(name, table, clustered_df))
        )
        return self.read(name)

    def replace_quarters(
        self, name: str, quarters: Sequence[str], df: DataFrame
    ) -> None:
        """Overwrite the given partitions of a keyed table with ``df``. All rows must fall within ``quarters``."""
        self._replace_quarters(name, quarters, df)

    def upsert(
        self, name: str, quarters: Sequence[str], keys: DataFrame, df: DataFrame
    ) -> None:
        """Delete the rows matching ``keys`` from a keyed table and insert ``df``. Both must fall within ``quarters``.

        In large partitions, rows ruled out by the Bloom filter are copied to the new files without a shuffle.
        """
        keys = keys.select(*self._tables[name].key)
        large_quarters = self._large_quarters(name, quarters)
        small_quarters = [
            quarter for quarter in quarters if quarter not in large_quarters
        ]
        base_df = self.read_quarters(name, small_quarters).join(
            keys, keys.columns, "left_anti"
        )
        passthrough_df = None
        if large_quarters:
            base_df = base_df.unionByName(
                split_by_keys(
                    self.read_quarters(name, list(large_quarters)), keys
                ).false_alarms
            )
            passthrough_df = split_by_keys(
                self._scan_apart(name, large_quarters), keys
            ).ruled_out
        self._replace_quarters(name, quarters, base_df.unionByName(df), passthrough_df)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` as one batch and return the stored rows. An empty batch leaves the table unchanged."""
        table = self._tables[name]
        batch_dir = self._write(name, self._conform(name, df))
        stored_df = self._scan(name, [batch_dir])
        if not stored_df.isEmpty():
            self._set(name, replace(table, batches=[*table.batches, batch_dir]))
        return stored_df

    def delete(self, name: str, keys: DataFrame) -> DataFrame:
        """Delete the rows matching ``keys`` from an append table and return them.

        Affected batches are rewritten as a single batch at the end of the table; other batches are unchanged.
        """
        table, df = self._tables[name], self.read(name)
        if not table.batches:
            return df
        matched_df = df.select(*keys.columns, "_metadata.file_path").join(
            keys, keys.columns, "left_semi"
        )
        paths = [
            path for (path,) in matched_df.select("file_path").distinct().collect()
        ]
        ancestors = {
            ancestor for path in paths for ancestor in self._files.enclosing(path)
        }
        affected_dirs = [
            batch_dir
            for batch_dir in table.batches
            if self.location(batch_dir) in ancestors
        ]
        df = self._scan(name, affected_dirs)
        if affected_dirs:
            new_dir = self._write(
                name, self._conform(name, df.join(keys, keys.columns, "left_anti"))
            )
            self._set(
                name,
                replace(
                    table,
                    batches=[
                        *(d for d in table.batches if d not in affected_dirs),
                        new_dir,
                    ],
                ),
            )
        return df.join(keys, keys.columns, "left_semi")

    def forget(self, name: str) -> None:
        """Drop a table from the manifest if it exists, without deleting its data files."""
        with self.transaction():
            self._tables.pop(name, None)

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all changes made in the block atomically, or roll them back if it raises.

        Nested transactions join the outer one. Changes made outside a transaction are auto-committed.
        """
        if self._in_transaction:
            yield
            return
        initial_state = self._state()
        self._in_transaction = True
        try:
            yield
            if self._state() != initial_state:
                self._files.publish_text(
                    self._commit_path(self.version + 1), self._state()
                )
                self.version += 1
        except BaseException:
            self._restore(initial_state)
            raise
        finally:
            self._in_transaction = False

    def folders_in_use(self, name: str) -> list[str]:
        """Return a table's current data directories. Its others can be deleted once no job reads or writes them."""
        table = self._tables[name]
        return [
            self.location(directory)
            for directory in (*table.batches, *sorted(table.quarters.values()))
        ]

    def signature(self, *names: str) -> str:
        """Return a fingerprint that changes whenever any of the given tables changes."""
        table_dirs = [self.has(name) and self.folders_in_use(name) for name in names]
        return hashlib.sha256(json.dumps(table_dirs).encode()).hexdigest()

    def new_folder(self, name: str) -> str:
        """Return a unique directory path for ``name``, relative to the warehouse root."""
        return f"{name}/{uuid.uuid4().hex}"

    def location(self, directory: str) -> str:
        """Resolve ``directory`` against the warehouse root. Paths of attached data are already fully qualified."""
        return directory if ":/" in directory else f"{self.root}/{directory}"

    def _conform(self, name: str, df: DataFrame) -> DataFrame:
        table_schema = self._tables[name].schema()
        expected_dtypes = [
            (column.name, column.dataType.simpleString()) for column in table_schema
        ]
        if sorted(df.dtypes) != sorted(expected_dtypes):
            raise ValueError(
                f"{name} has the columns {expected_dtypes}, not {df.dtypes}"
            )
        return df.selectExpr(*table_schema.names)

    def _write(self, name: str, df: DataFrame) -> str:
        output_dir = self.new_folder(name)
        df.write.parquet(self.location(output_dir))
        return output_dir

    def _replace_quarters(
        self,
        name: str,
        quarters: Sequence[str],
        df: DataFrame,
        passthrough_df: DataFrame | None = None,
    ) -> None:
        table = self._tables[name]
        written_dirs = self._write_quarters(
            name, table, self._conform(name, df), passthrough_df
        )
        if unexpected_quarters := written_dirs.keys() - set(quarters):
            raise ValueError(
                f"rows for {name} lie in {sorted(unexpected_quarters)}, which are not being replaced"
            )
        unchanged_dirs = {
            quarter: path
            for quarter, path in table.quarters.items()
            if quarter not in quarters
        }
        self._set(name, replace(table, quarters=unchanged_dirs | written_dirs))

    def _write_quarters(
        self,
        name: str,
        table: _Table,
        df: DataFrame,
        passthrough_df: DataFrame | None = None,
    ) -> dict[str, str]:
        """Rebalance ``df`` by quarter and write it. Small quarters get one file; large ones are split across tasks.

        ``passthrough_df`` comes from :meth:`_scan_apart` and is already clustered by quarter, so it skips the shuffle.
        """
        clustered_df = df.withColumn(_QUARTER, quarter_code(table.dated_by)).hint(
            "rebalance", _QUARTER
        )
        if passthrough_df is not None:
            clustered_df = clustered_df.unionByName(passthrough_df)
        return self._write_sorted(name, table, clustered_df)

    def _write_sorted(self, name: str, table: _Table, df: DataFrame) -> dict[str, str]:
        """Write one key-sorted file per task and quarter, and return each quarter's partition directory."""
        output_dir = self.new_folder(name)
        df.sortWithinPartitions(_QUARTER, *table.key).write.parquet(
            self.location(output_dir), partitionBy=_QUARTER
        )
        entries = [
            entry.partition("=")
            for entry in self._files.names_in(self.location(output_dir))
        ]
        return {
            quarter: f"{output_dir}/{_QUARTER}={quarter}"
            for column, _, quarter in entries
            if column == _QUARTER
        }

    def _large_quarters(self, name: str, quarters: Sequence[str]) -> dict[str, int]:
        """Return the size in bytes of each of ``quarters`` that is at least ``LARGE_QUARTER_BYTES``."""
        dirs = self._tables[name].quarters
        sizes = {
            quarter: self._files.size(self.location(dirs[quarter]))
            for quarter in quarters
            if quarter in dirs
        }
        return {
            quarter: size
            for quarter, size in sizes.items()
            if size >= LARGE_QUARTER_BYTES
        }

    def _scan_apart(self, name: str, quarter_sizes: Mapping[str, int]) -> DataFrame:
        """Scan each quarter in separate tasks, scaled to its size, and union the results with a quarter column."""

        def scan_quarter(quarter: str) -> DataFrame:
            # Use at least two partitions, since Spark runs a union of single-partition inputs as a single task.
            n_partitions = quarter_sizes[quarter] // _FILE_BYTES + 2
            return (
                self.read_quarters(name, [quarter])
                .withColumn(_QUARTER, F.lit(quarter))
                .coalesce(n_partitions)
            )

        return reduce(DataFrame.union, map(scan_quarter, quarter_sizes))

    def _scan(self, name: str, directories: Sequence[str]) -> DataFrame:
        schema = self._tables[name].schema()
        if not directories:
            # limit(0) marks the relation as empty, so the optimiser can eliminate joins against it.
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*map(self.location, directories))

    def _set(self, name: str, table: _Table) -> None:
        with self.transaction():
            self._tables[name] = table

    def _state(self) -> str:
        tables = {name: asdict(table) for name, table in self._tables.items()}
        return json.dumps({"tables": tables, "progress": self.progress}, sort_keys=True)

    def _restore(self, state: str) -> None:
        manifest = json.loads(state)
        self._tables = {
            name: _Table(**table) for name, table in manifest.get("tables", {}).items()
        }
        self.progress = manifest.get("progress", {})

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/commits/{version:08d}.json"

    def _latest_version(self) -> int:
        """Find the latest commit by exponential search in O(log n) probes. Relies on contiguous version numbers."""
        version, step = 0, 1
        while step:
            if self._files.exists(self._commit_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version
