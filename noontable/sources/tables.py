"""Parquet tables with insert, replace and update operations.

Parquet files are immutable, so changes are copy-on-write and rewrite only the affected partitions. Spark
deletes a partition before moving the new files in, and a crash between those steps would lose the
unchanged rows. New contents are therefore staged first, and `ensure` completes any staged rewrite that
was interrupted. Rows that cannot match a change are staged by the tasks that read them, without a
shuffle. A table supports only one writer at a time.
"""

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from noontable.operators.skew import split_by_keys
from noontable.sources.files import Folder, OwnedFolder, append_parquet
from noontable.sources.scratch import materialize_measured

# Writes that span at most this many partitions skip the rebalance shuffle.
_FEW_PARTITIONS_THRESHOLD = 2

_CONCURRENT_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

_WRITE_DEFAULTS = {
    # A task writes up to this many partitions concurrently before falling back to a sort, which may spill.
    _CONCURRENT_WRITERS_CONF: "32",
    # Zstd compresses stored JSON to less than half its Snappy size, and a rewrite writes the data twice.
    "spark.sql.parquet.compression.codec": "zstd",
}

_SCHEMA_FILE = "schema.json"
_READY_FILE = "ready.json"
_DONE_FILE = "done"


class IncompleteRewriteError(RuntimeError):
    """Raised when reading a table whose rewrite is in progress or was interrupted."""


class MaterializedRows(NamedTuple):
    """A DataFrame that is cheap to reread, with its distinct partition values (at most one per calendar day)."""

    rows: DataFrame
    partitions: set


@contextmanager
def _apply_write_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the `_WRITE_DEFAULTS` that are not already set on the session."""
    unset_keys = [key for key in _WRITE_DEFAULTS if spark.conf.get(key, None) is None]
    if spark.sparkContext.getLocalProperty("sql.streaming.queryId"):
        # A streaming query runs on a cloned session, whose writer would expect the sort that this setting skips.
        unset_keys = [key for key in unset_keys if key != _CONCURRENT_WRITERS_CONF]
    for key in unset_keys:
        spark.conf.set(key, _WRITE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class Table:
    """A plain Parquet table in `<root>/<name>.parquet`, with its schema and staging area in `<root>/_tables/<name>`."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        ddl: str,
        partition: str | None = None,
        order: tuple = (),
    ):
        self.spark = spark
        self.name = name
        self.schema = StructType.fromDDL(ddl)
        self.partition = partition
        self.order = order
        self.data = Folder(spark, f"{root}/{name}.parquet")
        self.meta = Folder(spark, f"{root}/_tables/{name}")

    def ensure(self) -> "Table":
        """Create the table if it does not exist, and complete any interrupted rewrite.

        Every write calls this first. A job that derives its changes from the table should call it before reading.
        """
        if not self.meta.has(_SCHEMA_FILE):
            if self.data.exists():
                raise ValueError(
                    f"{self.data.path} holds data but was not created as a table"
                )
            self.meta.create_text(_SCHEMA_FILE, self.schema.json())
        elif self.stored_schema() != self.schema:
            raise ValueError(f"{self.data.path} is a table with another schema")
        self.data.create()
        for staging_dir in self._unfinished_rewrites():
            self._publish(staging_dir)
            staging_dir.create_text(_DONE_FILE, "")
        return self

    def stored_schema(self) -> StructType:
        return StructType.fromJson(json.loads(self.meta.read_text(_SCHEMA_FILE)))

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the table's current rows. If `partitions` is given, all others are pruned before file listing."""
        if self._unfinished_rewrites():
            raise IncompleteRewriteError(
                f"Wait for the job that writes {self.name}, or run it again if it stopped."
            )
        reader = self.spark.read.schema(self.schema).option("basePath", self.data.path)
        if partitions is None and not self.data.is_empty():
            df = reader.parquet(self.data.path)
        elif existing_partitions := self._stored(partitions or ()):
            df = reader.parquet(*map(self._partition_path, existing_partitions)).filter(
                F.col(self.partition).isin(existing_partitions)
            )
        else:
            null_exprs = (
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
                for field in self.schema
            )
            return self.spark.range(1).selectExpr(*null_exprs).filter("false")
        return df.selectExpr(*self.schema.names)

    def append(self, rows: DataFrame | MaterializedRows) -> None:
        """Append rows without modifying existing files. Columns are matched by name, and missing ones are null."""
        self.ensure()
        rows = self._arrange(rows)
        with _apply_write_defaults(rows.sparkSession):
            append_parquet(self._writer(rows), self.data.path)

    def insert_missing(
        self, rows: DataFrame, keys: list[str], partitions: Iterable | None = None
    ) -> None:
        """Insert rows whose keys are not yet in the table, checking only `partitions` if given."""
        self.append(
            rows.join(self.ensure().read(partitions).select(keys), keys, "left_anti")
        )

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite an unpartitioned table. `rows` may be derived from the table itself."""
        if self.partition:
            raise ValueError("A partitioned table is changed with replace or update")
        if self.ensure().data.is_empty():
            self.append(rows)
        else:
            self._rewrite(self._arrange(rows))

    def pin(self, rows: DataFrame | MaterializedRows) -> MaterializedRows:
        """Materialize rows and collect their partition values.

        A write reads its input several times, and that input must not depend on the files being replaced.
        """
        if isinstance(rows, MaterializedRows):
            return rows
        rows, metrics = materialize_measured(
            rows, partitions=F.collect_set(self.partition)
        )
        return MaterializedRows(rows, set(metrics["partitions"]))

    def replace(
        self,
        rows: DataFrame | MaterializedRows,
        keys: list[str],
        also_delete: DataFrame | MaterializedRows | None = None,
    ) -> None:
        """Upsert by deleting existing rows whose keys appear in `rows` or `also_delete`, then inserting `rows`.

        A key must always map to the same partition. Partitions with nothing to delete are not rewritten.
        If the partition column is the only key, there is no join or shuffle. In that case `rows` should already
        be clustered by partition, as they are when read from the table.
        """
        if self.ensure().data.is_empty():
            self.append(rows)
            return
        rows, insert_partitions = self.pin(rows)
        delete_keys_df = rows.select(keys)
        affected_partitions = insert_partitions
        if also_delete is not None:
            also_delete, delete_partitions = self.pin(also_delete)
            delete_keys_df = delete_keys_df.union(also_delete.select(keys))
            affected_partitions = insert_partitions | delete_partitions
        if affected_partitions and keys == [self.partition]:
            self._rewrite(
                rows.to(self.schema),
                may_vanish=self._stored(affected_partitions - insert_partitions),
            )
            return
        stale_partitions = set()
        if affected_partitions := self._stored(affected_partitions):
            delete_keys_df = delete_keys_df.distinct()
            matched_df = self.read(affected_partitions).join(
                delete_keys_df, keys, "left_semi"
            )
            stale_partitions = set(
                matched_df.agg(F.collect_set(self.partition)).first()[0]
            )
        in_stale_partition = F.col(self.partition).isin(stale_partitions)
        if stale_partitions:
            candidates_df, unaffected_df = split_by_keys(
                self.read(stale_partitions), delete_keys_df
            )
            merged_df = candidates_df.join(
                delete_keys_df, keys, "left_anti"
            ).unionByName(rows.filter(in_stale_partition).to(self.schema))
            self._rewrite(
                unaffected_df.union(
                    self._arrange(MaterializedRows(merged_df, stale_partitions))
                ),
                may_vanish=stale_partitions - insert_partitions,
            )
        if insert_partitions - stale_partitions:
            self.append(
                MaterializedRows(
                    rows.filter(~in_stale_partition),
                    insert_partitions - stale_partitions,
                )
            )

    def update(
        self, updates: DataFrame | MaterializedRows, keys: list[str], columns: list[str]
    ) -> None:
        """Update `columns` on existing rows that match `updates`, which must have one row per key. Never inserts."""
        keys = [*keys, self.partition]
        updates, affected_partitions = self.pin(updates)
        if affected_partitions:
            updates = updates.select(*keys, F.struct(*columns).alias("change"))
            update_exprs = {
                name: F.expr(f"if(change IS NULL, {name}, change.{name})")
                for name in columns
            }
            candidates_df, unaffected_df = split_by_keys(
                self.ensure().read(affected_partitions),
                updates.select(*dict.fromkeys(keys)),
            )
            updated_df = candidates_df.join(updates, keys, "left").withColumns(
                update_exprs
            )
            self._rewrite(
                unaffected_df.union(
                    self._arrange(MaterializedRows(updated_df, affected_partitions))
                )
            )

    def _partition_path(self, value: object) -> str:
        return f"{self.data.path}/{self.partition}={value}"

    def _stored(self, partitions: Iterable) -> set:
        return {
            value for value in partitions if self.data.has(f"{self.partition}={value}")
        }

    def _arrange(self, rows: DataFrame | MaterializedRows) -> DataFrame:
        """Apply the table schema and rebalance if needed to avoid small files. Large partitions still get many tasks."""
        if isinstance(rows, MaterializedRows):
            if len(rows.partitions) <= _FEW_PARTITIONS_THRESHOLD:
                return rows.rows.to(self.schema)
            rows = rows.rows
        rows = rows.to(self.schema)
        return rows.hint("rebalance", self.partition) if self.partition else rows

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        rows = rows.orderBy(*self.order) if self.order else rows
        return rows.write.partitionBy(self.partition) if self.partition else rows.write

    def _rewrite(self, rows: DataFrame, may_vanish: Iterable = ()) -> None:
        staging_dir = OwnedFolder(self.spark, f"{self.meta.path}/staging")
        with _apply_write_defaults(rows.sparkSession):
            rows.write.parquet(f"{staging_dir.path}/rows")
        staging_dir.create_text(
            _READY_FILE, json.dumps({"may_vanish": sorted(map(str, may_vanish))})
        )
        self._publish(staging_dir)
        # Delete the marker file first, so a partially deleted directory is never mistaken for a staged rewrite.
        staging_dir.discard(_READY_FILE)
        staging_dir.discard()

    def _unfinished_rewrites(self) -> list[Folder]:
        staging_dirs = self.meta.subfolders("staging")
        return [
            folder
            for folder in staging_dirs
            if folder.has(_READY_FILE) and not folder.has(_DONE_FILE)
        ]

    def _publish(self, staging_dir: Folder) -> None:
        staged_df = self.spark.read.schema(self.schema).parquet(
            f"{staging_dir.path}/rows"
        )
        # Dynamic partition overwrite skips partitions that receive no rows, so truncate those first.
        for value in json.loads(staging_dir.read_text(_READY_FILE))["may_vanish"]:
            empty_df = staged_df.drop(self.partition).filter("false")
            empty_df.write.mode("overwrite").parquet(self._partition_path(value))
        self._overwrite(staged_df)

    def _overwrite(self, rows: DataFrame) -> None:
        with _apply_write_defaults(rows.sparkSession):
            self._writer(rows).mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).parquet(self.data.path)
