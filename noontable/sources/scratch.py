"""Scratch storage in the cluster's shared checkpoint directory, so intermediate results survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from noontable.sources.files import OwnedFolder

_current_scope: ContextVar[OwnedFolder | None] = ContextVar("scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, or else one within the SQL warehouse."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"{warehouse_dir}/scratch"


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a scratch directory that is deleted when the enclosing `scratch_scope` or the application exits."""
    if scope := _current_scope.get():
        return OwnedFolder(spark, scope.path).path
    scratch_dir = OwnedFolder(spark, get_scratch_root(spark))
    scratch_dir.discard_on_exit()
    return scratch_dir.path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit, so they do not accumulate in long-running jobs."""
    scope_dir = OwnedFolder(spark, get_scratch_root(spark))
    token = _current_scope.set(scope_dir)
    try:
        yield
    finally:
        _current_scope.reset(token)
        scope_dir.discard()


def _write_and_read(
    rows: DataFrame, path: str, metrics: dict[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    observed_df = (
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
        if metrics
        else rows
    )
    observed_df.write.parquet(f"{path}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{path}/rows"), (
        observation.get if metrics else {}
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, computing it once and truncating its lineage.

    Unlike `checkpoint()`, Parquet supports downstream column pruning and gives the planner the actual
    size, instead of an estimate that compounds with every loop iteration.
    """
    return materialize_measured(rows)[0]


def materialize_measured(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute global aggregate `metrics` in the same pass."""
    return _write_and_read(rows, create_scratch_dir(rows.sparkSession), metrics)


@contextmanager
def reused(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame to executor disk for all actions in the block, and unpersist it on exit.

    Unlike `materialize`, this preserves partitioning. Partitions lost with an executor are recomputed, so the
    DataFrame must not be used after its source has changed.
    """
    try:
        yield rows.persist(StorageLevel.DISK_ONLY)
    finally:
        rows.unpersist()


class IterationCheckpointer:
    """Checkpoints each iteration of a loop to scratch storage, keeping only the latest checkpoint on disk."""

    def __init__(self, spark: SparkSession):
        self._root = create_scratch_dir(spark)
        self._latest: OwnedFolder | None = None

    def materialize(self, rows: DataFrame) -> DataFrame:
        return self.materialize_measured(rows)[0]

    def materialize_measured(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        previous_dir, self._latest = self._latest, OwnedFolder(
            rows.sparkSession, self._root
        )
        result = _write_and_read(rows, self._latest.path, metrics)
        if previous_dir:
            previous_dir.discard()
        return result
