"""Shared helpers for starting streaming queries and logging their input.

Late data must be counted no matter how late it arrives, so jobs keep their state in tables partitioned by day
rather than in the state store. A batch reads only the affected partitions, so completed days cost only disk
space. Duplicate rows in these tables do not affect results, which makes replaying a batch idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from noontable.sources.scratch import scratch_scope
from noontable.sources.store import Store
from noontable.sources.tables import Table


def start(
    store: Store,
    name: str,
    rows: DataFrame,
    write_batch: Callable[[DataFrame], None],
    every: str | None = None,
    even_if_idle: bool = False,
) -> StreamingQuery:
    """Start a streaming query that resumes from its checkpoint in the store.

    `every` is the trigger interval, such as '1 minute'. If omitted, the call blocks until all available input
    is processed. An interrupted batch is replayed on restart, so `write_batch` must be idempotent. With
    `even_if_idle`, each call writes at least one batch, even if it is empty.
    """
    has_written = False

    def process_batch(batch_df: DataFrame, _batch_id: int | None = None) -> None:
        nonlocal has_written
        with scratch_scope(store.spark):
            write_batch(batch_df)
        has_written = True

    def run_empty_batch_if_needed() -> None:
        if even_if_idle and not has_written:
            process_batch(store.spark.createDataFrame([], rows.schema).limit(0))

    writer = rows.writeStream.option(
        "checkpointLocation", store.stream_checkpoint(name)
    ).foreachBatch(process_batch)
    if every:
        run_empty_batch_if_needed()
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    run_empty_batch_if_needed()
    return query


def append_and_read_matching_rows(
    log_table: Table, batch_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Append a batch to a log table, and return the distinct logged rows that match it on partition and `keys`."""
    materialized_batch = log_table.pin(batch_df.select(log_table.schema.names))
    log_table.append(materialized_batch)
    keys = [*keys, log_table.partition]
    return (
        log_table.read(materialized_batch.partitions)
        .join(materialized_batch.rows.select(keys).distinct(), keys, "left_semi")
        .distinct()
    )
