"""Read source tables from a data directory, where each is a `<table>.parquet` file or directory."""

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from noontable.functions.dates import message_day, to_utc_date
from noontable.sources.files import Folder, append_parquet
from noontable.sources.schemas import SOURCE_TABLE_SCHEMAS

# Cap the micro-batch size so a failure while processing a backlog only requires reprocessing one batch.
BATCH_BYTES = 256 * 2**30

# Tables written to `day=...` partitions, mapped to the expression that computes the partition value.
LANDING_PARTITION_EXPRS: dict[str, Callable[[], Column]] = {
    "page_captures": lambda: F.col("menu_date"),
    "poll_messages": lambda: to_utc_date("created_at"),
    "reaction_payloads": message_day,
}


def _is_partitioned_by_day(table_dir: Folder, name: str) -> bool:
    """Return whether the table uses, or can use, the `day` partitioning of `append_to_source`.

    In this layout the data files contain every column of the schema.
    """
    return name in LANDING_PARTITION_EXPRS and table_dir.partition_columns() <= {"day"}


def read_table(
    spark: SparkSession, data_dir: str, name: str, days: Iterable[dt.date] | None = None
) -> DataFrame:
    """Read a source table with its declared schema.

    If `days` is given, other day partitions are pruned before file listing. Unpartitioned files are always read.
    """
    table_dir = Folder(spark, f"{data_dir}/{name}.parquet")
    reader = spark.read.schema(SOURCE_TABLE_SCHEMAS[name])
    if not _is_partitioned_by_day(table_dir, name):
        return reader.parquet(table_dir.path)
    reader = reader.option("recursiveFileLookup", True)
    if days is None or not table_dir.partition_columns():
        return reader.parquet(table_dir.path)
    day_dirs = {f"day={day}" for day in days}
    entries = [
        entry
        for entry in table_dir.names()
        if entry in day_dirs or not entry.startswith(("day=", "_", "."))
    ]
    return reader.parquet(*(f"{table_dir.path}/{entry}" for entry in entries))


def read_for_polls(data_dir: str, name: str, polls_df: DataFrame) -> DataFrame:
    """Read `poll_messages` or `reaction_payloads`, pruned to the partitions relevant to the given polls."""
    spark = polls_df.sparkSession
    if not Folder(spark, f"{data_dir}/{name}.parquet").partition_columns():
        return read_table(spark, data_dir, name)
    return read_table(
        spark,
        data_dir,
        name,
        polls_df.agg(F.collect_set(LANDING_PARTITION_EXPRS[name]())).first()[0],
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several source tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a source table as a file stream."""
    batch_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BATCH_BYTES}
    )
    reader = spark.readStream.schema(SOURCE_TABLE_SCHEMAS[name]).options(**batch_limit)
    table_dir = Folder(spark, f"{data_dir}/{name}.parquet")
    if table_dir.is_file():
        # The streaming file source rejects a path to a single file, but accepts a glob that matches one.
        return reader.parquet(f"{data_dir}/{{{name}}}.parquet")
    return reader.option(
        "recursiveFileLookup", _is_partitioned_by_day(table_dir, name)
    ).parquet(table_dir.path)


def repartition_captures(captures_df: DataFrame) -> DataFrame:
    """Repartition captures to the default parallelism if the scan has fewer partitions than that.

    HTML compresses so well that a single split can take minutes to parse. Large scans are not shuffled.
    """
    parallelism = captures_df.sparkSession.sparkContext.defaultParallelism
    return (
        captures_df.repartition(parallelism, "capture_id")
        if captures_df.rdd.getNumPartitions() < parallelism
        else captures_df
    )


def read_captures(
    spark: SparkSession, data_dir: str, days: list[dt.date] | None = None
) -> DataFrame:
    """Read page captures, repartitioned for parallel parsing."""
    return repartition_captures(read_table(spark, data_dir, "page_captures", days))


def read_scrape_tables(
    spark: SparkSession, data_dir: str, days: list[dt.date] | None = None
) -> list[DataFrame]:
    """Read the inputs of a menu snapshot: page captures, branches and menu types."""
    return [
        read_captures(spark, data_dir, days),
        *read_tables(spark, data_dir, "branches", "menu_types"),
    ]


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return Folder(spark, data_dir).has(f"{name}.parquet")


def append_to_source(df: DataFrame, data_dir: str, name: str) -> None:
    """Append rows to a directory-backed source table as new files, which streaming readers pick up."""
    table_dir = Folder(df.sparkSession, f"{data_dir}/{name}.parquet")
    df = df.to(StructType.fromDDL(SOURCE_TABLE_SCHEMAS[name]))
    if name not in LANDING_PARTITION_EXPRS:
        append_parquet(df.write, table_dir.path)
    elif _is_partitioned_by_day(table_dir, name):
        append_parquet(
            df.withColumn("day", LANDING_PARTITION_EXPRS[name]()).write.partitionBy(
                "day"
            ),
            table_dir.path,
        )
    else:
        raise ValueError(
            f"{table_dir.path} is partitioned in a way that new rows cannot follow"
        )
