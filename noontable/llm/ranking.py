"""Assign row numbers within a few large groups, using salting to avoid sorting a whole group in one task."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_within_key(
    df: DataFrame, key: str, identity_cols: list[str], row_count: int
) -> DataFrame:
    """Number the rows of each non-null `key` consecutively from 0. Return the struct `row` and its `rank`.

    Each key is salted into about sqrt(`row_count`) buckets. Rows are numbered within their bucket and offset by a
    running sum of bucket sizes, so both windows have partitions of at most about sqrt(`row_count`) rows. The order
    is arbitrary but depends only on `identity_cols`, never on the partitioning of `df`, which is read twice.
    """
    salt = F.pmod(F.xxhash64(*identity_cols), F.lit(math.isqrt(row_count) + 1))
    salted_df = df.select(
        F.col(key).alias("key"), salt.alias("salt"), F.struct("*").alias("row")
    )
    bucket_end = F.sum("count").over(Window.partitionBy("key").orderBy("salt"))
    bucket_offsets_df = (
        salted_df.groupBy("key", "salt")
        .count()
        .select("key", "salt", (bucket_end - F.col("count")).alias("first"))
    )
    bucket_window = Window.partitionBy("key", "salt").orderBy(
        *(F.col("row")[name] for name in identity_cols)
    )
    numbered_df = salted_df.withColumn("place", F.row_number().over(bucket_window) - 1)
    return numbered_df.join(bucket_offsets_df, ["key", "salt"]).selectExpr(
        "row", "first + place AS rank"
    )
