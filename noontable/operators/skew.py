"""Joins and per-key operations that stay parallel under data skew."""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noontable.sources.files import Folder
from noontable.sources.scratch import materialize, materialize_measured

SMALL_TABLE_BYTES = 2 * 2**20
SMALL_TABLE_MAX_FILES = 32
BROADCAST_KEYS = 1_000_000
TILE_ROWS = 1_000
JOINED_ROWS = 20_000
BITMAP_WORDS = 2**19


def spread(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition before a fan-out, with an explicit partition count so AQE does not coalesce the small input.

    Spark skips this shuffle if the rows were just grouped by the same keys; pass a hash of the keys instead.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def first_per_key(rows: DataFrame, keys: list[str], *order: Column | str) -> DataFrame:
    """Return the first row for each key in the given order.

    Spark also applies the rank limit before the shuffle, so each key shuffles one row per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter("place = 1").drop("place")


def concat_ordered_by_key(
    rows: DataFrame, keys: list[str], order: str, text: str, max_rows_per_key: int
) -> DataFrame:
    """Return one row per key, with its `text` values concatenated with commas in the given order.

    If `max_rows_per_key` exceeds `JOINED_ROWS`, the rows are range-partitioned, then sorted and concatenated
    in parallel, so the final aggregation only combines the partial results.
    """

    def concat_sorted(sort_col: str) -> Column:
        return F.expr(
            f"array_join(sort_array(collect_list(struct({sort_col} AS position, {text} AS item))).item, ',')"
        )

    if max_rows_per_key <= JOINED_ROWS:
        return rows.groupBy(*keys).agg(concat_sorted(order).alias(text))
    partitioned = rows.repartitionByRange(*keys, order).withColumn(
        "range", F.spark_partition_id()
    )
    return (
        partitioned.groupBy(*keys, "range")
        .agg(concat_sorted(order).alias(text))
        .groupBy(*keys)
        .agg(concat_sorted("range").alias(text))
    )


def repeat_rows(
    rows: DataFrame, repeat_count: Column, run_rows: int = 10_000
) -> DataFrame:
    """Replicate each row `repeat_count` times, dropping rows whose count is not positive.

    Large counts are split into batches of up to `run_rows` rows, which are generated in parallel.
    """
    batches = (
        rows.withColumn("times", repeat_count)
        .filter("times > 0")
        .withColumn("done", F.expr(f"explode(sequence(0L, times - 1, {run_rows}))"))
    )
    repeat_sql = f"explode(sequence(1L, least(times - done, {run_rows}))) AS repeat"
    return (
        spread(batches, *batches.columns)
        .selectExpr("*", repeat_sql)
        .select(rows.columns)
    )


def lookup_join(
    rows: DataFrame, summary: DataFrame, keys: list[str] | str, how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate that has one row per key and grows with the data.

    AQE splits a skewed key across tasks only if both join sides come directly from a shuffle, which
    an aggregate on the join key does not. The rebalance hint adds that shuffle and gives the planner
    the aggregate's runtime size, so it is broadcast only when it is actually small.
    """
    return rows.join(summary.hint("rebalance"), keys, how)


def is_broadcastable(table: DataFrame) -> bool:
    """Check whether a table is safe to broadcast, based on the number and total size of its input files."""
    files = table.inputFiles()
    file_sizes = (Folder(table.sparkSession, unquote(path)).size() for path in files)
    return (
        0 < len(files) <= SMALL_TABLE_MAX_FILES and sum(file_sizes) <= SMALL_TABLE_BYTES
    )


def broadcast_join_if_small(
    rows: DataFrame, lookup: DataFrame, keys: list[str] | str, how: str = "inner"
) -> DataFrame:
    """Join rows to a lookup table that is expected to stay small, such as the menu types or the bots.

    Uses a broadcast join if the table passes `is_broadcastable`, and falls back to `lookup_join` otherwise.
    """
    return (
        rows.join(F.broadcast(lookup), keys, how)
        if is_broadcastable(lookup)
        else lookup_join(rows, lookup, keys, how)
    )


def materialize_key_table(keys: DataFrame) -> DataFrame:
    """Materialize a narrow, fixed-width table, adding a broadcast hint if it has at most `BROADCAST_KEYS` rows.

    Broadcasting avoids shuffling the wide side of a join. Larger tables fall back to a shuffle join.
    """
    materialized, metrics = materialize_measured(keys, count=F.count("*"))
    return (
        F.broadcast(materialized)
        if metrics["count"] <= BROADCAST_KEYS
        else materialized
    )


def _bitmap_word_index(hash_col: Column) -> Column:
    return F.pmod(F.shiftright(hash_col, 6), F.lit(BITMAP_WORDS))


def _bitmap_bit_mask(hash_col: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), hash_col.bitwiseAND(63).cast("int")
    )


def _build_bitmap(rows: DataFrame, hash_col: Column) -> DataFrame:
    """Build a bitmap (a single-hash Bloom filter) over `hash_col`, as a table of at most `BITMAP_WORDS` rows."""
    return rows.groupBy(_bitmap_word_index(hash_col).alias("bitmap_word")).agg(
        F.bit_or(_bitmap_bit_mask(hash_col)).alias("bitmap_bits")
    )


def _split_by_bitmap(
    rows: DataFrame, hash_col: Column, bitmap: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose `hash_col` bit is set in `bitmap` and the rest, without shuffling either."""
    joined = rows.join(
        F.broadcast(bitmap),
        _bitmap_word_index(hash_col) == F.col("bitmap_word"),
        "left",
    )
    is_set = (
        F.coalesce("bitmap_bits", F.lit(0)).bitwiseAND(_bitmap_bit_mask(hash_col)) != 0
    )
    return joined.filter(is_set).select(rows.columns), joined.filter(~is_set).select(
        rows.columns
    )


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches of `keys`. Only the former need a join.

    Neither output is shuffled. The broadcast bitmap is bounded in size: more keys only add false positives.
    """
    key_hash = F.xxhash64(*keys.columns)
    typed_keys = keys.select(
        [
            F.col(name).try_cast(rows.schema[name].dataType).alias(name)
            for name in keys.columns
        ]
    )
    return _split_by_bitmap(rows, key_hash, _build_bitmap(typed_keys, key_hash))


def count_row_occurrences(rows: DataFrame) -> DataFrame:
    """Return each distinct row with its exact `count`. Intended for wide rows with few duplicates.

    Row hashes are counted first, so only possible duplicates are shuffled and compared in full.
    The input is scanned several times.
    """
    row_hash = F.xxhash64(*rows.columns)
    duplicate_hashes = (
        rows.groupBy(row_hash.alias("digest")).count().filter("count > 1")
    )
    possible_duplicates, unique_rows = _split_by_bitmap(
        rows, row_hash, materialize(_build_bitmap(duplicate_hashes, F.col("digest")))
    )
    return unique_rows.selectExpr("*", "1L AS count").union(
        materialize(possible_duplicates.groupBy(rows.columns).count())
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: list[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run an inner many-to-many join, salting skewed keys into tiles of about `tile_rows` rows per side.

    A skewed key can be small in bytes and still produce most of the output, which AQE cannot detect.
    Each matching pair is joined in exactly one tile. Both inputs are scanned twice.
    """
    skewed_keys, metrics = materialize_measured(
        left.selectExpr(*keys, "true AS is_left")
        .union(right.selectExpr(*keys, "false AS is_left"))
        .groupBy(*keys)
        .agg(
            F.expr(f"ceil(count_if(is_left) / {tile_rows}) AS left_tiles"),
            F.expr(f"ceil(count_if(NOT is_left) / {tile_rows}) AS right_tiles"),
        )
        .filter("left_tiles * right_tiles > 1"),
        keys=F.count("*"),
    )
    if not metrics["keys"]:
        return left.join(right, keys)

    tile_key = [*keys, "left_tile", "right_tile"]

    def assign_tiles(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        salted = rows.join(skewed_keys, keys, "left").selectExpr(
            *rows.columns,
            f"pmod(xxhash64({', '.join(rows.columns)}), coalesce({side}_tiles, 1)) AS {side}_tile",
            f"explode(sequence(0L, coalesce({other_side}_tiles, 1) - 1)) AS {other_side}_tile",
        )
        return spread(salted, *tile_key)

    return (
        assign_tiles(left, "left", "right")
        .join(assign_tiles(right, "right", "left"), tile_key)
        .drop("left_tile", "right_tile")
    )
