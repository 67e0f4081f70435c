"""Fuzzy matching and clustering of dish names that differ only by case, accents, spacing or a typo.

Names are joined on blocking keys that omit the substrings where an edit may occur. No match is missed,
full names are compared, and names that share no key are never compared.
"""

from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noontable.functions.text import fold_spelling
from noontable.operators.calories import (
    deduplicate_calorie_lookup,
    get_distinct_dish_names,
)
from noontable.operators.graph import connected_components
from noontable.operators.offers import get_offered_dishes
from noontable.operators.skew import lookup_join, spread, tiled_join
from noontable.sources.scratch import materialize

NUM_BLOCKS = 6
CHUNK_LENGTH = 256


def _add_blocking_keys(
    names: DataFrame, column: str, shifts: tuple[int, ...]
) -> DataFrame:
    """Add a blocking `key` for every pair of blocks: a hash of the name with those two blocks removed.

    Two edits affect at most two blocks of a stored name, which is indexed with shift 0 only. A misspelled
    name matches that key by probing all `shifts`, the amounts by which an edit can change a block's length.
    """
    variants_sql = ", ".join(
        f"struct({first} AS first, {second} AS second, {first_shift} AS early, {second_shift} AS late)"
        for (first, second), first_shift, second_shift in product(
            combinations(range(NUM_BLOCKS), 2), shifts, shifts
        )
        # Adjacent blocks have no text between them, so only the sum of the shifts matters.
        if second > first + 1 or first_shift - second_shift in (0, 1)
    )

    def block_offset(block: str) -> str:
        return f"int(size * ({block}) DIV {NUM_BLOCKS})"

    return (
        spread(names, F.xxhash64(column))
        .selectExpr("*", f"length({column}) AS own_size")
        .selectExpr("*", f"inline(array({variants_sql}))")
        .selectExpr("*", "own_size - early - late AS size")
        .selectExpr(
            *names.columns,
            f"""xxhash64(size, first, second,
                         left({column}, {block_offset("first")}),
                         substr({column}, {block_offset("first + 1")} + early + 1, {block_offset("second")} - {block_offset("first + 1")}),
                         substr({column}, {block_offset("second + 1")} + early + late + 1)) AS key""",
        )
    )


def fuzzy_match_dish_names(menus: DataFrame, calorie_lookup: DataFrame) -> DataFrame:
    """Match each dish missing from the lookup to the closest stored dish within edit distance 2, if any."""
    lookup = deduplicate_calorie_lookup(calorie_lookup).withColumn(
        "is_stored", F.lit(True)
    )
    names = materialize(
        get_distinct_dish_names(menus)
        .join(lookup, "dish", "full")
        .withColumn("folded", fold_spelling("dish"))
    )
    unmatched = names.filter("is_stored IS NULL").select("dish", "folded")
    known_names = (
        names.filter("is_stored AND folded != ''")
        .groupBy(F.col("folded").alias("known"))
        .agg(F.expr("min(struct(dish AS matched_dish, approx_calories)) AS match"))
    )
    index = materialize(_add_blocking_keys(known_names, "known", (0,)))
    probe_names = unmatched.filter("folded != ''").select("folded").distinct()
    probes = materialize(
        _add_blocking_keys(probe_names, "folded", (-1, 0, 1)).join(
            index, "key", "left_semi"
        )
    )
    best_matches = (
        tiled_join(probes, index, ["key"])
        .withColumn("edit_distance", F.levenshtein("folded", "known", 2).cast("bigint"))
        .filter("edit_distance >= 0")
        .groupBy("folded")
        .agg(F.expr("min(struct(edit_distance, match)) AS best"))
    )
    return lookup_join(unmatched, best_matches, "folded", "left").select(
        "dish",
        "best.match.matched_dish",
        "best.edit_distance",
        "best.match.approx_calories",
    )


def _build_chunks_sql(text_sql: str) -> str:
    """Build SQL that splits a string of length `size` into chunks, each with a digest of the preceding text."""
    return f"""transform(sequence(0, size, {CHUNK_LENGTH}), start -> struct(
        md5(left({text_sql}, start)) AS digest, substr({text_sql}, start + 1, {CHUNK_LENGTH}) AS letters))"""


def _build_prefix_key_sql(chunks_col: str, prefix_length: str) -> str:
    """Build SQL for two bounded-size values that identify a chunked string's first `prefix_length` characters."""
    chunk = f"{chunks_col}[int(({prefix_length}) DIV {CHUNK_LENGTH})]"
    return f"{chunk}.digest, left({chunk}.letters, int(({prefix_length}) % {CHUNK_LENGTH}))"


def _find_single_edit_edges(names: DataFrame) -> DataFrame:
    """Return edges that connect the `name_id`s whose normalized names are within edit distance 1.

    Such names share a prefix and a suffix around a gap of zero or one character. All names with the same
    context are within one edit of each other, so linking each to the group's lowest ID is sufficient.
    """
    join_keys = ["forward", "backward"]
    prefix = _build_prefix_key_sql("from_start", "gap DIV 2")
    suffix = _build_prefix_key_sql("from_end", "size - (gap + 1) DIV 2")
    contexts = (
        spread(names.filter("folded != ''"), "name_id")
        .withColumn("size", F.length("folded"))
        .withColumns(
            {
                "from_start": F.expr(_build_chunks_sql("folded")),
                "from_end": F.expr(_build_chunks_sql("reverse(folded)")),
            }
        )
        .withColumn("gap", F.expr("explode(sequence(0, 2 * size))"))
        .selectExpr(
            "name_id",
            f"xxhash64({prefix}, {suffix}) AS forward",
            f"xxhash64(1, {suffix}, {prefix}) AS backward",
        )
    )
    shared_contexts = materialize(
        contexts.groupBy(*join_keys)
        .agg(F.min("name_id").alias("first_id"), F.max("name_id").alias("last_id"))
        .filter("first_id < last_id")
    )
    return contexts.join(shared_contexts, join_keys).select("name_id", "first_id")


def cluster_dish_names(menus: DataFrame) -> DataFrame:
    """Cluster dish names connected by single edits. The spelling used by the most branches is canonical."""
    names = materialize(
        get_offered_dishes(menus)
        .groupBy("dish")
        .agg(F.count_distinct("branch_id").alias("branch_count"))
        .withColumns(
            {
                "folded": fold_spelling("dish"),
                "name_id": F.monotonically_increasing_id(),
            }
        )
    )
    components = connected_components(_find_single_edit_edges(names)).withColumnRenamed(
        "node", "name_id"
    )
    members = names.join(components, "name_id", "left").withColumn(
        "component", F.coalesce("component", "name_id")
    )
    clusters = members.groupBy("component").agg(
        F.expr("min(struct(-branch_count, dish)).dish AS canonical_dish"),
        F.count("*").alias("cluster_size"),
    )
    return lookup_join(members, clusters, "component").select(
        "dish", "canonical_dish", "cluster_size", "branch_count"
    )
