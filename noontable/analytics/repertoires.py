"""Find branches with similar dish sets using MinHash locality-sensitive hashing (LSH).

LSH banding generates candidate pairs, a 1-bit MinHash sketch prefilters them, and exact counts verify the rest.
Most candidates are false positives, and without the prefilter each would cost one join row per dish.
"""

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noontable.operators.offers import get_offered_dishes
from noontable.operators.skew import lookup_join, spread, tiled_join
from noontable.sources.scratch import materialize, materialize_measured

# High-end estimate of the similarity between two unrelated branches due to chain-wide dishes.
BACKGROUND_SIMILARITY = 0.15
# Number of a branch's dishes hashed in the same task, and therefore pre-aggregated before the shuffle.
DISHES_PER_SHARD = 10_000
# Maximum number of 64-bit words the prefilter compares, and its share of the false negative budget.
SKETCH_WORDS = 8
PREFILTER_FALSE_NEGATIVE_SHARE = 0.01


def choose_lsh_params(
    num_dish_sets: int, min_similarity: float, false_negative_rate: float
) -> tuple[int, int]:
    """Return the number of hashes per band and the number of bands.

    Band size grows with the number of dish sets, so each set collides with about one unrelated set per
    band. The band count is chosen so that a pair at `min_similarity` is missed at `false_negative_rate`.
    """
    band_size = max(
        3, math.ceil(math.log(max(num_dish_sets, 1)) / -math.log(BACKGROUND_SIMILARITY))
    )
    return band_size, math.ceil(
        -math.log(false_negative_rate) / min_similarity**band_size
    )


def compute_max_hamming_distance(
    num_bits: int, min_similarity: float, false_negative_rate: float
) -> int:
    """Return the sketch distance a pair at `min_similarity` exceeds with probability at most `false_negative_rate`."""
    mismatch_prob = (1 - min_similarity) / 2
    pmf = (
        math.comb(num_bits, n)
        * mismatch_prob**n
        * (1 - mismatch_prob) ** (num_bits - n)
        for n in range(num_bits)
    )
    return sum(cdf < 1 - false_negative_rate for cdf in accumulate(pmf))


def _assign_lsh_buckets(dishes: DataFrame, band_size: int, num_bands: int) -> DataFrame:
    """Compute each dish set's `bucket` per band, packing the lowest bit of each MinHash value into `bits`."""
    minhashes = [
        f"min(xxhash64(dish_hash, band * {band_size} + {i}))" for i in range(band_size)
    ]
    bits_sql = " | ".join(
        f"shiftleft({minhash} & 1, {i})" for i, minhash in enumerate(minhashes)
    )
    bucket_sql = f"xxhash64(band, {', '.join(minhashes)})"
    return materialize(
        spread(
            dishes,
            "repertoire",
            F.expr(f"pmod(xxhash64(dish), ceil(size / {DISHES_PER_SHARD}))"),
        )
        .selectExpr("repertoire", "xxhash64(dish) AS dish_hash")
        # Sort by dish set so the aggregation buffers being updated stay in the CPU cache.
        .sortWithinPartitions("repertoire")
        .withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(num_bands - 1))))
        .groupBy("repertoire", "band")
        .agg(
            F.expr(f"{bucket_sql} AS bucket"),
            F.expr(f"{bits_sql} AS bits"),
            F.count("*").alias("size"),
        )
    )


def _find_candidate_pairs(
    dishes: DataFrame,
    num_dish_sets: int,
    min_similarity: float,
    false_negative_rate: float,
) -> DataFrame:
    band_size, num_bands = choose_lsh_params(
        num_dish_sets,
        min_similarity,
        false_negative_rate * (1 - PREFILTER_FALSE_NEGATIVE_SHARE),
    )
    buckets = _assign_lsh_buckets(dishes, band_size, num_bands)

    bands_per_word = 64 // band_size
    sketched_bands = min(num_bands, SKETCH_WORDS * bands_per_word)
    word_indices = range(math.ceil(sketched_bands / bands_per_word))
    packed_sql = f"bit_or(shiftleft(bits, band % {bands_per_word} * {band_size}))"
    sketch = F.array(
        *(
            F.expr(f"{packed_sql} FILTER (WHERE band DIV {bands_per_word} = {i})")
            for i in word_indices
        )
    )
    sketched = lookup_join(
        buckets, buckets.groupBy("repertoire").agg(sketch.alias("sketch")), "repertoire"
    )
    left, right = (
        sketched.selectExpr(
            "bucket",
            f"repertoire AS {side}",
            f"size AS size_{side}",
            f"sketch AS sketch_{side}",
        )
        for side in "ab"
    )
    distance_sql = " + ".join(
        f"bit_count(sketch_a[{i}] ^ sketch_b[{i}])" for i in word_indices
    )
    max_distance = compute_max_hamming_distance(
        sketched_bands * band_size,
        min_similarity,
        false_negative_rate * PREFILTER_FALSE_NEGATIVE_SHARE,
    )
    candidates = tiled_join(left, right, ["bucket"]).filter(
        f"a < b AND {distance_sql} <= {max_distance}"
    )
    return candidates.select("a", "b", "size_a", "size_b").distinct()


def _group_identical_dish_sets(branch_dishes: DataFrame) -> DataFrame:
    """Assign each branch a `repertoire`: the lowest branch ID with the same dish set, compared by 128-bit digest."""
    digests = branch_dishes.groupBy("branch_id").agg(
        F.expr(
            "struct(count(*) AS size, bit_xor(xxhash64(dish)), bit_xor(xxhash64(1, dish))) AS digest"
        )
    )
    representatives = digests.groupBy("digest").agg(
        F.min("branch_id").alias("repertoire")
    )
    return lookup_join(digests, representatives, "digest").select(
        "branch_id", "repertoire", "digest.size"
    )


def find_similar_branches(
    menus: DataFrame, min_similarity: float = 0.5, false_negative_rate: float = 0.01
) -> DataFrame:
    """Return pairs of branches whose dish sets have a Jaccard similarity of at least `min_similarity`.

    All reported values are exact. A pair at the threshold is missed with probability `false_negative_rate`,
    and a more similar pair far less often. Identical dish sets are deduplicated before searching and counting.
    """
    branch_dishes = materialize(
        get_offered_dishes(menus).select("branch_id", "dish").distinct()
    )
    members, metrics = materialize_measured(
        _group_identical_dish_sets(branch_dishes),
        repertoires=F.expr("count_if(branch_id = repertoire)"),
    )
    dishes = branch_dishes.join(members.filter("branch_id = repertoire"), "branch_id")
    similar_pairs = (
        _find_candidate_pairs(
            dishes, metrics["repertoires"], min_similarity, false_negative_rate
        )
        .filter(f"least(size_a, size_b) >= {min_similarity} * greatest(size_a, size_b)")
        .join(dishes.selectExpr("repertoire AS a", "dish"), "a")
        .join(dishes.selectExpr("repertoire AS b", "dish"), ["b", "dish"])
        .groupBy("a", "b")
        .agg(
            F.expr("count(*) AS shared_dishes"),
            F.expr("count(*) / (max(size_a + size_b) - count(*)) AS similarity"),
        )
        .filter(f"similarity >= {min_similarity}")
    )
    # Pair each branch with the similar dish sets and with its own.
    matches = materialize(
        similar_pairs.join(members.selectExpr("repertoire AS a", "branch_id"), "a")
        .selectExpr(
            "branch_id",
            "b AS repertoire",
            "shared_dishes",
            "similarity",
            "false AS is_own",
        )
        .union(members.selectExpr("branch_id", "repertoire", "size", "1d", "true"))
    )
    return (
        tiled_join(
            matches,
            members.selectExpr("repertoire", "branch_id AS partner_id"),
            ["repertoire"],
        )
        .filter("NOT is_own OR branch_id < partner_id")
        .selectExpr(
            "least(branch_id, partner_id) AS branch_a",
            "greatest(branch_id, partner_id) AS branch_b",
            "shared_dishes",
            "similarity",
        )
    )
