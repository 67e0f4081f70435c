"""Segment voters by taste, using k-means on the share of each voter's votes that went to each menu type."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from noontable.operators.polls import stored_votes
from noontable.operators.skew import lookup_join, broadcast_join_if_small
from noontable.sources.scratch import materialize, materialize_measured

# For clustering, menu types map to features by index modulo this limit. Reported distances always use all types.
MAX_FEATURES = 256
MIN_PARTITIONS = 4
VOTERS_PER_PARTITION = 500_000


def _build_voter_profiles(
    polls: DataFrame, menu_types: DataFrame, min_votes: int
) -> DataFrame:
    """Return `vote_count` and a sparse `profile` (vote `share` by menu type index) for voters with at least `min_votes`."""
    indexed_types = menu_types.select(
        "menu_slug",
        (F.row_number().over(Window.orderBy("menu_slug")) - 1).alias("number"),
    )
    return (
        broadcast_join_if_small(
            stored_votes(polls, ("menu_slug",)), indexed_types, "menu_slug"
        )
        .groupBy("user_id", "number")
        .count()
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("vote_count"),
            F.expr("sort_array(collect_list(struct(number, count))) AS counts"),
        )
        .filter(f"vote_count >= {min_votes}")
        .withColumn(
            "profile",
            F.expr(
                "transform(counts, c -> struct(c.number, c.count / vote_count AS share))"
            ),
        )
        .drop("counts")
    )


def _with_centroid_distances(assignments: DataFrame) -> DataFrame:
    shares = assignments.selectExpr(
        "user_id", "vote_count", "segment", "inline(profile)"
    )
    segment_sizes = F.broadcast(assignments.groupBy("segment").count())
    centroids = (
        shares.join(segment_sizes, "segment")
        .groupBy("segment", "number", "count")
        .agg(F.expr("sum(share) / count AS mean"))
        .withColumn(
            "centre_square",
            F.sum(F.col("mean") ** 2).over(Window.partitionBy("segment")),
        )
    )
    # Menu types that a voter never chose contribute the remainder of the centroid's squared norm.
    squared_distance_sql = (
        "sum(pow(share - mean, 2)) + max(centre_square) - sum(pow(mean, 2))"
    )
    return (
        lookup_join(shares, centroids, ["segment", "number"])
        .groupBy("user_id", "vote_count", "segment")
        .agg(
            F.expr(
                f"round(sqrt(greatest(round({squared_distance_sql}, 13), 0)), 8) AS distance"
            )
        )
    )


def cluster_voters(
    polls: DataFrame,
    menu_types: DataFrame,
    num_segments: int = 5,
    min_votes: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Assign each voter with at least `min_votes` a 1-based `segment` and their `distance` from its centroid."""
    profiles, metrics = materialize_measured(
        _build_voter_profiles(polls, menu_types, min_votes),
        people=F.count("*"),
        types=F.max(F.array_max("profile.number")) + 1,
    )
    if not metrics["people"]:
        return profiles.selectExpr(
            "user_id", "vote_count", "1L AS segment", "0D AS distance"
        )
    feature_value_sql = f"aggregate(profile, 0D, (total, p) -> total + if(p.number % {MAX_FEATURES} = axis, p.share, 0))"
    features = array_to_vector(
        F.expr(
            f"transform(sequence(0, {min(metrics['types'], MAX_FEATURES) - 1}), axis -> {feature_value_sql})"
        )
    )
    # Deduplicate profiles into weighted points. Initialization samples by position, so fix the partitioning and order.
    weighted_points = (
        profiles.groupBy("profile")
        .count()
        .repartition(
            MIN_PARTITIONS + metrics["people"] // VOTERS_PER_PARTITION, "profile"
        )
        .sortWithinPartitions("profile")
        .withColumn("features", features)
    )
    model = KMeans(
        k=num_segments, seed=seed, weightCol="count", tol=1e-3, solver="row"
    ).fit(weighted_points)
    assignments = model.transform(profiles.withColumn("features", features))
    return _with_centroid_distances(
        materialize(
            assignments.selectExpr(*profiles.columns, "prediction + 1L AS segment")
        )
    )
