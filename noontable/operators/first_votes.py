"""Measure how soon voting starts on a posted ballot, without a range join between receipts and votes.

The hour after a posting spans two consecutive hourly buckets. Each posting emits a boundary marker in
both, and a running count within each bucket gives the number of votes before and after each marker.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from noontable.domain import MESSAGE_KEY

POSTING_KEY = [*MESSAGE_KEY, "posted_at"]

# Salting spreads the votes for one message and hourly bucket across up to this many tasks.
NUM_SALT_BUCKETS = 16


def count_first_hour_votes(
    postings: DataFrame, add_events: DataFrame, num_salts: int = NUM_SALT_BUCKETS
) -> DataFrame:
    """Count the add events on each posting's message in its first hour, and find the earliest one.

    Both `postings` and `add_events` must already be deduplicated.
    """
    markers = postings.selectExpr(
        *POSTING_KEY,
        "stack(2, posted_at, true, posted_at + INTERVAL 1 HOUR, false) AS (ts, opens)",
    ).selectExpr("*", f"explode(sequence(0L, {num_salts - 1}L)) AS salt")
    votes = add_events.selectExpr(
        *MESSAGE_KEY,
        "ts",
        "ts AS voted_at",
        f"pmod(xxhash64(event_id), {num_salts}) AS salt",
    )

    # Sort newest first, so the votes preceding a marker are those at or after its timestamp.
    bucket_window = Window.partitionBy(*MESSAGE_KEY, "hour", "salt").orderBy(
        F.desc("ts"), F.desc_nulls_last("voted_at")
    )
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        votes.unionByName(markers, allowMissingColumns=True)
        .withColumn("hour", F.expr("floor(unix_seconds(ts) / 3600)"))
        .withColumns(
            {
                "later_votes": F.count("voted_at").over(running_window),
                "next_vote": F.min("voted_at").over(running_window),
                "earlier_votes": F.count("voted_at").over(full_window)
                - F.count("voted_at").over(running_window),
                "first_vote": F.min("voted_at").over(full_window),
            }
        )
        .filter("opens IS NOT NULL")
        .groupBy(*POSTING_KEY)
        .agg(
            F.expr("sum(if(opens, later_votes, earlier_votes)) AS first_hour_adds"),
            F.expr(
                "min(CASE WHEN opens THEN next_vote WHEN earlier_votes > 0 THEN first_vote END) AS first_vote_at"
            ),
        )
        .withColumn(
            "delay_seconds",
            F.expr("(unix_micros(first_vote_at) - unix_micros(posted_at)) / 1e6"),
        )
    )
