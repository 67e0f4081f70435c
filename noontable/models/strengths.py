"""Rate main dishes by the votes they received against other dishes on the same ballot.

Voters are assumed to choose an entry with probability proportional to its dish's strength. The MAP strengths are
the fixed point of `(1 + votes) / (1 + sum of n / W)`, where the sum runs over a dish's entries, n is the poll's
votes and W its total strength (Caron and Doucet, 2012). Fixed-point iteration converges slowly on imbalanced
polls, so the strictly concave log posterior is maximized by L-BFGS with backtracking line search instead. Each
pass is a join and two aggregations and collects a few dozen sums, so the strengths themselves stay distributed.
"""

from itertools import count, islice

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noontable.domain import POLL_KEY
from noontable.operators.polls import get_collected_polls
from noontable.sources.scratch import IterationCheckpointer, materialize_measured

LBFGS_HISTORY_SIZE = 24
MIN_PARTITION_ENTRIES = 20_000
_MAX_STEP_SIZE = 4
_SUMMATION_TOLERANCE = 1e-12


def _dot_products(history_col: str, vector_sql: str, history_size: int) -> Column:
    return F.expr(
        f"array({', '.join(f'sum({history_col}[{i}] * {vector_sql})' for i in range(history_size))})"
    )


def _linear_combination_sql(history_col: str, weights: np.ndarray) -> str:
    return " + ".join(
        [
            "0D",
            *(
                f"{weight!r}D * {history_col}[{i}]"
                for i, weight in enumerate(weights.tolist())
            ),
        ]
    )


def _lbfgs_direction_sql(
    dishes: DataFrame, step_dot_grad: np.ndarray, step_dot_grad_diff: np.ndarray
) -> str:
    """Return SQL for the search direction, solving the L-BFGS two-loop recursion as triangular systems of dot products.

    The `steps` column holds the recent updates, newest first, and `turns` the corresponding differences in the
    gradient (`slope`). `step_dot_grad_diff` holds each step's dot product with its own and all newer differences.
    """
    if not len(step_dot_grad_diff):
        return "scale * slope"
    alphas = np.linalg.solve(step_dot_grad_diff, step_dot_grad)
    scaled_sql = f"scale * (slope - ({_linear_combination_sql('turns', alphas)}))"
    grad_diff_products = dishes.withColumn("scaled", F.expr(scaled_sql)).agg(
        _dot_products("turns", "scaled", len(alphas))
    )
    step_weights = np.linalg.solve(
        step_dot_grad_diff.T,
        np.diag(step_dot_grad_diff) * alphas - grad_diff_products.first()[0],
    )
    return f"{scaled_sql} + {_linear_combination_sql('steps', step_weights)}"


def _get_contested_entries(polls: DataFrame) -> DataFrame:
    return (
        get_collected_polls(polls, ("main_name",))
        .selectExpr(*POLL_KEY, "filter(ballot, e -> e.main_name IS NOT NULL) AS named")
        .selectExpr(
            *POLL_KEY,
            "named",
            "aggregate(named, 0L, (total, e) -> total + e.votes) AS poll_votes",
        )
        .filter("poll_votes > 0")
        .selectExpr(*POLL_KEY, "poll_votes", "inline(named)")
        .select(*POLL_KEY, "poll_votes", "main_name", "votes")
    )


def _run_iteration(
    entries: DataFrame, dishes: DataFrame, step_sql: str, history_size: int
) -> DataFrame:
    """Apply a step to the log strengths, and return each dish's log posterior term and derivatives at the new point."""
    step = F.expr(f"greatest(-{_MAX_STEP_SIZE}, least({step_sql}, {_MAX_STEP_SIZE}))")
    updated_dishes = dishes.withColumn("step", step).withColumn(
        "strength", F.expr("strength * exp(step)")
    )
    expectations = (
        entries.join(updated_dishes.select("main_name", "strength"), "main_name")
        .withColumn(
            "share",
            F.col("strength") / F.sum("strength").over(Window.partitionBy(*POLL_KEY)),
        )
        .groupBy("main_name")
        .agg(
            F.expr("sum(poll_votes * share) AS expected_votes"),
            F.expr("sum(poll_votes * share * (1 - share)) AS variance"),
            F.expr("sum(votes * ln(share)) AS log_likelihood"),
        )
    )
    gradient_sql = "(1 + votes - strength - expected_votes)"
    return expectations.join(updated_dishes, "main_name").selectExpr(
        "main_name",
        "appearances",
        "votes",
        "strength",
        f"{gradient_sql} AS slope",
        f"1 / (strength + variance + abs{gradient_sql} / 2) AS scale",
        f"slice(array_prepend(steps, step), 1, {history_size}) AS steps",
        f"slice(array_prepend(turns, slope - {gradient_sql}), 1, {history_size}) AS turns",
        "step",
        "slope * step AS promised_gain",
        "log_likelihood + ln(strength) - strength AS log_posterior",
    )


def _solve(
    entries: DataFrame, dishes: DataFrame, tolerance: float, max_passes: int | None
) -> DataFrame:
    empty_array = F.array().cast("array<double>")
    dishes = dishes.withColumns(
        {
            "strength": F.lit(1.0),
            "slope": F.lit(0.0),
            "steps": empty_array,
            "turns": empty_array,
        }
    )
    # A trial must not replace the last accepted checkpoint, so the checkpointers swap whenever a step is accepted.
    accepted_checkpointer = IterationCheckpointer(dishes.sparkSession)
    trial_checkpointer = IterationCheckpointer(dishes.sparkSession)
    direction_sql = "0D"
    step_size = 1.0
    best_log_posterior = -np.inf
    history_size = 0
    step_dot_grad_diff = np.zeros((0, 0))
    for _ in islice(count(), max_passes):
        trial_df, metrics = trial_checkpointer.materialize_measured(
            _run_iteration(
                entries, dishes, f"{step_size!r}D * ({direction_sql})", history_size
            ),
            log_posterior=F.sum("log_posterior"),
            least_gain=F.expr(
                f"1e-4 * abs(sum(promised_gain)) - {_SUMMATION_TOLERANCE} * abs(sum(log_posterior))"
            ),
            error=F.expr("max(greatest(abs(step), abs(scale * slope)))"),
            step_slopes=_dot_products("steps", "slope", history_size),
            step_turns=_dot_products("steps", "turns[0]", history_size),
        )
        if metrics["error"] < tolerance:
            return trial_df.select("main_name", "appearances", "votes", "strength")
        if metrics["log_posterior"] < best_log_posterior + metrics["least_gain"]:
            step_size /= 3
            continue
        dishes, best_log_posterior, accepted_checkpointer, trial_checkpointer = (
            trial_df,
            metrics["log_posterior"],
            trial_checkpointer,
            accepted_checkpointer,
        )
        if history_size:
            step_dot_grad_diff = np.pad(step_dot_grad_diff, (1, 0))[
                :history_size, :history_size
            ]
            step_dot_grad_diff[:, 0] = metrics["step_turns"]
        direction_sql = _lbfgs_direction_sql(
            dishes, np.array(metrics["step_slopes"]), step_dot_grad_diff
        )
        step_size = 1.0
        history_size = min(history_size + 1, LBFGS_HISTORY_SIZE)
    raise ArithmeticError(f"Dish strengths did not settle within {max_passes} passes")


def fit_dish_strengths(
    polls: DataFrame, tolerance: float = 1e-7, max_passes: int | None = None
) -> DataFrame:
    """Return each main dish's appearances, votes and fitted strength. The strengths average 1.

    Iterates until the relative change in every strength is below `tolerance`. If `max_passes` is set, raises
    `ArithmeticError` when the fit has not converged within that many passes.
    """
    entries, metrics = materialize_measured(
        _get_contested_entries(polls), entries=F.count("*")
    )
    dishes = entries.groupBy("main_name").agg(
        F.count("*").alias("appearances"), F.sum("votes").alias("votes")
    )
    if not metrics["entries"]:
        return dishes.withColumn("strength", F.lit(1.0))

    max_partitions = int(polls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(
        max_partitions, 2 + metrics["entries"] // MIN_PARTITION_ENTRIES
    )
    # Cache sorted by poll key, so a pass needs no sort when the strengths are small enough to broadcast.
    entries = (
        entries.repartition(num_partitions, *POLL_KEY)
        .sortWithinPartitions(*POLL_KEY)
        .persist()
    )
    try:
        return _solve(entries, dishes, tolerance, max_passes)
    finally:
        entries.unpersist()
