"""Predict calories from the words in dish names, as a cross-check on the keyword rules."""

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noontable.functions.calorie_rules import FALLBACK_KCAL
from noontable.functions.text import words
from noontable.operators.calories import (
    deduplicate_calorie_lookup,
    get_distinct_dish_names,
)
from noontable.sources.scratch import materialize_measured

# Words are hashed into this many buckets, which bounds the model size however large the lookup table grows.
NUM_HASH_FEATURES = 2**20
# Up to this many active features the regression uses the single-pass normal equation solver, and beyond that L-BFGS.
DIRECT_SOLVER_MAX_FEATURES = 1_024
# The ridge penalty, in units of dishes: how much evidence it takes to move a word's weight away from zero.
RIDGE_PENALTY = 0.3


def _get_active_features(train_df: DataFrame) -> list[str]:
    return sorted(
        train_df.select(F.explode("slots")).distinct().toArrow()[0].to_pylist()
    )


def predict_calories(calorie_lookup: DataFrame, menus: DataFrame) -> DataFrame:
    """Estimate calories for every stored or offered dish by ridge regression on the words of its name.

    Stored dishes whose name length is divisible by 5 are held out as the 'test' split.
    """
    split_sql = """CASE WHEN approx_calories IS NULL THEN 'unlabeled'
                    WHEN length(dish) % 5 = 0 THEN 'test' ELSE 'train' END"""
    label_sql = "if(split = 'train', stored_calories, NULL)"
    dishes, label_stats = materialize_measured(
        deduplicate_calorie_lookup(calorie_lookup)
        .join(get_distinct_dish_names(menus), "dish", "full")
        .selectExpr(
            "dish", f"{split_sql} AS split", "approx_calories AS stored_calories"
        )
        .withColumn(
            "slots",
            F.transform(
                words("dish"),
                lambda word: F.hex(F.pmod(F.hash(word), F.lit(NUM_HASH_FEATURES))),
            ),
        ),
        count=F.expr(f"count({label_sql})"),
        mean=F.expr(f"coalesce(avg({label_sql}), {FALLBACK_KCAL})"),
        spread=F.expr(f"stddev_pop({label_sql})"),
    )
    vocabulary = _get_active_features(dishes.filter("split = 'train'"))
    if vocabulary and label_stats["spread"]:
        dishes = CountVectorizerModel.from_vocabulary(
            vocabulary, "slots", "features"
        ).transform(dishes)
        # MLlib expects the penalty per row and per standard deviation of the label.
        reg_param = RIDGE_PENALTY * label_stats["spread"] / label_stats["count"]
        solver = "normal" if len(vocabulary) <= DIRECT_SOLVER_MAX_FEATURES else "l-bfgs"
        ridge = LinearRegression(
            labelCol="stored_calories",
            solver=solver,
            regParam=reg_param,
            standardization=False,
        )
        dishes = ridge.fit(dishes.filter("split = 'train'")).transform(dishes)
    else:
        dishes = dishes.withColumn("prediction", F.lit(label_stats["mean"]))
    return dishes.selectExpr(
        "dish",
        "split",
        "stored_calories",
        "round(greatest(prediction, 0), 2) AS predicted_calories",
    )
