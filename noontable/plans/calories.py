"""Maintain the calorie lookup with full rebuilds or incremental updates."""

import logging

from pyspark.sql import DataFrame

from noontable.functions.calorie_rules import RULES, RuleBook
from noontable.operators.calories import (
    build_dish_catalog,
    estimate_calories,
    merge_calorie_estimates,
)
from noontable.operators.checks import CALORIES_REQUIRED_COLUMNS, count_nulls
from noontable.sources.scratch import materialize
from noontable.sources.store import Store

log = logging.getLogger(__name__)


def _build_validated_estimates(
    store: Store, menus: DataFrame, rules: RuleBook
) -> DataFrame:
    """Estimate calories for every main and side, store the not-null check results, and drop failing rows."""
    estimates = materialize(estimate_calories(build_dish_catalog(menus), rules))
    store.calorie_checks.overwrite(
        count_nulls(estimates, store.calories.name, CALORIES_REQUIRED_COLUMNS)
    )
    for check in (
        store.calorie_checks.read()
        .filter("NOT passed")
        .take(len(CALORIES_REQUIRED_COLUMNS))
    ):
        log.warning(
            "Left out %d calorie rows with a null %s",
            check.null_rows,
            check.column_name,
        )
    return estimates.dropna(subset=CALORIES_REQUIRED_COLUMNS)


def rebuild_calories(store: Store, menus: DataFrame, rules: RuleBook = RULES) -> None:
    """Overwrite the lookup with validated estimates for every main and side in `menus`."""
    store.calories.overwrite(_build_validated_estimates(store, menus, rules))


def extend_calories(store: Store, menus: DataFrame, rules: RuleBook = RULES) -> None:
    """Add validated estimates for dishes in `menus` that are missing from the lookup, without reading older menus."""
    estimates = _build_validated_estimates(store, menus, rules)
    store.calories.overwrite(
        merge_calorie_estimates(store.calories.ensure().read(), estimates)
    )


def import_lookup(store: Store, calorie_lookup: DataFrame) -> None:
    """Overwrite the lookup with an external one, dropping rows with a null `dish`."""
    store.calories.overwrite(calorie_lookup.filter("dish IS NOT NULL"))
