"""Repair the menu history: keep the latest load per branch-day, deduplicate, and quarantine invalid rows."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noontable.domain import BRANCH_DAY_KEY
from noontable.operators.checks import validate_menus
from noontable.operators.skew import (
    count_row_occurrences,
    materialize_key_table,
    repeat_rows,
    broadcast_join_if_small,
)
from noontable.sources.scratch import materialize, materialize_measured
from noontable.sources.store import Store
from noontable.sources.tables import MaterializedRows


def _summarize_branch_days(row_counts: DataFrame, columns: list[str]) -> DataFrame:
    """Aggregate row counts per branch-day. `repair_id` is a hash of the rows' `columns` and counts."""
    return row_counts.groupBy(*BRANCH_DAY_KEY).agg(
        F.max("scraped_at").alias("last_load"),
        F.bit_xor(F.xxhash64(*columns, "count")).alias("repair_id"),
        F.expr("min(scraped_at) < max(scraped_at) AS is_reloaded"),
        F.expr(
            "bool_or(menu_id IS NULL OR is_tracked IS NULL OR count > 1) AS has_bad_rows"
        ),
        F.expr(
            "max(if(menu_id IS NOT NULL AND is_tracked, scraped_at, NULL)) = max(scraped_at) AS keeps_rows"
        ),
    )


def _with_quarantine_reason(row_counts: DataFrame, branch_days: DataFrame) -> DataFrame:
    """Add `fault`, the reason to quarantine a row and all its duplicates, or null if one copy is retained."""
    reloads = materialize_key_table(
        branch_days.filter("is_reloaded").select(*BRANCH_DAY_KEY, "last_load")
    )
    reason_sql = """CASE WHEN scraped_at < last_load THEN 'superseded'
                    WHEN menu_id IS NULL THEN 'null_menu_id'
                    WHEN is_tracked IS NULL THEN 'unknown_slug' END"""
    return row_counts.join(reloads, BRANCH_DAY_KEY, "left").withColumn(
        "fault", F.expr(reason_sql)
    )


def repair_history(
    store: Store, menu_types: DataFrame, days: list[dt.date] | None = None
) -> None:
    """Move superseded loads, rows with a null id or an untracked slug, and duplicates to `store.quarantine`.

    The quarantine is written first, keyed by a hash of the branch-day before repair. If a run fails before
    the history is rewritten, the retry computes the same hash and overwrites those rows, so it is idempotent.
    The history is scanned several times to avoid shuffling its valid rows.
    """
    menus = store.menus.ensure().read(days)
    tracked_slugs = menu_types.selectExpr("menu_slug", "true AS is_tracked")
    row_counts = broadcast_join_if_small(
        count_row_occurrences(menus.dropna(subset=BRANCH_DAY_KEY)),
        tracked_slugs,
        "menu_slug",
        "left",
    )
    branch_days, metrics = materialize_measured(
        _summarize_branch_days(row_counts, menus.columns),
        faulty_days=F.expr(
            "collect_set(if(is_reloaded OR has_bad_rows, menu_date, NULL))"
        ),
        days_with_rows=F.expr("collect_set(if(keeps_rows, menu_date, NULL))"),
    )
    if affected_days := set(metrics["faulty_days"]):
        is_affected_day = F.col("menu_date").isin(affected_days)
        flagged = _with_quarantine_reason(
            row_counts.filter(is_affected_day), branch_days
        )
        repair_ids = branch_days.select(*BRANCH_DAY_KEY, "repair_id")
        invalid_rows = materialize(
            flagged.filter("fault IS NOT NULL OR count > 1").join(
                repair_ids, BRANCH_DAY_KEY
            )
        )
        removed_rows = repeat_rows(invalid_rows, F.expr("count - int(fault IS NULL)"))
        quarantine_rows = removed_rows.withColumn(
            "disposition", F.coalesce("fault", F.lit("copy"))
        )
        store.quarantine.replace(
            MaterializedRows(quarantine_rows, affected_days),
            [*BRANCH_DAY_KEY, "repair_id"],
        )
        null_branch_rows = menus.filter(is_affected_day & F.isnull("branch_id"))
        valid_rows = (
            flagged.filter("fault IS NULL")
            .select(menus.columns)
            .union(null_branch_rows)
        )
        retained = MaterializedRows(
            valid_rows, affected_days & set(metrics["days_with_rows"])
        )
        store.menus.replace(
            retained,
            ["menu_date"],
            also_delete=MaterializedRows(invalid_rows, affected_days),
        )
    validate_menus(store.menus.read(days), menu_types)
