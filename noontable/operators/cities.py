"""Enrich rows with their branch's city."""

from pyspark.sql import DataFrame


def with_city(df: DataFrame, branches: DataFrame) -> DataFrame:
    """Add `city`, which is null if the branch has no city or is missing from `branches`."""
    return df.join(branches.select("branch_id", "city"), "branch_id", "left")
