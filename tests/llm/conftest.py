import os
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noontable.llm.tokenizing import tokenizer_file

# Names that the operators use for intermediate and output columns.
CLASHING_COLUMNS = """
    key row score label strength tile side component sketch rank start length part words tokens block tree size
    group item count salt n_words n_tokens n_shingles kept restored scan shard slot offset dotted.name""".split()


@pytest.fixture(scope="session")
def make_docs(spark) -> Callable[[list[tuple]], DataFrame]:
    """Return a factory for (doc_id, text) DataFrames with null metadata and extra columns to test name collisions."""

    def create_docs_df(rows: list[tuple]) -> DataFrame:
        docs_df = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(2)
        null_columns = dict.fromkeys(("lang", "source"), F.lit(None).cast("string"))
        return docs_df.withColumns(
            null_columns | dict.fromkeys(CLASHING_COLUMNS, F.lit("extra"))
        )

    return create_docs_df


@pytest.fixture(scope="session")
def vocabulary() -> Callable[[str], str]:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("Set TOKENIZER_DIR to the folder with the vocabulary files")
    return tokenizer_file
