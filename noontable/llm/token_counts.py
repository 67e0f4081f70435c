"""Incrementally maintained token totals by source, language and tokenizer version.

Documents are counted once. Inserts, deletes and updates become signed deltas, and a ledger applies each
batch of deltas to its totals exactly once, at a cost that is independent of the corpus size.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noontable.llm.arrays import map_texts
from noontable.llm.tokenizing import ENCODE_CHUNK_BYTES, make_encoder_factory
from noontable.sources.files import Folder, OwnedFolder

DIMENSIONS = ["source", "lang", "tokenizer_version"]
MEASURES = ["n_docs", "n_tokens", "n_bytes"]

_TOTALS_SCHEMA = ", ".join(
    [f"{name} string" for name in DIMENSIONS] + [f"{name} bigint" for name in MEASURES]
)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, version: str | None = None
) -> DataFrame:
    """Return `doc_id`, `source`, `lang`, `tokenizer_version`, `n_tokens` and `n_bytes` for each row's full text.

    `version` defaults to the tokenizer file's stem. A null or empty text has zero tokens and zero bytes.
    Rows with null ids and duplicate rows are counted normally, and other columns are ignored.
    """
    get_encoder = make_encoder_factory(docs.sparkSession, tokenizer_path)

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(get_encoder().encode(texts)[1]))

    return docs.select(
        "doc_id",
        "source",
        "lang",
        F.lit(version or Path(tokenizer_path).stem).alias("tokenizer_version"),
        map_texts(count_batch_tokens, "text", "bigint", ENCODE_CHUNK_BYTES).alias(
            "n_tokens"
        ),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
    )


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    delta_exprs = (
        f"{sign}L * coalesce(bigint({name}), 0) AS {name}"
        for name in ("n_tokens", "n_bytes")
    )
    return counts.selectExpr(*DIMENSIONS, f"{sign}L AS n_docs", *delta_exprs)


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Return positive deltas for inserted documents, given their `count_tokens` rows."""
    return _to_signed_deltas(counts, 1)


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Return negative deltas for deleted documents, given their previously recorded counts."""
    return _to_signed_deltas(counts, -1)


def build_update_deltas(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return deltas for updated documents. An update may also change the source, language or tokenizer version."""
    return build_delete_deltas(old_counts).union(build_insert_deltas(new_counts))


class TokenLedger:
    """Running token totals stored in a directory. Supports only one writer at a time.

    Each batch writes a snapshot of the totals to its own directory, then commits by creating a small file that
    points to it. Commits are atomic for readers, and a run that fails before committing leaves the totals
    unchanged. Batch ids must increase, as they do in `foreachBatch`, so `apply` can be passed to it directly.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = Folder(spark, path)

    def batch_ids(self) -> list[int]:
        """Return the committed batch ids in ascending order."""
        names = (
            entry.path.rpartition("/")[2] for entry in self._root.subfolders("commits")
        )
        return sorted(int(name) for name in names if name.isdecimal())

    def totals(self, batch_id: int | None = None) -> DataFrame:
        """Return the totals as of `batch_id` (the latest by default). A null source or language forms its own group."""
        if batch_id is None:
            batch_id = max(self.batch_ids(), default=None)
        if batch_id is None:
            return self._spark.createDataFrame([], _TOTALS_SCHEMA).limit(0)
        snapshot_name = self._root.read_text(f"commits/{batch_id}")
        return self._spark.read.schema(_TOTALS_SCHEMA).parquet(
            f"{self._root.path}/totals/{snapshot_name}/rows"
        )

    def apply(self, deltas: DataFrame, batch_id: int) -> bool:
        """Apply a batch of signed deltas. Return False without reading `deltas` if the batch is already committed.

        Rows are not deduplicated. Keys whose totals reach zero are dropped, and an empty batch commits unchanged
        totals. Raises ValueError if the batch is out of order or subtracts more than was recorded.
        """
        committed_ids = self.batch_ids()
        if batch_id in committed_ids:
            return False
        if batch_id < max(committed_ids, default=0):
            raise ValueError(f"Batch {batch_id} is out of order")
        updated_df = (
            self.totals()
            .unionByName(deltas.select(*DIMENSIONS, *MEASURES))
            .groupBy(*DIMENSIONS)
            .agg(
                *(
                    F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name)
                    for name in MEASURES
                )
            )
            .filter(" OR ".join(f"{name} != 0" for name in MEASURES))
        )
        snapshot_dir = OwnedFolder(self._spark, f"{self._root.path}/totals")
        updated_df.write.parquet(f"{snapshot_dir.path}/rows")
        snapshot_df = self._spark.read.schema(_TOTALS_SCHEMA).parquet(
            f"{snapshot_dir.path}/rows"
        )
        if invalid_rows := snapshot_df.filter(
            "n_docs <= 0 OR n_tokens < 0 OR n_bytes < 0"
        ).take(1):
            snapshot_dir.discard()
            raise ValueError(
                f"Batch {batch_id} removes counts that were never recorded: {invalid_rows[0]}"
            )
        self._root.create_text(
            f"commits/{batch_id}", snapshot_dir.path.rpartition("/")[2]
        )
        return True


def rollup_totals(totals: DataFrame) -> DataFrame:
    """Return totals and subtotals. `level` names each row's grouping set, distinguishing a null key from a subtotal.

    Counts are never aggregated across tokenizer versions.
    """
    level = F.element_at(
        F.lit(["source_lang", "source", "lang", "all"]),
        (F.grouping_id() + 1).cast("int"),
    )
    group_cols = ["tokenizer_version", "source", "lang"]
    grouping_sets = [
        group_cols,
        ["tokenizer_version", "source"],
        ["tokenizer_version", "lang"],
        ["tokenizer_version"],
    ]
    return totals.groupingSets(grouping_sets, *group_cols).agg(
        level.alias("level"), *(F.sum(name).alias(name) for name in MEASURES)
    )
