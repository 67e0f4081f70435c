"""Corpus table schemas, and helpers for joining narrow results back to the wide document rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from noontable.operators.skew import first_per_key, materialize_key_table
from noontable.session import limit_arrow_batches
from noontable.sources.scratch import materialize

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}

MAX_EXAMPLES = 30_000


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from `data_dir` with its declared schema. Also applies `limit_arrow_batches` to the session."""
    limit_arrow_batches(spark)
    return spark.read.schema(CORPUS_TABLES[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def row_key() -> Column:
    """Build a join key from the id and a hash of the text, so that joins also work with null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def exclude_keys(docs: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join `docs` on `key` against a single-column table. Texts are shuffled only if that table is large."""
    keyed_docs = docs.select(key.alias("key"), F.struct("*").alias("row"))
    return keyed_docs.join(
        materialize_key_table(excluded_keys.toDF("key")), "key", "left_anti"
    ).select("row.*")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row whose text sorts first for each id. Only duplicates are sorted, and all null-id rows are kept."""
    duplicate_ids = (
        docs.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = materialize_key_table(duplicate_ids)
    keyed_docs = docs.select("doc_id", F.struct("*").alias("row"))
    deduplicated = first_per_key(
        keyed_docs.join(duplicate_ids, "doc_id", "left_semi"),
        ["doc_id"],
        "row.text",
        F.to_json("row"),
    )
    return (
        keyed_docs.join(duplicate_ids, "doc_id", "left_anti")
        .union(deduplicated)
        .select("row.*")
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the `doc_id` string, modulo `num_folds`, equals `fold`. A null id is in no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(False)
    )


def sample_labels(labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """Deterministically sample up to `max_examples` rows (`doc_id`, `label`) by a hash of the id.

    Null ids, labels other than 0 and 1, and documents with conflicting labels are dropped. Duplicates count once.
    """
    return materialize(
        labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
        .select("doc_id", "label")
    )
