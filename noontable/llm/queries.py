"""Queries that run the corpus operators with production settings, given a Spark session and a data directory."""

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from noontable.llm import packing, quality, toxicity
from noontable.llm.decontamination import find_contamination
from noontable.llm.documents import in_fold, read_corpus_table
from noontable.llm.licenses import scan_licenses
from noontable.llm.near_duplicates import find_near_duplicates
from noontable.llm.sharding import assign_shards
from noontable.llm.token_files import read_tokens, write_tokens
from noontable.llm.tokenizing import tokenizer_file
from noontable.sources.scratch import create_scratch_dir

# Holdout splits as (number of folds, fold index). These labels are excluded from training to measure accuracy.
TOXICITY_HOLDOUT = (5, 0)
QUALITY_HOLDOUT = (4, 2)

NUM_SHARDS = 40
RECORD_HEADER_BYTES = 16


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, holdout: tuple[int, int]
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~in_fold(*holdout)).selectExpr(
        "doc_id", f"{label_col} AS label"
    )


def _score_documents(
    docs: DataFrame, score: Column, threshold: float, holdout: tuple[int, int]
) -> DataFrame:
    scored_df = docs.select(
        "doc_id", in_fold(*holdout).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _checksum_token_ids(token_ids: pa.Array) -> pa.Array:
    flat_ids = token_ids.values.to_numpy().astype("<u4")
    return pa.array(
        [
            zlib.crc32(flat_ids[start:end])
            for start, end in pairwise(token_ids.offsets.to_pylist())
        ],
        pa.int64(),
    )


def train_toxicity(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the documents and labels in `data_dir`."""
    labels = _read_training_labels(spark, data_dir, "toxic", TOXICITY_HOLDOUT)
    return toxicity.fit_toxicity_model(_read_documents(spark, data_dir), labels)


def train_quality(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality model on the documents and labels in `data_dir`."""
    labels = _read_training_labels(spark, data_dir, "quality", QUALITY_HOLDOUT)
    return quality.fit_quality_model(_read_documents(spark, data_dir), labels)


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents with byte-level BPE and split them into pieces for sequence packing."""
    return packing.tokenize_into_pieces(
        docs, tokenizer_file("byte_bpe_50k.json"), end_id=0
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    score = train_toxicity(spark, data_dir).score()
    return _score_documents(
        _read_documents(spark, data_dir),
        score,
        toxicity.TOXICITY_THRESHOLD,
        TOXICITY_HOLDOUT,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    score = train_quality(spark, data_dir).score()
    return _score_documents(
        _read_documents(spark, data_dir), score, quality.PASSING_SCORE, QUALITY_HOLDOUT
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, token count and checksum."""
    path = create_scratch_dir(spark)
    write_tokens(
        _read_documents(spark, data_dir),
        path,
        tokenizer_file("word_bpe_49k.json"),
        end_id=1,
    )
    checksum = F.arrow_udf(_checksum_token_ids, "bigint")("token_ids")
    return read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", checksum.alias("ids_crc32")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with benchmark items and a digest of the matched item ids."""
    contamination_df = find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license mentions (the base matches) and its labels, including template matches."""
    return scan_licenses(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(places)) AS n_base",
        "array_min(places.word) AS first_word",
        "array_max(places.word) AS last_word",
        "array_join(sort_array(array_distinct(places.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packed sequence and offset of every document piece, with a checksum instead of its token ids."""
    pieces = build_training_pieces(_read_documents(spark, data_dir))
    return packing.pack_pieces(
        pieces.selectExpr(
            "doc_id", "start", "length", "crc32(token_ids) AS ids_crc32", "doc_tokens"
        )
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, based on two-word shingles."""
    return find_near_duplicates(_read_documents(spark, data_dir), shingle_words=2)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and co-locating identical texts."""
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + RECORD_HEADER_BYTES).cast("bigint")
    columns = [
        "doc_id",
        size.alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"),
    ]
    assigned_df = assign_shards(
        _read_documents(spark, data_dir), text, size, NUM_SHARDS, *columns
    )
    # Size-based balancing does not guarantee stable assignments when a shard is added.
    return assigned_df.withColumn("grown_shard", F.lit(None).cast("int"))
