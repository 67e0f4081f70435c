"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. The two classifiers
are trained on the `documents` and `labels` tables in the data directory, and `benchmark` holds the items to exclude.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noontable.llm.decontamination import drop_contaminated
from noontable.llm.documents import read_corpus_table
from noontable.llm.near_duplicates import drop_near_duplicates
from noontable.llm.packing import pack_pieces, assemble_sequences
from noontable.llm.quality import drop_low_quality
from noontable.llm.queries import train_quality, train_toxicity, build_training_pieces
from noontable.llm.toxicity import drop_toxic
from noontable.session import build_session
from noontable.sources.scratch import IterationCheckpointer, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality score is below the learned quantile threshold."""
    return drop_low_quality(docs, train_quality(spark, sf_dir))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as more likely toxic than not after normalizing obfuscated text."""
    return drop_toxic(docs, train_toxicity(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates (80% five-word shingle overlap)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps with benchmark items."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces of token ids and assign each a position in a 1,024-token sequence."""
    return pack_pieces(build_training_pieces(docs)).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )


STAGES = [
    ("quality", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each result to the shared directory for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer(spark)
    for _, stage in STAGES:
        with scratch_scope(spark):
            docs = checkpointer.materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into padded training sequences."
    )
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    assemble_sequences(run(spark, args.data), pad_id=0).write.parquet(args.output)


if __name__ == "__main__":
    main()
