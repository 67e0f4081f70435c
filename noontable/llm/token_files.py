"""Store token ids as Parquet lists, laid out for selective document reads and metadata-only scans.

A dataset is a directory with two tables. `tokens` holds the documents sorted by `doc_id` within and across
files, in small row groups with page indexes. `parts` has one row per token file with that file's global
token offset. It is written last, so a dataset without it is incomplete.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from noontable.llm.arrays import make_list_array, iter_text_chunks
from noontable.llm.tokenizing import ENCODE_CHUNK_BYTES, make_encoder_factory
from noontable.operators.skew import BROADCAST_KEYS

_TOKENS_SCHEMA = (
    "doc_id bigint, part int, part_offset bigint, n_tokens bigint, token_ids array<int>"
)
# Length of the text prefix in the range partitioning key, which lets rows with duplicate or null ids span files.
_BOUNDARY_CHARACTERS = 64


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet encoding, compression, row group and page settings for token files.

    Dictionary encoding bit-packs each id to the width that the row group's vocabulary needs. Delta encoding has no
    dictionary page, which makes single-page reads cheaper. Metadata columns are always delta-encoded.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 * 2**20
    page_bytes: int = 256 * 2**10
    page_documents: int = 128
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str | int | bool]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"Unknown encoding {self.encoding!r}")
        return {
            "compression": self.compression,
            # Version 2 pages use delta encoding for integers that have no dictionary.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.dictionary.page.size": 4 * 2**20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_documents,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_documents,
        }


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Tokenize each full text, append `end_id`, and write a new dataset to `path`.

    Texts are shuffled once, before tokenization expands them, and token ids are written without another shuffle.
    A null or empty text is stored as just `end_id`. Null ids sort first, rows with duplicate ids are all kept and
    ordered by text, and empty input produces an empty dataset. Other columns are ignored.
    """
    spark = docs.sparkSession
    get_encoder = make_encoder_factory(spark, tokenizer_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in batches:
            for texts in iter_text_chunks(batch["text"], ENCODE_CHUNK_BYTES):
                chunk = batch[: len(texts)]
                batch = batch[len(texts) :]
                token_ids, offsets = get_encoder().encode(texts, end_id)
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "part": chunk["part"],
                        "part_offset": tokens_written + offsets[:-1],
                        "n_tokens": offsets[1:] - offsets[:-1],
                        "token_ids": make_list_array(token_ids, offsets),
                    }
                )
                tokens_written += len(token_ids)

    sorted_df = (
        docs.select(F.col("doc_id").cast("bigint"), "text")
        .repartitionByRange("doc_id", F.substring("text", 1, _BOUNDARY_CHARACTERS))
        .sortWithinPartitions("doc_id", "text")
        .withColumn("part", F.spark_partition_id())
    )
    sorted_df.mapInArrow(encode_partition, _TOKENS_SCHEMA).write.options(
        **layout.writer_options()
    ).parquet(f"{path}/tokens")

    parts_df = (
        _read_token_table(spark, path)
        .groupBy("part")
        .agg(F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens"))
    )
    # The unpartitioned window is safe because there is only one row per file.
    part_end = F.sum("tokens").over(Window.orderBy("part"))
    parts_df.withColumn("part_start", part_end - F.col("tokens")).write.parquet(
        f"{path}/parts"
    )


def _read_token_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).parquet(f"{path}/tokens")


def _add_global_offsets(tokens_df: DataFrame, parts_df: DataFrame) -> DataFrame:
    part_starts_df = parts_df.select("part", "part_start")
    return tokens_df.join(
        (
            F.broadcast(part_starts_df)
            if parts_df.count() <= BROADCAST_KEYS
            else part_starts_df
        ),
        "part",
    ).selectExpr("doc_id", "part_start + part_offset AS start", "n_tokens", "token_ids")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored documents as `doc_id`, `start` (the global token offset), `n_tokens` and `token_ids`.

    Filters on `doc_id` are pushed down to skip row groups and pages, and `token_ids` is not read unless selected.
    """
    return _add_global_offsets(
        _read_token_table(spark, path), spark.read.parquet(f"{path}/parts")
    )


def _filter_overlapping_documents(
    tokens_df: DataFrame, parts_df: DataFrame, start: int, end: int
) -> DataFrame:
    """Keep the documents in `parts_df` that overlap the range, filtering on stored columns so page indexes apply."""
    part_position = F.struct("part", "part_start")
    first_part, last_part = parts_df.agg(
        F.min(part_position), F.max(part_position)
    ).first()
    if first_part is None:
        return tokens_df.filter("false")
    start_candidates_df = tokens_df.filter(
        f"part = {first_part.part} AND part_offset <= {start - first_part.part_start}"
    )
    first_offset = start_candidates_df.agg(F.max("part_offset")).first()[0] or 0
    return (
        tokens_df.filter(F.col("part").between(first_part.part, last_part.part))
        .filter(f"part > {first_part.part} OR part_offset >= {first_offset}")
        .filter(
            f"part < {last_part.part} OR part_offset < {end - last_part.part_start}"
        )
    )


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read the tokens at global offsets [`start`, `end`), as `read_tokens` rows trimmed to that range.

    The range is located in the metadata first, so only the pages that contain its token ids are decoded. Offsets
    outside the token stream return no rows.
    """
    parts_df = spark.read.parquet(f"{path}/parts").filter(
        f"part_start < {end} AND part_start + tokens > {start}"
    )
    tokens_df = _filter_overlapping_documents(
        _read_token_table(spark, path), parts_df, start, end
    )
    return (
        _add_global_offsets(tokens_df, parts_df)
        .selectExpr(
            "*",
            f"greatest(start, {start}) AS first",
            f"least(start + n_tokens, {end}) - first AS size",
        )
        .filter("size > 0")
        .selectExpr(
            "doc_id",
            "first AS start",
            "size AS n_tokens",
            "slice(token_ids, first - start + 1, size) AS token_ids",
        )
    )
