"""Pack documents into fixed-length sequences using shortest-pack-first histogram packing.

See Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The packing plan is built
from a histogram of piece lengths, whose size depends on the sequence length rather than the corpus size.
Each piece is then assigned a slot in the plan by its rank among pieces of the same length.
"""

import heapq
from collections.abc import Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noontable.llm.arrays import array_from_buffers, concat_ranges, iter_text_chunks
from noontable.llm.ranking import rank_within_key
from noontable.llm.tokenizing import make_encoder_factory
from noontable.sources.scratch import materialize

SEQUENCE_LENGTH = 1024

# Use a smaller cache for packing: executors shuffle all token IDs while their workers still hold an encoder in memory.
_ENCODER_CACHE_SIZE = 200_000
_CHUNK_BYTES = 2 * 2**20
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, token_ids binary"
)


class PackingPattern(NamedTuple):
    """A layout shared by `count` sequences, each with pieces of the given `lengths` that total `filled` tokens."""

    filled: int
    lengths: tuple[int, ...]
    count: int


class SlotRange(NamedTuple):
    """The slots assigned to pieces of one length with ranks in `[first_rank, end_rank)`."""

    slot_length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    first_offset: int
    per_sequence: int


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split it into pieces of `capacity` tokens plus any remainder.

    Returns `doc_id`, `start` (token offset within the document), `length`, `doc_tokens` and `token_ids` (encoded
    as little-endian uint32). Null or empty text yields one piece containing only `end_id`. Every row is
    processed, including null and duplicate IDs. Other columns are ignored.
    """
    get_encoder = make_encoder_factory(
        docs.sparkSession, tokenizer_path, _ENCODER_CACHE_SIZE
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
                token_ids, doc_offsets = get_encoder().encode(texts, end_id)
                doc_lengths = np.diff(doc_offsets)
                piece_counts = -(-doc_lengths // capacity)
                doc_indices = np.repeat(np.arange(len(texts)), piece_counts)
                starts = capacity * concat_ranges(0, piece_counts)
                piece_offsets = np.append(
                    doc_offsets[doc_indices] + starts, len(token_ids)
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.take(doc_indices),
                        "start": starts,
                        "length": np.diff(piece_offsets),
                        "doc_tokens": doc_lengths[doc_indices],
                        "token_ids": array_from_buffers(
                            token_ids.astype("<u4"), 4 * piece_offsets, pa.binary()
                        ),
                    }
                )
                doc_ids = doc_ids[len(texts) :]

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenize_batches, _PIECES_SCHEMA
    )


def plan_packing_patterns(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign pieces in descending length order to the shortest open packs that have room.

    If no pack has room, new packs are filled with as many pieces of that length as fit, so a corpus with a
    single short length still packs efficiently. Each length adds at most two patterns.
    """
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Pieces must have from 1 to {capacity} tokens")
    packs: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if packs and packs[0].filled + length <= capacity:
                shortest = heapq.heappop(packs)
                new_pattern = PackingPattern(
                    shortest.filled + length,
                    (*shortest.lengths, length),
                    min(remaining, shortest.count),
                )
                if new_pattern.count < shortest.count:
                    heapq.heappush(
                        packs,
                        shortest._replace(count=shortest.count - new_pattern.count),
                    )
                remaining -= new_pattern.count
            else:
                per_sequence = min(capacity // length, remaining)
                new_pattern = PackingPattern(
                    per_sequence * length,
                    (length,) * per_sequence,
                    remaining // per_sequence,
                )
                remaining %= per_sequence
            heapq.heappush(packs, new_pattern)
    return sorted(packs, reverse=True)


def _iter_slot_ranges(patterns: list[PackingPattern]) -> Iterator[SlotRange]:
    next_rank: dict[int, int] = {}
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, group in groupby(pattern.lengths):
            per_sequence = len(list(group))
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + per_sequence * pattern.count
            yield SlotRange(
                length, first_rank, next_rank[length], sequence_id, offset, per_sequence
            )
            offset += per_sequence * length
        sequence_id += pattern.count


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece (`doc_id`, `start`, `length`, ...) a `sequence_id` and an `offset` within that sequence.

    Sequences are numbered from 0 and filled contiguously. Existing `sequence_id` and `offset` columns are
    overwritten, and all others are preserved. Duplicate pieces each get a slot. Empty input returns no rows.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    histogram = dict(pieces.groupBy("length").count().take(capacity + 1))
    plan = np.array(
        list(_iter_slot_ranges(plan_packing_patterns(histogram, capacity))), np.int64
    ).reshape(-1, len(SlotRange._fields))
    # Safe to broadcast: at most 2 * capacity patterns, each with fewer than sqrt(2 * capacity) distinct lengths.
    slots = F.broadcast(
        spark.createDataFrame(pa.table(dict(zip(SlotRange._fields, plan.T.copy()))))
    )
    return (
        rank_within_key(pieces, "length", ["doc_id", "start"], sum(histogram.values()))
        .join(
            slots,
            F.expr(
                "row.length = slot_length AND rank >= first_rank AND rank < end_rank"
            ),
        )
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * slot_length AS offset",
        )
    )


def assemble_sequences(
    packed_pieces: DataFrame, pad_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate packed pieces into one row per `sequence_id`, with padded `token_ids`, `doc_ids` and `lengths`.

    `lengths` gives the attention mask boundaries for training. Each group has at most `capacity` tokens.
    """
    padding = F.lit(pad_id.to_bytes(4, "little"))
    concatenated_ids = F.expr(
        "aggregate(pieces.token_ids, X'', (so_far, ids) -> concat(so_far, ids))"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
            ).alias("pieces")
        )
        .select(
            "sequence_id",
            F.rpad(concatenated_ids, 4 * capacity, padding).alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )
