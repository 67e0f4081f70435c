"""A character-level 4-gram language model of words, trained on a whole corpus.

The alphabet has 32 symbols: a word boundary, the letters a to z, and five buckets shared by all other letters. A
*state* packs the last three symbols of the current word, five bits each. An *n-gram* is a state plus the next symbol.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noontable.llm.arrays import sizes_to_offsets, iter_text_chunks, get_utf8_buffers

NGRAM_ORDER = 4
NUM_SYMBOLS = 32
NUM_STATES = NUM_SYMBOLS ** (NGRAM_ORDER - 1)
BOUNDARY_SYMBOL = 0

# Weight of the lower-order estimate, as a pseudocount.
_SMOOTHING = 2.0


def _build_symbol_table() -> np.ndarray:
    code_points = np.arange(0x10000)
    table = np.where(
        [chr(code_point).isalpha() for code_point in range(0x10000)],
        27 + code_points % 5,
        BOUNDARY_SYMBOL,
    )
    table[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return table.astype(np.uint8)


_SYMBOL_TABLE = _build_symbol_table()


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the lowercased, newline-terminated texts, and each text's offsets."""
    terminated = pc.binary_join_element_wise(pc.utf8_lower(texts), "\n", "")
    code_points = np.frombuffer(
        str(get_utf8_buffers(terminated)[0].data, "utf-8").encode("utf-32-le"), "<i4"
    )
    return code_points, sizes_to_offsets(pc.utf8_length(terminated).to_numpy())


def encode_symbols(code_points: np.ndarray) -> np.ndarray:
    """Map code points to symbols. Anything other than a letter in the Basic Multilingual Plane is a boundary."""
    return _SYMBOL_TABLE.take(code_points, mode="clip")


def encode_ngrams(symbols: np.ndarray) -> np.ndarray:
    """Return the encoded n-gram that ends at each symbol."""
    ngrams = symbols.astype(np.int32)
    in_word = np.ones(len(symbols), bool)
    for lag in range(1, NGRAM_ORDER):
        in_word = in_word[1:] & (symbols[:-lag] != BOUNDARY_SYMBOL)
        ngrams[lag:] += (symbols[:-lag] * in_word).astype(np.int32) * NUM_SYMBOLS**lag
    return ngrams


def count_ngrams(texts: pa.Array) -> np.ndarray:
    counts = np.zeros(NUM_STATES * NUM_SYMBOLS, np.int64)
    for chunk in iter_text_chunks(texts):
        counts += np.bincount(
            encode_ngrams(encode_symbols(to_code_points(chunk)[0])),
            minlength=len(counts),
        )
    return counts


def gram_costs(counts: np.ndarray) -> np.ndarray:
    """Compute the negative log-probability of each n-gram's last symbol, interpolated with lower-order estimates."""
    counts = counts.astype(np.float64)
    # Consecutive boundaries are equivalent to one, so a boundary outside a word has zero count and zero cost.
    counts[BOUNDARY_SYMBOL] = 0
    probs = np.full(NUM_SYMBOLS, 1 / NUM_SYMBOLS)
    for order in range(1, NGRAM_ORDER + 1):
        order_counts = counts.reshape(-1, *[NUM_SYMBOLS] * order).sum(axis=0)
        probs = (order_counts + _SMOOTHING * probs) / (
            order_counts.sum(axis=-1, keepdims=True) + _SMOOTHING
        )
    # Floor the probability so that a rare name or a typo is not so costly that any other decoding would beat it.
    costs = -np.log(np.maximum(probs.ravel(), 1e-6)).astype(np.float32)
    costs[BOUNDARY_SYMBOL] = 0
    return costs


def fit_character_model(docs: DataFrame) -> np.ndarray:
    """Fit `gram_costs` on all texts. Each task emits at most one row per n-gram, and the model is always 4 MB."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_ngrams(batch["text"]) for batch in batches),
            np.zeros(NUM_STATES * NUM_SYMBOLS, np.int64),
        )
        ngrams = np.flatnonzero(counts)
        yield pa.record_batch({"gram": ngrams, "count": counts[ngrams]})

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "gram bigint, count bigint"
    )
    total_counts = (
        partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(NUM_STATES * NUM_SYMBOLS, np.int64)
    counts[total_counts["gram"].to_numpy()] = total_counts["count"].to_numpy()
    return gram_costs(counts)
