"""MinHash signatures of word shingles, with LSH band keys and odd sketches.

See Mitzenmacher, Pagh and Pham, "Efficient Estimation for High Similarities using Odd Sketches" (2014).
Each MinHash value flips one bit of a bitmap. Values that two texts share cancel in the XOR of their bitmaps, so
the Hamming distance measures only their difference, and the estimate gets more precise as similarity increases.
"""

import math

import numpy as np
import pyarrow as pa

from noontable.llm.arrays import (
    array_from_buffers,
    make_list_array,
    matrix_to_list_array,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    segment_unique,
    make_struct_array,
)
from noontable.llm.words import WHITESPACE_CHARS, TokenizedTexts

NUM_MINHASHES = 256
SKETCH_BITS = 1024
# Probability that a pair exactly at the threshold shares no LSH band, and roughly that it fails the sketch filter.
FALSE_NEGATIVE_RATE = 1e-5
_MARGIN_STDDEVS = 4.5

SIGNATURE_TYPE = "struct<n_shingles: bigint, set_digest: binary, bands: array<bigint>, sketch: array<bigint>>"

_SEEDS = mix64(np.arange(1, NUM_MINHASHES + 1, dtype=np.uint64))


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's distinct shingles, and the per-text offsets into that array.

    A text with fewer than `shingle_words` words yields a single shingle, and a text with no words yields none.
    """
    words = TokenizedTexts(texts, WHITESPACE_CHARS)
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    return segment_unique(
        words.gram_hashes(shingle_words)[
            concat_ranges(words.offsets[:-1], shingle_counts)
        ],
        sizes_to_offsets(shingle_counts),
    )


def compute_shingle_lists(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Return the result of `compute_shingle_sets` as one list of signed integers per text."""
    shingles, offsets = compute_shingle_sets(texts, shingle_words)
    return make_list_array(shingles.view(np.int64), offsets)


def choose_lsh_params(similarity: float) -> tuple[int, int]:
    """Return the most selective (bands, rows per band) that meets `FALSE_NEGATIVE_RATE` at the given similarity."""
    for rows_per_band in range(NUM_MINHASHES, 0, -1):
        for num_bands in range(1, NUM_MINHASHES // rows_per_band + 1):
            if (1 - similarity**rows_per_band) ** num_bands <= FALSE_NEGATIVE_RATE:
                return num_bands, rows_per_band
    raise ValueError(
        f"{NUM_MINHASHES} samples cannot find pairs with a similarity of {similarity}"
    )


def _compute_minhashes(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return one row of MinHash values per set. Values are salted by column to avoid collisions across columns."""
    values = shingles.astype(np.uint32)
    permuted = np.empty_like(values)
    min_values = np.empty((NUM_MINHASHES, len(starts)), np.uint32)
    for row, multiplier in zip(min_values, _SEEDS.astype(np.uint32) | 1):
        np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts, out=row
        )
    return mix64(min_values.T + _SEEDS)


def _build_odd_sketches(minhashes: np.ndarray) -> np.ndarray:
    bit_indices = (minhashes % SKETCH_BITS).astype(np.int64) + SKETCH_BITS * np.arange(
        len(minhashes)
    )[:, None]
    flip_counts = np.bincount(
        bit_indices.ravel(), minlength=SKETCH_BITS * len(minhashes)
    )
    return (
        np.packbits(flip_counts.astype(np.uint8) & 1)
        .view(np.int64)
        .reshape(-1, SKETCH_BITS // 64)
    )


def signatures(
    texts: pa.Array, shingle_words: int, num_bands: int, rows_per_band: int
) -> pa.Array:
    """Return each text's distinct shingle count, 128-bit shingle set digest, LSH band keys and odd sketch."""
    shingles, offsets = compute_shingle_sets(texts, shingle_words)
    set_sizes = np.diff(offsets)
    starts = offsets[:-1][set_sizes > 0]
    minhashes = np.zeros((len(texts), NUM_MINHASHES), np.uint64)
    digests = np.zeros((len(texts), 2), np.uint64)
    minhashes[set_sizes > 0] = _compute_minhashes(shingles, starts)
    digests[set_sizes > 0] = np.column_stack(
        [np.add.reduceat(values, starts) for values in (shingles, mix64(shingles))]
    )
    band_keys = (
        minhashes[:, : num_bands * rows_per_band]
        .reshape(-1, num_bands, rows_per_band)
        .sum(axis=2)
    )
    return make_struct_array(
        n_shingles=set_sizes,
        set_digest=array_from_buffers(
            digests.ravel(), 16 * np.arange(len(texts) + 1), pa.binary()
        ),
        bands=matrix_to_list_array(band_keys.view(np.int64)),
        sketch=matrix_to_list_array(_build_odd_sketches(minhashes)),
    )


def compute_hamming_distances(sketches: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise Hamming distances between sketches."""
    distances = np.zeros((len(sketches), len(sketches)), np.uint16)
    for column in sketches.view(np.uint64).T:
        distances += np.bitwise_count(column[:, None] ^ column)
    return distances


def estimate_similarity(hamming_distances: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from the Hamming distance between two odd sketches."""
    parity_bias = np.maximum(1 - 2 * hamming_distances / SKETCH_BITS, 1e-9)
    return np.maximum(1 + SKETCH_BITS / (4 * NUM_MINHASHES) * np.log(parity_bias), 0)


def compute_max_hamming_distance(similarity: float) -> int:
    """Return the largest Hamming distance consistent with the given similarity, allowing for estimation error."""
    load_factor = 2 * NUM_MINHASHES * (1 - similarity) / SKETCH_BITS
    sampling_variance = similarity * (1 - similarity) / NUM_MINHASHES
    collision_variance = (
        SKETCH_BITS
        * (math.expm1(4 * load_factor) - 4 * load_factor)
        / (4 * NUM_MINHASHES) ** 2
    )
    # An extra margin of two MinHash values covers the skew of the binomial when few are expected to differ.
    min_similarity = (
        similarity
        - _MARGIN_STDDEVS * math.sqrt(sampling_variance + collision_variance)
        - 2 / NUM_MINHASHES
    )
    return int(
        np.flatnonzero(
            estimate_similarity(np.arange(SKETCH_BITS + 1)) >= min_similarity
        )[-1]
    )
