"""Surface-level statistics that distinguish prose from low-quality text in any whitespace-delimited language."""

import string

import numpy as np
import pyarrow as pa

from noontable.llm.arrays import segment_unique, segment_sum, get_utf8_buffers
from noontable.llm.words import WHITESPACE_CHARS, TokenizedTexts

# Character classes, each measured as a fraction of the text's bytes.
_CHARACTER_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "sentence_marks": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+=@\\^_`~",
    "markup": "<>[]{}|/",
    "line_breaks": "\n",
}
STATISTIC_NAMES = [
    *_CHARACTER_CLASSES,
    "log_words",
    "log_word_bytes",
    "short_words",
    "long_words",
    "stutters",
    "repeated_words",
    "repeated_triples",
]

_BYTE_CLASS_TABLE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHARACTER_CLASSES.values(), 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)


def _compute_character_ratios(texts: pa.Array) -> np.ndarray:
    data, offsets = get_utf8_buffers(texts)
    class_ids = np.frombuffer(data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8)
    positions = np.flatnonzero(class_ids > 0)
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(positions, offsets))
    )
    counts = np.bincount(
        text_indices * len(_CHARACTER_CLASSES) + class_ids[positions] - 1,
        minlength=len(texts) * len(_CHARACTER_CLASSES),
    )
    return (
        counts.reshape(-1, len(_CHARACTER_CLASSES))
        / np.maximum(np.diff(offsets), 1)[:, None]
    )


def _count_repeated_ngrams(words: TokenizedTexts, ngram_size: int) -> np.ndarray:
    """Count the word n-grams in each text that duplicate an earlier n-gram in the same text."""
    starts, offsets = words.gram_starts(ngram_size)
    return np.diff(offsets) - np.diff(
        segment_unique(words.gram_hashes(ngram_size)[starts], offsets)[1]
    )


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of statistics per full text, in `STATISTIC_NAMES` order. An empty text yields all zeros."""
    words = TokenizedTexts(texts, WHITESPACE_CHARS)
    word_counts = np.maximum(words.counts, 1)
    bigram_starts, bigram_offsets = words.gram_starts(2)
    return np.column_stack(
        [
            _compute_character_ratios(texts),
            np.log1p(words.counts),
            np.log1p(segment_sum(words.sizes, words.offsets) / word_counts),
            segment_sum(words.sizes <= 3, words.offsets) / word_counts,
            segment_sum(words.sizes >= 20, words.offsets) / word_counts,
            segment_sum(
                words.hashes[bigram_starts] == words.hashes[bigram_starts + 1],
                bigram_offsets,
            )
            / word_counts,
            _count_repeated_ngrams(words, 1) / word_counts,
            _count_repeated_ngrams(words, 3) / word_counts,
        ]
    )
