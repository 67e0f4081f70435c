"""Split a chunk of texts into words and hash them, without creating a Python object per word."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from noontable.llm.arrays import (
    array_from_buffers,
    make_list_array,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    get_utf8_buffers,
)

# Separator sets. A word is a run of non-separator characters.
WHITESPACE_CHARS = " \t\n\v\f\r"
NON_ALPHANUMERIC_CHARS = "".join(
    sorted(set(map(chr, range(128))) - set(string.ascii_letters + string.digits))
)

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_BYTE_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class TokenizedTexts:
    """A batch of texts split into words, with A-Z lowercased. Text i has the words `offsets[i] : offsets[i + 1]`."""

    def __init__(self, texts: pa.Array, separators: str):
        # The padding terminates each text's last word and lets any word be read eight bytes at a time.
        self.data, text_starts = get_utf8_buffers(
            pc.binary_join_element_wise(pc.ascii_lower(texts), " " * 8, "")
        )
        word_byte_table = bytes(chr(byte) not in separators for byte in range(256))
        in_word = np.frombuffer(
            b"\0" + self.data.tobytes().translate(word_byte_table), bool
        )
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = boundaries[::2]
        self.sizes = boundaries[1::2] - boundaries[::2]
        self.offsets = np.searchsorted(self.starts, text_starts)
        self.counts = np.diff(self.offsets)

    def hash_bytes(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each non-empty span of `data`."""
        if not len(starts):
            return np.zeros(0, np.uint64)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = mix64(uint64_view[starts] & _BYTE_PREFIX_MASKS[np.minimum(sizes, 8)])
        long_spans = np.flatnonzero(sizes > 8)
        tail_block_counts = (sizes[long_spans] - 1) // 8
        span_indices = np.repeat(long_spans, tail_block_counts)
        byte_offsets = 8 * concat_ranges(1, tail_block_counts)
        tail_blocks = (
            uint64_view[starts[span_indices] + byte_offsets]
            & _BYTE_PREFIX_MASKS[np.minimum(sizes[span_indices] - byte_offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(tail_blocks + byte_offsets.astype(np.uint64) * _GOLDEN_RATIO),
            sizes_to_offsets(tail_block_counts)[:-1],
        )
        return mix64(hashes + sizes.astype(np.uint64))

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.hash_bytes(self.starts, self.sizes)

    def gram_hashes(self, n: int) -> np.ndarray:
        """Return a hash of the n-gram starting at each word, truncated at the end of its text."""
        padded = np.zeros(len(self.hashes) + n * (len(self.counts) + 1), np.uint64)
        positions = concat_ranges(
            self.offsets[:-1] + n * np.arange(len(self.counts)), self.counts
        )
        padded[positions] = self.hashes
        ngram_hashes = np.zeros(len(padded) - n, np.uint64)
        for shift in range(n):
            ngram_hashes *= _GOLDEN_RATIO
            ngram_hashes += padded[shift : shift - n]
        return mix64(ngram_hashes[positions])

    def gram_starts(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the word indices at which a complete n-gram starts, and each text's offsets into that list."""
        counts = np.maximum(self.counts - n + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), sizes_to_offsets(counts)

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the words of each range `start : end`, joined by single spaces."""
        word_indices = concat_ranges(starts, ends - starts)
        sizes = self.sizes[word_indices]
        words = array_from_buffers(
            self.data[concat_ranges(self.starts[word_indices], sizes)],
            sizes_to_offsets(sizes),
            pa.string(),
        )
        return pc.binary_join(
            make_list_array(words, sizes_to_offsets(ends - starts)), " "
        )
