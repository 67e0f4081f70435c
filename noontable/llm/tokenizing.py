"""Encode texts with a `tokenizers` vocabulary, running the tokenizer once per distinct word.

BPE never merges across pre-tokenizer boundaries, so a text can be split at some of those boundaries and its
token ids assembled from cached parts. The result is identical to encoding the whole text.
"""

import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from noontable.llm.arrays import array_from_buffers, iter_text_chunks, get_utf8_buffers

# Each chunk is dictionary-encoded together with the cache, so chunks should not be much smaller than the cache.
ENCODE_CHUNK_BYTES = 4 * 2**20
ENCODER_CACHE_SIZE = 600_000

_BYTES = np.arange(256)
_IS_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))
# UTF-8 lead bytes of characters that cannot be whitespace: printable ASCII, and U+00C0 to U+07FF.
_IS_VISIBLE_LEAD_BYTE = (_BYTES > 0x20) & (_BYTES < 0x7F) | (_BYTES >= 0xC3) & (
    _BYTES <= 0xDF
)
_MAY_START_PART = bytes(byte in b" \n.,;:!?#$%&*" for byte in range(256))
_LATIN_LETTERS = [chr(code) for code in range(0x250) if chr(code).isalpha()]
_PROBE_TEXT = "It's  a test, isn't it?! Yes.\n\nNo\n  Été; x: 12 345 a$$$ b# c% d& e* \t 'd ΟΣ. é ́ 漢字 ."


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def make_encoder_factory(
    spark: SparkSession, path: str, remembered_parts: int = ENCODER_CACHE_SIZE
) -> Callable[[], "Encoder"]:
    """Return a function that tasks call to get their worker's `Encoder`. Only the driver needs the file."""
    # Workers reuse a broadcast value across tasks, so storing the encoder in it preserves the encoder's cache.
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast_state.value:
            # Spark already runs a task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"], remembered_parts
            )
        return broadcast_state.value["encoder"]

    return get_encoder


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before a word's leading space, and between a letter and punctuation.

    Returns the parts and each text's offsets into them.
    """
    data, offsets = get_utf8_buffers(texts)
    candidates = (
        np.flatnonzero(
            np.frombuffer(data.tobytes().translate(_MAY_START_PART), bool)[1:-1]
        )
        + 1
    )
    is_safe = np.where(
        data[candidates] == ord(" "),
        _IS_VISIBLE_LEAD_BYTE[data[candidates + 1]],
        _IS_LETTER[data[candidates - 1]],
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates[is_safe]] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return array_from_buffers(data, boundaries, pa.string()), np.searchsorted(
        boundaries, offsets
    )


class Encoder:
    """Caching text encoder. Adds no special tokens and treats special token strings in the input as ordinary text."""

    def __init__(self, definition: str, remembered_parts: int = ENCODER_CACHE_SIZE):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = self._learn_spelling()
        self._remembered_parts = remembered_parts
        self._parts = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them, appending `end_id` to each text if given."""
        if self._spelling:
            parts, part_offsets = _pretokenize(texts)
            encoded = self._recall(parts)
            offsets = encoded.offsets.to_numpy()[part_offsets].astype(np.int64)
        else:
            encoded = self._run_tokenizer(texts)
            offsets = encoded.offsets.to_numpy().astype(np.int64)
        ids = encoded.values.to_numpy()
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _pre_tokens(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _learn_spelling(self) -> dict[int, str]:
        """Build a translation table from Latin letters and a leading space to their normalized, pre-tokenized forms.

        The table is empty if the tokenizer fails the probe checks or has non-special added tokens. In that case
        texts are encoded whole, without caching.
        """
        pre_tokens_by_letter = {
            letter: self._pre_tokens(letter) for letter in _LATIN_LETTERS
        }
        letters = "".join(
            letter for letter, words in pre_tokens_by_letter.items() if len(words) == 1
        )
        char_map = {ord(letter): pre_tokens_by_letter[letter][0] for letter in letters}
        char_map[ord(" ")] = "".join(self._pre_tokens(" a"))[:-1]
        parts = _pretokenize(pa.array([_PROBE_TEXT]))[0].to_pylist()
        splits_match = [
            word for part in parts for word in self._pre_tokens(part)
        ] == self._pre_tokens(_PROBE_TEXT)
        words = (letters[::-1], " " + letters)
        translations_match = all(
            self._pre_tokens(word) == [word.translate(char_map)] for word in words
        )
        only_special_tokens = all(
            token.special
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        return (
            char_map
            if splits_match and translations_match and only_special_tokens
            else {}
        )

    def _run_tokenizer(self, texts: pa.Array) -> pa.ListArray:
        def encode_chunk(chunk: pa.Array) -> pa.ListArray:
            encodings = self._tokenizer.encode_batch_fast(
                chunk.to_pylist(), add_special_tokens=False
            )
            return pa.array([encoding.ids for encoding in encodings], self._ids.type)

        return pa.concat_arrays(
            [encode_chunk(chunk) for chunk in iter_text_chunks(texts, 2**17)]
        )

    def _encode_parts(self, parts: pa.Array) -> pa.ListArray:
        """Encode parts, passing plain words directly to the BPE model, which is four times as fast as the full tokenizer."""
        letters = "".join(map(chr, self._spelling)).strip()
        is_word = pc.match_substring_regex(parts, f"^ ?[{letters}]+$").to_numpy(
            zero_copy_only=False
        )
        bpe_tokenize = self._tokenizer.model.tokenize
        word_tokens = (
            bpe_tokenize(word.translate(self._spelling))
            for word in parts.filter(is_word).to_pylist()
        )
        word_ids = pa.array(
            ([token.id for token in tokens] for tokens in word_tokens),
            self._ids.type,
            size=is_word.sum(),
        )
        encoded = pa.concat_arrays(
            [self._run_tokenizer(parts.filter(~is_word)), word_ids]
        )
        return encoded.take(np.argsort(np.argsort(is_word, kind="stable")))

    def _recall(self, parts: pa.Array) -> pa.ListArray:
        """Return each part's token ids. Cached parts keep their indices, so only the dictionary's tail needs encoding."""
        num_cached = len(self._parts)
        dict_encoded = pc.dictionary_encode(pa.concat_arrays([self._parts, parts]))
        ids = pa.concat_arrays(
            [self._ids, self._encode_parts(dict_encoded.dictionary[num_cached:])]
        )
        # The earliest parts tend to be the most frequent. Evicting the rest leaves room for a change of language.
        num_retained = (
            len(ids)
            if len(ids) <= self._remembered_parts
            else self._remembered_parts * 3 // 4
        )
        self._parts, self._ids = (
            dict_encoded.dictionary[:num_retained],
            ids[:num_retained],
        )
        # Arrow would otherwise hold on to the hash table's memory.
        pa.default_memory_pool().release_unused()
        return ids.take(dict_encoded.indices[num_cached:])
