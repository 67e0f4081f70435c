"""Restore words obfuscated by leetspeak ("1d10t"), spacing ("i d i o t") or repetition ("idiooot").

This uses a noisy channel model. Each observed character is a slot in a lattice, whose arcs are the candidate
outputs: the character itself, a letter that it resembles, or epsilon (deletion). Viterbi decoding finds the path
that minimizes channel cost plus language model cost. All paths converge within three unambiguous characters of
an ambiguous one, so ambiguous segments are independent, and a chunk's segments are decoded in vectorized batches.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from noontable.llm.arrays import map_texts, sizes_to_offsets, concat_ranges
from noontable.llm.character_model import (
    BOUNDARY_SYMBOL,
    NGRAM_ORDER,
    NUM_STATES,
    NUM_SYMBOLS,
    to_code_points,
    encode_ngrams,
    encode_symbols,
)

# Maps each leetspeak character to the letters it may represent.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "(": "c",
    "*": "aeiou",
}
# Characters other than spaces that may be inserted between the letters of a word.
SEPARATOR_CHARS = ".-_*/~"

# Channel costs, in nats.
SUBSTITUTION_COST = 3.0
LITERAL_SYMBOL_COST = 4.0
LITERAL_PUNCTUATION_COST = 1.0
LIKELY_INSERTION_COST = 0.3
POSSIBLE_INSERTION_COST = 3.0
UNLIKELY_INSERTION_COST = 8.0

# A doubled letter or an ordinary space is ambiguous only just before an n-gram whose cost exceeds this threshold.
SURPRISAL_THRESHOLD = 10.0
# A segment whose paths never converge, such as a hex dump, is split into pieces of this many slots.
MAX_SEGMENT_LENGTH = 256

_EPSILON_LABEL = -1
_CONTEXT_WINDOW = 6
_SLOT_BATCH_SIZE = 2**15
_LOOKS_ALIKE, _SPACES_OUT, _PUNCTUATES = 1, 2, 4


def _build_ascii_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from ASCII code to character class bit flags and to zero-padded candidate letters."""
    char_flags = np.zeros(128, np.uint8)
    letters = np.zeros((128, max(map(len, LEET_SUBSTITUTIONS.values()))), np.int32)
    for leet_char, candidates in LEET_SUBSTITUTIONS.items():
        char_flags[ord(leet_char)] |= _LOOKS_ALIKE
        letters[ord(leet_char), : len(candidates)] = list(candidates.encode())
    char_flags[list(SEPARATOR_CHARS.encode())] |= _SPACES_OUT
    char_flags[list(b"!(*|")] |= _PUNCTUATES
    return char_flags, letters


_KINDS, _LETTERS = _build_ascii_tables()


class Lattice(NamedTuple):
    """A decoding lattice. Slot i is the character at `places[i]` and has the arcs `offsets[i] : offsets[i + 1]`."""

    places: np.ndarray
    offsets: np.ndarray
    meant: np.ndarray
    costs: np.ndarray


def _shift_mask(mask: np.ndarray, offset: int) -> np.ndarray:
    """Return the mask value `offset` positions ahead (behind if negative), or False where out of bounds."""
    padding = np.zeros(abs(offset), bool)
    return np.concatenate([padding, mask, padding])[abs(offset) + offset :][: len(mask)]


def _build_lattice(
    code_points: np.ndarray, is_letter: np.ndarray, high_surprisal: np.ndarray
) -> Lattice:
    """Build a lattice of the ambiguous slots, plus the unambiguous slots after them that still affect the best path."""
    char_flags = _KINDS.take(code_points, mode="clip")
    is_leet = char_flags & _LOOKS_ALIKE > 0
    is_separator = char_flags & _SPACES_OUT > 0
    is_space = code_points == ord(" ")
    is_word_char = is_letter | is_leet & ~is_separator
    is_isolated = (
        is_word_char & ~_shift_mask(is_word_char, -1) & ~_shift_mask(is_word_char, 1)
    )

    # Find gaps of up to three characters between isolated word characters, as in "i d" or "i - d".
    is_gap = is_separator | is_space
    after_isolated = is_isolated.copy()
    before_isolated = is_isolated.copy()
    for _ in range(3):
        after_isolated |= is_gap & _shift_mask(after_isolated, -1)
        before_isolated |= is_gap & _shift_mask(before_isolated, 1)
    spaced_out = is_gap & after_isolated & before_isolated
    splits_word = is_gap & _shift_mask(is_word_char, -1) & _shift_mask(is_word_char, 1)

    # Only substitute leetspeak characters near a letter, so that numbers and prices are left unchanged.
    near_letter = is_letter.copy()
    for _ in range(_CONTEXT_WINDOW):
        near_letter |= (is_leet | spaced_out) & (
            _shift_mask(near_letter, -1) | _shift_mask(near_letter, 1)
        )
    substitutable = is_leet & near_letter

    is_repeat = np.concatenate([[False], code_points[1:] == code_points[:-1]])[
        : len(code_points)
    ] & (is_letter | substitutable)
    is_elongated = is_repeat & (_shift_mask(is_repeat, -1) | _shift_mask(is_repeat, 1))
    surprisal_ahead = (
        high_surprisal
        | _shift_mask(high_surprisal, 1)
        | _shift_mask(high_surprisal, 2)
        | _shift_mask(high_surprisal, 3)
    )
    likely_insertion = spaced_out | is_elongated & is_letter
    possible_insertion = splits_word & is_separator | is_repeat & substitutable
    unlikely_insertion = (splits_word | is_repeat) & surprisal_ahead

    in_lattice = (
        substitutable | likely_insertion | possible_insertion | unlikely_insertion
    )
    frontier = in_lattice.copy()
    for _ in range(NGRAM_ORDER - 1):
        frontier = _shift_mask(frontier, -1)
        in_lattice |= frontier
        frontier &= is_letter
    positions = np.flatnonzero(in_lattice)

    # One column per arc type: literal, insertion (epsilon), and each substitution. Missing arcs have infinite cost.
    leet_codes = np.where(substitutable[positions], code_points[positions], 0)
    labels = np.column_stack(
        [
            code_points[positions],
            np.full(len(positions), _EPSILON_LABEL, np.int32),
            _LETTERS[leet_codes],
        ]
    )
    costs = np.where(labels > 0, np.float32(SUBSTITUTION_COST), np.float32(np.inf))
    is_punct_or_repeat = (char_flags[positions] & _PUNCTUATES > 0) | is_repeat[
        positions
    ]
    costs[:, 0] = np.where(
        is_punct_or_repeat, LITERAL_PUNCTUATION_COST, LITERAL_SYMBOL_COST
    ) * (leet_codes > 0)
    costs[:, 1] = np.select(
        [
            likely_insertion[positions],
            possible_insertion[positions],
            unlikely_insertion[positions],
        ],
        [LIKELY_INSERTION_COST, POSSIBLE_INSERTION_COST, UNLIKELY_INSERTION_COST],
        np.inf,
    )
    has_arc = np.isfinite(costs)
    return Lattice(
        positions,
        sizes_to_offsets(has_arc.sum(axis=1)),
        labels[has_arc],
        costs[has_arc],
    )


def _argmin_by_key(keys: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the minimum cost for each key, in ascending key order. Ties go to the first occurrence."""
    # Non-negative floats sort like their bit patterns, so a single integer sort orders by key and then cost.
    order = np.argsort(keys << 31 | costs.view(np.int32), kind="stable")
    return order[np.diff(keys[order], prepend=-1) > 0]


def viterbi(
    lattice: Lattice,
    starts: np.ndarray,
    lengths: np.ndarray,
    states: np.ndarray,
    ngram_costs: np.ndarray,
) -> np.ndarray:
    """Return the best arc for each slot in the segments `start : start + length`, given their initial `states`."""
    arc_symbols = encode_symbols(lattice.meant)
    segment_ids = np.arange(len(starts))
    path_costs = np.zeros(len(starts), np.float32)
    active = np.arange(len(starts))
    backpointers = []
    for step in range(lengths.max(initial=0)):
        slots = starts[segment_ids[active]] + step
        fan_out = lattice.offsets[slots + 1] - lattice.offsets[slots]
        parents = np.repeat(active, fan_out)
        arcs = concat_ranges(lattice.offsets[slots], fan_out)
        emits_symbol = lattice.meant[arcs] != _EPSILON_LABEL
        ngrams = states[parents] * NUM_SYMBOLS + arc_symbols[arcs]
        path_costs = (
            path_costs[parents]
            + lattice.costs[arcs]
            + ngram_costs[ngrams] * emits_symbol
        )
        states = np.where(
            emits_symbol,
            ngrams % NUM_STATES * (arc_symbols[arcs] != BOUNDARY_SYMBOL),
            states[parents],
        )
        best = _argmin_by_key(segment_ids[parents] * NUM_STATES + states, path_costs)
        segment_ids = segment_ids[parents[best]]
        states = states[best]
        path_costs = path_costs[best]
        has_next_slot = lengths[segment_ids] > step + 1
        active = np.flatnonzero(has_next_slot)
        finished = np.flatnonzero(~has_next_slot)
        best_finished = finished[
            _argmin_by_key(segment_ids[finished], path_costs[finished])
        ]
        backpointers.append(
            (parents[best].astype(np.int32), arcs[best].astype(np.int32), best_finished)
        )

    best_arcs = [np.zeros(0, np.int32)]
    paths = np.zeros(0, np.int64)
    for parents, arcs, best_finished in reversed(backpointers):
        paths = np.concatenate([paths, best_finished])
        best_arcs.append(arcs[paths])
        paths = parents[paths]
    return np.sort(np.concatenate(best_arcs))


def deobfuscate(texts: pa.Array, ngram_costs: np.ndarray) -> pa.Array:
    """Return the most likely original of each text, in lowercase. Ties are resolved in favor of the observed text."""
    code_points, offsets = to_code_points(texts)
    symbols = encode_symbols(code_points)
    ngrams = encode_ngrams(symbols)
    lattice = _build_lattice(
        code_points,
        symbols != BOUNDARY_SYMBOL,
        ngram_costs.take(ngrams) > SURPRISAL_THRESHOLD,
    )

    positions = lattice.places
    unambiguous_boundary = (symbols[positions] == BOUNDARY_SYMBOL) & (
        np.diff(lattice.offsets) == 1
    )
    run_starts = np.flatnonzero(
        (np.diff(positions, prepend=-2) > 1) | _shift_mask(unambiguous_boundary, -1)
    )
    starts = np.flatnonzero(
        concat_ranges(0, np.diff(run_starts, append=len(positions)))
        % MAX_SEGMENT_LENGTH
        == 0
    )
    lengths = np.diff(starts, append=len(positions))
    decoded = code_points.copy()
    # Decode segments in batches to bound memory: the decoder keeps backpointers for every active path at every slot.
    for first, end in pairwise(
        [*np.unique(starts // _SLOT_BATCH_SIZE, return_index=True)[1], len(starts)]
    ):
        batch_starts = starts[first:end]
        arcs = viterbi(
            lattice,
            batch_starts,
            lengths[first:end],
            ngrams[positions[batch_starts]] // NUM_SYMBOLS,
            ngram_costs,
        )
        decoded[positions[batch_starts[0] : batch_starts[0] + len(arcs)]] = (
            lattice.meant[arcs]
        )

    deleted_positions = np.flatnonzero(decoded == _EPSILON_LABEL)
    decoded_text = np.delete(decoded, deleted_positions).tobytes().decode("utf-32-le")
    offsets = (offsets - np.searchsorted(deleted_positions, offsets)).tolist()
    return pa.array(
        [decoded_text[start : end - 1] for start, end in pairwise(offsets)], pa.string()
    )


def deobfuscate_column(text: Column | str, ngram_costs: np.ndarray) -> Column:
    """Apply `deobfuscate` to a column, using a model from `fit_character_model`. Nulls become empty strings."""
    return map_texts(lambda texts: deobfuscate(texts, ngram_costs), text, "string")
