"""Recompression (Jeż, 2015): a parse in which equal passages get equal interior symbols.

Each round first replaces every run of one symbol, and then every pair of a "left" and a "right"
symbol, with a new symbol. A symbol's name is a hash of what it replaces, and its side in a round is
a hash of its name. Names are therefore globally consistent without a shared dictionary, and all
rounds run map-side instead of shuffling the corpus once per round.

Each symbol also tracks its context: the span of words it depends on. Those words always produce the
same symbol, regardless of the surrounding text. A symbol is interior to a window of words if the
window contains its entire context.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from cohortwise.llm.arrays import run_start_mask, mix64

_LENGTH_BITS = 8

# Longer texts are parsed in overlapping chunks, which gives the same anchors with less memory.
WINDOWS_AT_ONCE = 2**16


class Symbols(NamedTuple):
    """Parallel arrays of symbol names, lengths in words, and first and last context positions."""

    names: np.ndarray
    lengths: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def at(self, indices: np.ndarray) -> "Symbols":
        """Return the symbols at the given indices."""
        return Symbols(*(column[indices] for column in self))


def _merge_symbols(
    symbols: Symbols,
    is_start: np.ndarray,
    needs_lookbehind: np.ndarray,
    needs_lookahead: np.ndarray,
) -> tuple[Symbols, Symbols]:
    """Merge each segment delimited by ``is_start``; return all symbols and the newly created ones.

    The lookbehind and lookahead masks mark symbols that depend on a neighbour to determine whether
    they start or end a segment.
    """
    starts = np.flatnonzero(is_start)
    ends = np.append(starts[1:], len(is_start)) - 1
    # Pad both ends with sentinel positions that fall outside every window.
    first = np.concatenate([[-1], symbols.first], dtype=np.int32)
    last = np.concatenate([symbols.last, [symbols.lengths.sum()]], dtype=np.int32)
    merged = Symbols(
        symbols.names[starts],
        np.diff(np.cumsum(symbols.lengths, dtype=np.int32)[ends], prepend=np.int32(0)),
        first[starts + 1 - needs_lookbehind[starts]],
        last[ends + needs_lookahead[ends]],
    )
    new_indices = np.flatnonzero(ends > starts)
    repeats = (ends[new_indices] - starts[new_indices]).astype(np.uint64)
    merged.names[new_indices] = mix64(
        mix64(merged.names[new_indices] + repeats) ^ symbols.names[ends[new_indices]]
    )
    return merged, merged.at(new_indices)


def _compress_runs(symbols: Symbols) -> tuple[Symbols, Symbols]:
    all_true = np.ones(len(symbols.names), bool)
    return _merge_symbols(symbols, run_start_mask(symbols.names), all_true, all_true)


def _compress_pairs(symbols: Symbols, round_index: int) -> tuple[Symbols, Symbols]:
    is_left = (symbols.names >> np.uint64(round_index % 64) & np.uint64(1)).astype(bool)
    is_start = is_left | ~np.concatenate([[False], is_left[:-1]])
    return _merge_symbols(symbols, is_start, ~is_left, is_left)


def parse(codes: np.ndarray, width: int) -> Iterator[Symbols]:
    """Yield the words, then each step's new symbols, until no context fits in ``width`` words."""
    positions = np.arange(len(codes), dtype=np.int32)
    symbols = Symbols(codes, np.ones_like(positions), positions, positions)
    yield symbols
    for round_index in count():
        in_bounds = (symbols.first >= 0) & (symbols.last < len(codes))
        if not (in_bounds & (symbols.last - symbols.first < width)).any():
            return
        symbols, new_symbols = _compress_runs(symbols)
        yield new_symbols
        symbols, new_symbols = _compress_pairs(symbols, round_index)
        yield new_symbols


def compute_window_anchors(codes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash of the longest interior symbol of each window of ``width`` word codes.

    The anchor depends only on the window's words, so equal windows always have equal anchors.
    Adjacent windows usually share an anchor.
    """
    starts = range(0, max(1, len(codes)), WINDOWS_AT_ONCE)
    chunks = (codes[start : start + WINDOWS_AT_ONCE + width - 1] for start in starts)
    return np.concatenate(
        [_find_longest_interior_symbols(chunk, width) for chunk in chunks]
    )


def _find_longest_interior_symbols(codes: np.ndarray, width: int) -> np.ndarray:
    num_windows = max(0, len(codes) - width + 1)
    # Sparse table: [k, i] is the top-ranked symbol known to be interior to windows [i, i + 2 ** k).
    max_ranks = np.zeros((width.bit_length(), num_windows), np.uint64)
    for symbols in parse(codes, width):
        low = np.maximum(symbols.last - width + 1, 0)
        high = np.minimum(symbols.first, num_windows - 1)
        interior = np.flatnonzero(low <= high)
        low, high = low[interior], high[interior]
        lengths = np.minimum(symbols.lengths[interior], 2**_LENGTH_BITS - 1).astype(
            np.uint64
        )
        ranks = (
            lengths << 64 - _LENGTH_BITS
            | mix64(symbols.names[interior]) >> _LENGTH_BITS
        )
        level = np.frexp(high - low + 1)[1].astype(np.int64) - 1
        for start in (low, high + 1 - (1 << level)):
            np.maximum.at(max_ranks.ravel(), level * num_windows + start, ranks)
    for level in range(len(max_ranks) - 1, 0, -1):
        half, lower = 1 << level - 1, max_ranks[level - 1]
        np.maximum(lower, max_ranks[level], out=lower)
        np.maximum(lower[half:], max_ranks[level, :-half], out=lower[half:])
    return max_ranks[0]
