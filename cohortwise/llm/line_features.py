"""Line-level text features: character classes, word statistics and repetition.

No feature depends on a vocabulary, so models transfer between languages that share a script.
"""

from string import ascii_lowercase, ascii_uppercase, digits, whitespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortwise.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_start_mask,
    mix64,
    split_words,
    flatten_text_bytes,
)

_CHAR_CLASSES = {
    "symbol": bytes(range(128)),
    "non_ascii": bytes(range(128, 256)),
    "lower": ascii_lowercase.encode(),
    "upper": ascii_uppercase.encode(),
    "digit": digits.encode(),
    "space": whitespace.encode(),
    "pause": b",;:'\"()-",
    "stop": b".",
    "emphasis": b"!?",
}
_CHAR_CLASS_BY_BYTE = np.array(
    [
        max(i for i, chars in enumerate(_CHAR_CLASSES.values()) if byte in chars)
        for byte in range(256)
    ],
    np.uint8,
)
_UPPER, _STOP = (list(_CHAR_CLASSES).index(name) for name in ("upper", "stop"))

NUM_FEATURES = len(_CHAR_CLASSES) + 9

# Added to ratio denominators to dampen the signal from short lines.
_SMOOTHING_BYTES = 20
_SMOOTHING_WORDS = 4
_SHORT_WORD_BYTES = 3

# Scale down neighbour features so that a regularized model favours the line's own features unless
# the data strongly suggest otherwise.
_NEIGHBOUR_SCALE = 0.3


class LineFeatures(NamedTuple):
    """Features and byte lengths of non-blank lines, with each text's line offsets in ``bounds``."""

    features: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def _is_duplicate_in_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return a mask of values that occurred earlier in the same group."""
    keys = mix64(values.astype(np.uint64)) + group_ids.astype(np.uint64)
    # Dictionary codes are assigned in first-seen order, so each new value raises the running max.
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    return ~run_start_mask(np.maximum.accumulate(codes))


def _extract_word_features(lines: pa.Array, text_ids: np.ndarray) -> list[np.ndarray]:
    words = split_words(lines)
    line_ids = offsets_to_segment_ids(words.offsets.to_numpy())
    word_counts = np.diff(words.offsets.to_numpy())
    word_lengths = pc.binary_length(words.values).to_numpy()
    word_ids = words.values.dictionary_encode().indices.to_numpy().astype(np.uint64)
    has_prev = ~run_start_mask(line_ids)
    prev_word_ids = np.where(has_prev, np.roll(word_ids, 1) + 1, 0)

    def smoothed_ratio(mask: np.ndarray) -> np.ndarray:
        return np.bincount(line_ids[mask], minlength=len(lines)) / (
            word_counts + _SMOOTHING_WORDS
        )

    return [
        np.log(np.bincount(line_ids, word_lengths, len(lines)) / word_counts),
        smoothed_ratio(word_lengths <= _SHORT_WORD_BYTES),
        smoothed_ratio(has_prev & ~run_start_mask(word_ids)),
        smoothed_ratio(_is_duplicate_in_group(line_ids, word_ids)),
        smoothed_ratio(
            has_prev
            & _is_duplicate_in_group(text_ids[line_ids], prev_word_ids << 32 | word_ids)
        ),
    ]


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Compute ``NUM_FEATURES`` features and the byte length of each trimmed, non-blank line."""
    raw_lines = pc.split_pattern(texts.fill_null(""), "\n")
    trimmed = pc.ascii_trim_whitespace(raw_lines.values)
    is_non_blank = pc.binary_length(trimmed).to_numpy() > 0
    lines = trimmed.filter(is_non_blank)
    line_offsets = lengths_to_offsets(is_non_blank)[raw_lines.offsets.to_numpy()]

    line_bytes, byte_offsets = flatten_text_bytes(lines)
    char_classes = _CHAR_CLASS_BY_BYTE[line_bytes]
    lengths = np.diff(byte_offsets)
    text_ids = offsets_to_segment_ids(line_offsets)
    class_counts = np.bincount(
        offsets_to_segment_ids(byte_offsets) * len(_CHAR_CLASSES) + char_classes,
        minlength=len(lines) * len(_CHAR_CLASSES),
    )
    features = [
        class_counts.reshape(-1, len(_CHAR_CLASSES))
        / (lengths[:, None] + _SMOOTHING_BYTES),
        np.log(lengths),
        char_classes[byte_offsets[:-1]] == _UPPER,
        char_classes[byte_offsets[1:] - 1] == _STOP,
        _is_duplicate_in_group(text_ids, lines.dictionary_encode().indices.to_numpy()),
        *_extract_word_features(lines, text_ids),
    ]
    return LineFeatures(np.column_stack(features), lengths, line_offsets)


def add_neighbour_features(
    features: np.ndarray, line_offsets: np.ndarray
) -> np.ndarray:
    """Stack an intercept, each line's features, and the previous and next lines' scaled features.

    At a text boundary, the line itself is used in place of the missing neighbour.
    """
    line_ids = np.arange(len(features))
    text_ids = offsets_to_segment_ids(line_offsets)
    prev_idx = np.maximum(line_ids - 1, line_offsets[text_ids])
    next_idx = np.minimum(line_ids + 1, line_offsets[text_ids + 1] - 1)
    scaled = _NEIGHBOUR_SCALE * features
    return np.column_stack(
        [np.ones(len(line_ids)), features, scaled[prev_idx], scaled[next_idx]]
    )
