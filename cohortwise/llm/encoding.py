"""Encode text to token ids using a ``tokenizers`` file, caching the ids of repeated words."""

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cohortwise.llm.arrays import flatten_text_bytes

_REMEMBERED_BYTES = 6 * 2**20
_OFFSET_BYTES = 8


def _find_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes where the byte-level pre-tokenizer always starts a new piece.

    These are a space or newline after a visible character, and a full stop or comma after a
    letter. Two-byte characters from U+00C0 onwards are never white space.
    """
    after_visible, after_letter = np.zeros((2, len(data)), bool)
    after_visible[1:] = (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    after_visible[2:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    after_letter[1:] = (data[:-1] | 0x20) - np.uint8(ord("a")) < 26
    is_whitespace = (data == ord(" ")) | (data == ord("\n"))
    return (
        is_whitespace & after_visible
        | ((data == ord(".")) | (data == ord(","))) & after_letter
    )


def _may_cut(config: dict) -> bool:
    """Return whether splitting text at ``_find_split_points`` leaves its token ids unchanged."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and not config["model"].get("dropout")
        and not any(
            any(token[flag] for flag in ("lstrip", "rstrip", "single_word"))
            or _find_split_points(
                np.frombuffer(token["content"].encode(), np.uint8)
            ).any()
            for token in config["added_tokens"]
        )
    )


class Encoder:
    """Produces the same ids as ``tokenizers`` with ``add_special_tokens=False`` and no truncation.

    Where the tokenizer allows it, texts are split into words, and a bounded cache of the most
    frequent ones avoids most re-encoding. Otherwise texts are encoded whole.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _may_cut(json.loads(definition))
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._uses = np.empty(0, np.int64)

    @property
    def highest_id(self) -> int:
        """The maximum token id in the vocabulary."""
        return max(self._tokenizer.get_vocab().values())

    def _forget_the_rarest(self) -> None:
        order = np.argsort(-self._uses, kind="stable")
        sizes = pc.binary_length(self._pieces).to_numpy()[order] + _OFFSET_BYTES
        keep_indices = order[np.cumsum(sizes) <= 0.75 * _REMEMBERED_BYTES]
        self._pieces, self._ids = self._pieces.take(keep_indices), self._ids.take(
            keep_indices
        )
        # Decay usage counts so the cache adapts to changes in language or topic.
        self._uses = self._uses[keep_indices] - self._uses[keep_indices] // 4

    def _ids_of(self, pieces: pa.Array) -> pa.ListArray:
        if self._pieces.nbytes > _REMEMBERED_BYTES:
            self._forget_the_rarest()
        n_cached = len(self._pieces)
        dict_encoded = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        misses = dict_encoded.dictionary[n_cached:].to_numpy(zero_copy_only=False)
        id_arrays = [self._ids]
        for batch in np.array_split(misses, len(misses) // 4096 + 1):
            texts = [piece.decode(errors="replace") for piece in batch]
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            id_arrays.append(
                pa.array([encoding.ids for encoding in encodings], self._ids.type)
            )
        self._pieces, self._ids = dict_encoded.dictionary, pa.concat_arrays(id_arrays)
        indices = dict_encoded.indices[n_cached:].to_numpy()
        self._uses = np.pad(self._uses, (0, len(misses))) + np.bincount(
            indices, None, len(self._ids)
        )
        return self._ids.take(indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets. Nulls are treated as empty."""
        data, text_offsets = flatten_text_bytes(texts)
        split_mask = np.append(_find_split_points(data) & self._may_cut, True)
        split_mask[text_offsets] = True
        offsets = np.flatnonzero(split_mask)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        ids = self._ids_of(
            pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        )
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(offsets, text_offsets)],
        )


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return the Python worker's encoder, cached across tasks and limited to the task's core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
