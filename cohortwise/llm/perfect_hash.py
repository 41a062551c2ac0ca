"""A minimal perfect hash function as a cascade of bit arrays (Limasset et al., 2017).

At each level, keys without a collision set their bit, and colliding keys move to the next level. A
key's slot is the rank of its bit (the number of set bits before it), so n keys map exactly to slots
0 to n - 1. This uses about 3.3 bits per key, and a lookup probes fewer than two levels on average.
"""

from collections.abc import Iterable

import numpy as np
import xxhash

from cohortwise.llm.arrays import lengths_to_offsets, mix64

_BITS_PER_KEY = 2


def compute_signatures(keys: Iterable[str]) -> np.ndarray:
    """Return one row of two 64-bit hashes per key."""
    digests = b"".join([xxhash.xxh3_128_digest(key.encode()) for key in keys])
    return np.frombuffer(digests, "<u8").reshape(-1, 2)


def _hash_to_slots(signatures: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = mix64(mix64(signatures[:, 0] + np.uint64(level)) ^ signatures[:, 1])
    return (hashes % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """A minimal perfect hash, stored as level sizes in bits and a bit array of 64-bit words."""

    def __init__(self, sizes: list[int], words: np.ndarray):
        self._sizes = sizes
        self._words = words
        self._ranks = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def build(cls, signatures: np.ndarray) -> "PerfectHash":
        """Build the hash function for the given signatures, which must be distinct."""
        if len(np.unique(signatures, axis=0)) < len(signatures):
            raise ValueError("the keys of a perfect hash must be distinct")
        sizes, bits = [], np.empty(0, bool)
        while len(signatures):
            size = 64 * (_BITS_PER_KEY * len(signatures) // 64 + 1)
            positions = _hash_to_slots(signatures, len(sizes), size)
            is_singleton = np.bincount(positions, minlength=size) == 1
            sizes = [*sizes, size]
            bits = np.append(bits, is_singleton)
            signatures = signatures[~is_singleton[positions]]
        return cls(sizes, np.packbits(bits, bitorder="little").view("<u8"))

    @classmethod
    def from_bytes(cls, content: bytes) -> "PerfectHash":
        """Deserialize a hash function written by ``to_bytes``."""
        values = np.frombuffer(content, "<u8")
        header_length = int(values[0]) + 1
        return cls(values[1:header_length].tolist(), values[header_length:])

    def to_bytes(self) -> bytes:
        """Serialize the level count, level sizes and words as little-endian 64-bit integers."""
        return (
            np.array([len(self._sizes), *self._sizes], "<u8").tobytes()
            + self._words.tobytes()
        )

    def slots(self, signatures: np.ndarray) -> np.ndarray:
        """Look up the slot of each key. An unknown key gets -1 or another key's slot."""
        slots = np.full(len(signatures), -1)
        pending = np.arange(len(signatures))
        bit_offset = 0
        for level, size in enumerate(self._sizes):
            if not len(pending):
                break
            word, bit = np.divmod(
                bit_offset + _hash_to_slots(signatures[pending], level, size), 64
            )
            mask = np.uint64(1) << bit.astype(np.uint64)
            is_set = self._words[word] & mask > 0
            rank = self._ranks[word] + np.bitwise_count(
                self._words[word] & mask - np.uint64(1)
            )
            slots[pending[is_set]] = rank[is_set]
            pending = pending[~is_set]
            bit_offset = bit_offset + size
        return slots
