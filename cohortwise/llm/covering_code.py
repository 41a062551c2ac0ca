"""Anchor points for 64-bit fingerprints, from the perfect Hamming code of length 31.

Every 31-bit word is within one bit of a codeword, its home anchor. Replicating it to every anchor
within 1 + t bits co-locates it with each word within t bits, at that word's home anchor (Afrati
et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using MapReduce", 2014).

Covering all 64 bits at once would need about ten thousand replicas at Hamming distance 3. However,
two fingerprints at distance d differ by at most d // 2 bits in one of their halves, so 31 bits of
each half are covered separately, which needs at most 32 replicas across 2 ** 27 anchors.
"""

from functools import cache
from itertools import combinations

import numpy as np

CODE_BITS = 31
COVERING_RADIUS = 1

# Parity check j covers the bits whose 1-based position has bit j set.
_PARITY_CHECKS = [
    sum(1 << bit for bit in range(CODE_BITS) if (bit + 1) >> check & 1)
    for check in range(5)
]


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's syndrome: 0 for a codeword, else the 1-based position of the error bit."""
    parities = (np.bitwise_count(words & mask) & 1 for mask in _PARITY_CHECKS)
    return sum(parity << check for check, parity in enumerate(parities))


@cache
def _build_correction_table(radius: int) -> list[np.ndarray]:
    """Return, per syndrome, all XOR masks of at most ``radius`` set bits that yield a codeword."""
    bits = [1 << bit for bit in range(CODE_BITS)]
    masks = np.array(
        [sum(subset) for n in range(radius + 1) for subset in combinations(bits, n)]
    )
    return [
        masks[compute_syndromes(masks) == syndrome] for syndrome in range(CODE_BITS + 1)
    ]


def replicate_to_anchors(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return replicas of the signed fingerprints, with each one's anchor and home-anchor flag."""
    replicas, anchors, is_home = [], [], []
    for half in range(2):
        words = fingerprints >> 32 * half & (1 << CODE_BITS) - 1
        word_syndromes = compute_syndromes(words)
        for syndrome, masks in enumerate(
            _build_correction_table(COVERING_RADIUS + max_distance // 2)
        ):
            indices = np.flatnonzero(word_syndromes == syndrome)
            replicas.append(np.repeat(fingerprints[indices], len(masks)))
            anchors.append((words[indices, None] ^ masks).ravel() | half << CODE_BITS)
            is_home.append(
                np.tile(np.bitwise_count(masks) <= COVERING_RADIUS, len(indices))
            )
    return np.concatenate(replicas), np.concatenate(anchors), np.concatenate(is_home)
