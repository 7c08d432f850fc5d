"""The perfect binary Golay code of 23 bits as a hash that tolerates bit errors.

Every 23-bit word lies within three bits of exactly one of the 4096 codewords.
A word is hashed to that codeword's index and to those of the words one bit
away; these are one or six different indices. Two words one bit apart: the
index of either is among the keys of the other. Two words two bits apart: a
word between them gives both a common key.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, which generates the code.
_GENERATOR = 0b110001110101
#: Different keys that a word can have.
KEYS = 6


def _remainder(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= _GENERATOR << (bit - 11)
    return word


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the upper 12 bits, and the error of up to 3 bits behind each remainder."""
    upper = np.array([_remainder(x << 11) for x in range(4096)], dtype=np.int64)
    errors = np.zeros(2048, dtype=np.int64)
    single = [_remainder(1 << bit) for bit in range(23)]
    for n in (1, 2, 3):
        for bits in combinations(range(23), n):
            at = 0
            for bit in bits:
                at ^= single[bit]
            errors[at] = sum(1 << bit for bit in bits)
    return upper, errors


def nearest(words: np.ndarray) -> np.ndarray:
    """Index of the codeword within three bits of each 23-bit word."""
    upper, errors = _tables()
    return (words ^ errors[upper[words >> 11] ^ (words & 0x7FF)]) >> 11


def nearby(words: np.ndarray, bits: int = 23) -> np.ndarray:
    """KEYS columns of indices: `nearest` first, then others one flip away, else -1.

    Only the lowest `bits` bits are in use and may be flipped.
    """
    own = nearest(words)
    others = np.stack([nearest(words ^ (1 << bit)) for bit in range(bits)], axis=1)
    others[others == own[:, None]] = 4096
    others.sort(axis=1)
    others[:, 1:][others[:, 1:] == others[:, :-1]] = 4096
    others.sort(axis=1)
    found = np.concatenate([own[:, None], others[:, :KEYS - 1]], axis=1)
    return np.where(found == 4096, -1, found)
