"""Golay-code blocking keys for 64-bit fingerprints. Pairs within Hamming distance 3 share a key.

The (23, 12) Golay code is perfect: each 23-bit word is within distance 3 of exactly one codeword, its
nearest. A word at distance 3 has five more codewords at distance 4. So a word has one or six *near*
codewords, which include the nearest codeword of every word that differs from it in at most one bit.

A fingerprint is split into two 23-bit segments and an 18-bit tail. ``_KEY_LAYOUTS`` covers every
distribution of three bit errors across these parts, and each key has 30 to 35 bits of information.
"""

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np

MAX_HAMMING_DISTANCE = 3

_SEGMENT_BITS = 23
_CHECK_BITS = 11
_TAIL_BITS = 18
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def _syndromes(words: np.ndarray) -> np.ndarray:
    for shift in reversed(range(_SEGMENT_BITS - _CHECK_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


@cache
def _errors_by_syndrome() -> np.ndarray:
    """Build the syndrome table: error patterns of up to four bits, sorted by weight and padded with -1."""
    bit_positions = (
        bits
        for weight in range(5)
        for bits in combinations(range(_SEGMENT_BITS), weight)
    )
    patterns = np.array([sum(1 << bit for bit in bits) for bits in bit_positions])
    table = np.full((1 << _CHECK_BITS, 6), -1)
    for pattern, syndrome in zip(patterns, _syndromes(patterns)):
        table[syndrome, table[syndrome].argmin()] = pattern
    return table


def near_codewords(segments: np.ndarray) -> np.ndarray:
    """Return the 12-bit indices of each segment's near codewords, nearest first, padded with -1."""
    errors = _errors_by_syndrome()[_syndromes(segments)]
    return np.where(errors < 0, -1, (segments[:, None] ^ errors) >> _CHECK_BITS)


# Segment match modes. Each value is the number of bits the segment contributes to the key.
_IGNORED = 0
_FUZZY = _SEGMENT_BITS - _CHECK_BITS
_EXACT = _SEGMENT_BITS
_FULL_TAIL_MASK = (1 << _TAIL_BITS) - 1
_HALF_TAIL_MASKS = (0x1FF, 0x1FF << 9)

_KEY_LAYOUTS = (
    # No errors in the tail: one of the segments has at most one error.
    (_FUZZY, _IGNORED, _FULL_TAIL_MASK),
    (_IGNORED, _FUZZY, _FULL_TAIL_MASK),
    # One error in the tail: half of it matches, and either one segment matches or each has one error.
    *((_EXACT, _IGNORED, half_mask) for half_mask in _HALF_TAIL_MASKS),
    *((_IGNORED, _EXACT, half_mask) for half_mask in _HALF_TAIL_MASKS),
    *((_FUZZY, _FUZZY, half_mask) for half_mask in _HALF_TAIL_MASKS),
    # Two or three errors in the tail: the segments have at most one error in total.
    (_EXACT, _FUZZY, 0),
    (_FUZZY, _EXACT, 0),
)


def _key_parts(segments: np.ndarray) -> dict[int, np.ndarray]:
    return {
        _IGNORED: 0 * segments[:, None],
        _FUZZY: near_codewords(segments),
        _EXACT: segments[:, None],
    }


def fuzzy_keys(
    fingerprints: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, per layout, indices into the signed ``fingerprints``, their keys and a home-key mask.

    The home key is the one built from the nearest codewords. In some layout, two close fingerprints
    each generate the other's home key. Matching on the larger of the two is enough, so keys below a
    fingerprint's home key are pruned. About 45 keys remain per fingerprint.
    """
    segment_mask = (1 << _SEGMENT_BITS) - 1
    high_parts = _key_parts(fingerprints >> (_SEGMENT_BITS + _TAIL_BITS) & segment_mask)
    low_parts = _key_parts(fingerprints >> _TAIL_BITS & segment_mask)
    for layout_id, (high_bits, low_bits, tail_mask) in enumerate(_KEY_LAYOUTS):
        # Padding has its sign bit set, so keys built from it are negative and get pruned.
        prefixes = (high_parts[high_bits][:, :, None] << low_bits) | low_parts[
            low_bits
        ][:, None, :]
        keys = (
            prefixes.reshape(len(fingerprints), -1) << _TAIL_BITS
            | (fingerprints & tail_mask)[:, None]
        )
        rows, columns = np.nonzero(keys >= keys[:, :1])
        yield rows, keys[rows, columns] | layout_id << 56, columns == 0
