"""64-bit hashes of the words of a text, computed on its bytes without splitting it into strings."""

from __future__ import annotations

import numpy as np

PIECE = 1 << 21
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
BASE = np.uint64(0x5851F42D4C957F2D)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all bits (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


POWERS = np.cumprod(np.full(PIECE, BASE, np.uint64))
INVERSES = np.cumprod(np.full(PIECE, BASE_INVERSE, np.uint64))


def piece_words(data: np.ndarray) -> np.ndarray:
    """Hashes of the words in at most `PIECE` bytes of text that begin and end at word borders."""
    blank = np.ones(len(data) + 2, bool)
    blank[1:-1] = (data == 32) | ((data >= 9) & (data <= 13))
    starts = np.flatnonzero(blank[:-2] & ~blank[1:-1])
    ends = np.flatnonzero(~blank[1:-1] & blank[2:]) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * POWERS[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * INVERSES[starts])


def word_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of all words of a text in UTF-8; only a word longer than `PIECE` bytes is hashed in parts."""
    parts, at = [], 0
    while len(data) - at > PIECE:
        piece = data[at : at + PIECE]
        blanks = np.flatnonzero((piece == 32) | ((piece >= 9) & (piece <= 13)))
        size = int(blanks[-1]) + 1 if len(blanks) else PIECE
        parts.append(piece_words(piece[:size]))
        at += size
    parts.append(piece_words(data[at:]))
    return np.concatenate(parts)
