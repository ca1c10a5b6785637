"""Five-word shingle sets of documents as arrays of 64-bit hashes.

Words are the runs of bytes other than space and the five ASCII white-space
controls, after lower-casing A to Z only.  A document's set holds one hash per
distinct run of ``size`` consecutive words; with fewer words the whole
sequence is its single shingle; without words the set is empty.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
# Words hashed at a time, which bounds the memory a very long text needs.
_BLOCK_WORDS = 100_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def _grow_powers(length: int) -> None:
    global _powers, _inverse_powers
    if len(_powers) < length:
        room = max(length, 1 << 16, 2 * len(_powers))
        for name, base in (("_powers", _BASE), ("_inverse_powers", _BASE_INVERSE)):
            steps = np.full(room, base, np.uint64)
            steps[0] = 1
            globals()[name] = np.multiply.accumulate(steps)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _block_hashes(words: list[bytes], size: int) -> np.ndarray:
    """One hash per run of ``size`` words: a polynomial over the bytes of the run, wherever it stands."""
    data = np.frombuffer(b" ".join(words), np.uint8)
    _grow_powers(len(data) + 1)
    before = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers[: len(data)], out=before[1:])
    spaces = np.flatnonzero(data == 32)
    starts = np.concatenate(([0], spaces + 1))[: len(words) - size + 1]
    ends = np.concatenate((spaces, [len(data)]))[size - 1:]
    return mix((before[ends] - before[starts]) * _inverse_powers[starts])


def shingle_set(text: bytes | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted distinct shingle hashes of a UTF-8 text (null: none)."""
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    size = min(size, len(words))
    runs = len(words) - size + 1
    return np.unique(np.concatenate([
        _block_hashes(words[i:min(i + _BLOCK_WORDS, runs) + size - 1], size) for i in range(0, runs, _BLOCK_WORDS)
    ]))


def jaccard_parts(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """Sizes of the intersection and the union of two sorted distinct arrays."""
    if not len(a) or not len(b):
        return 0, len(a) + len(b)
    if len(a) > len(b):
        a, b = b, a
    at = np.minimum(np.searchsorted(b, a), len(b) - 1)
    common = int((b[at] == a).sum())
    return common, len(a) + len(b) - common
