"""Words of many texts at once, as 64-bit hashes in NumPy arrays.

A word is a run of bytes other than ASCII white space, which is also how
``bytes.split()`` cuts. Hashing works on a whole block of texts: every byte is
weighted with a power of an odd base, so the difference of two prefix sums,
scaled back by the inverse power, is the hash of the bytes between them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BASE = 0x9E3779B97F4A7C15
BLOCK_BYTES = 1 << 18


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base % 2**64, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of each hash over all 64 bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _between(weighted: np.ndarray, starts: np.ndarray, ends: np.ndarray, inverse: np.ndarray) -> np.ndarray:
    """Hashes of ``weighted[start:end]``, each independent of where it starts."""
    sums = np.zeros(len(weighted) + 1, dtype=np.uint64)
    np.cumsum(weighted, out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def text_blocks(texts: Sequence[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts holding about ``BLOCK_BYTES`` each, a longer text alone."""
    start = size = 0
    for at, text in enumerate(texts):
        if size and size + len(text) > BLOCK_BYTES:
            yield start, at
            start, size = at, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def _block_hashes(texts: Sequence[bytes], power: np.ndarray, inverse: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    blank = np.ones(len(data) + 1, dtype=bool)
    blank[1:] = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    return _between((data + np.uint64(1)) * power[: len(data)], starts, ends, inverse), counts


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All words' hashes in order, and how many words each text has."""
    blocks = list(text_blocks(texts))
    if not blocks:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    longest = max(sum(map(len, texts[start:end])) + end - start for start, end in blocks)
    power, inverse = _powers(BASE, longest), _powers(pow(BASE, -1, 2**64), longest)
    parts = [_block_hashes(texts[start:end], power, inverse) for start, end in blocks]
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive values, one for each start."""
    starts = np.arange(max(0, len(words) - width + 1))
    inverse = _powers(pow(BASE, -1, 2**64), len(words) + 1)
    return _between(words * _powers(BASE, len(words)), starts, starts + width, inverse)


def encoded(texts) -> list[bytes]:
    """UTF-8 bytes of a column of texts; null counts as empty."""
    return [b"" if text is None else text.encode() for text in texts]
