"""Hashes of many spans of text at once, with numpy.

A prefix sum of byte codes times powers of an odd number gives the hash of any span in two
look-ups. The codes are random, so similar bytes have unrelated codes; :func:`mix` spreads
the result over all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Bytes that stand between words: ASCII except letters and digits. All other bytes are letters.
_GAP = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, ``size`` of each at least."""
    global _powers
    if len(_powers[0]) < size:
        n = max(size, 2 * len(_powers[0]), 1 << 16)
        _powers = tuple(np.concatenate([np.ones(1, np.uint64), np.multiply.accumulate(np.full(n - 1, b, np.uint64))])
                        for b in (BASE, _INVERSE))
    return _powers


def prefix_hash(raw: np.ndarray) -> np.ndarray:
    """Prefix sums over the bytes of a text, or of each row of several, one more than it has bytes."""
    out = np.zeros((*raw.shape[:-1], raw.shape[-1] + 1), dtype=np.uint64)
    np.cumsum(_CODES[raw] * powers(raw.shape[-1] + 1)[0][:raw.shape[-1]], axis=-1, out=out[..., 1:])
    return out


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes from ``start`` up to ``end``; equal bytes have equal hashes wherever they stand."""
    return mix((prefix[end] - prefix[start]) * powers(len(prefix))[1][start])


def text_runs(texts: Sequence[str | None], most: int = 1_000_000) -> Iterator[slice]:
    """Cut a list of texts into runs of about ``most`` characters, or single longer texts, and 1,000 texts."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and (size + len(text or "") > most or i - start >= 1000):
            yield slice(start, i)
            start, size = i, 0
        size += len(text or "")
    if start < len(texts):
        yield slice(start, len(texts))


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Number of its text and hash for each word of the lower-cased texts, in order."""
    coded = [(t or "").lower().encode("utf-8", "replace") for t in texts]
    raw = np.frombuffer(b"\n".join(coded), dtype=np.uint8)
    edge = np.flatnonzero(np.diff(np.concatenate([[True], _GAP[raw], [True]]).astype(np.int8)))
    ends = np.cumsum([len(c) + 1 for c in coded])
    return np.searchsorted(ends, edge[::2], "right"), span_hash(prefix_hash(raw), edge[::2], edge[1::2])


def window_hashes(owner: np.ndarray, words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Place of the first word and hash for every ``size`` words in a row within one text.

    A text with fewer words is one window; a text without words has none."""
    n = len(words)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    texts = np.concatenate([owner, np.full(size, -1)])
    total = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        total = np.where(texts[i:n + i] == owner, total * BASE + padded[i:n + i], total)
    first = np.concatenate([[True], owner[1:] != owner[:-1]])[:n]
    whole = np.flatnonzero((texts[size - 1:n + size - 1] == owner) | first)
    return whole, mix(total[whole])


def shingles(texts: Sequence[str | None], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different windows of ``size`` words of each of up to 1,000 texts: the text's number, a 54-bit
    hash and the number of times it occurs, sorted by text and hash."""
    owner, words = word_hashes(texts)
    places, hashes = window_hashes(owner, words, size)
    keys, counts = np.unique((owner[places].astype(np.uint64) << np.uint64(54)) | (hashes >> np.uint64(10)), return_counts=True)
    return (keys >> np.uint64(54)).astype(np.int64), keys & np.uint64(2**54 - 1), counts
