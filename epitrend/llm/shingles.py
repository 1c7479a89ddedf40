"""Sets of word shingles as sorted 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: Bytes hashed at a time; the work arrays take about 50 times as much.
BLOCK = 1 << 20
_LOWER = bytes(c + 32 if 65 <= c <= 90 else 32 if c in b"\t\n\x0b\x0c\r" else c for c in range(256))

_random = np.random.default_rng(20240607)
_BYTE = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = int(_random.integers(1, 1 << 62)) * 2 + 1
_POWERS = np.full(BLOCK + 1, _BASE, dtype=np.uint64)
_POWERS[0] = 1
np.multiply.accumulate(_POWERS, out=_POWERS)
_INVERSES = np.full(BLOCK + 1, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
_INVERSES[0] = 1
np.multiply.accumulate(_INVERSES, out=_INVERSES)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result; one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """What ``span_hashes`` needs of at most a block of bytes."""
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * _POWERS[: len(data)], out=total[1:])
    return total


def span_hashes(total: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from ``start`` to ``end``; equal bytes get equal ones wherever they stand."""
    return mix((total[end] - total[start]) * _INVERSES[start] + (end - start).astype(np.uint64))


def _blocks(raw: bytes) -> Iterator[bytes]:
    """Pieces of at most a block, cut at blanks; a longer word is left whole."""
    at = 0
    while len(raw) - at > BLOCK:
        end = raw.rfind(b" ", at, at + BLOCK)
        if end < at:
            end = raw.find(b" ", at + BLOCK)
            if end < 0:
                break
        yield raw[at : end + 1]
        at = end + 1
    yield raw[at:]


def _hash_words(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word between blanks."""
    data = np.frombuffer(raw, dtype=np.uint8)
    inside = data != 32
    edge = np.diff(inside.view(np.int8), prepend=0, append=0)
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    if len(raw) > BLOCK:  # one word of more than a block
        return start, np.array([hash_bytes(raw[s:e]) for s, e in zip(start, end)], dtype=np.uint64)
    return start, span_hashes(prefix_sums(data), start, end)


def hash_bytes(word: bytes) -> int:
    """The hash that one word of any length gets."""
    value, data = 0, np.frombuffer(word, dtype=np.uint8)
    for at in range(0, len(data), BLOCK):
        part = data[at : at + BLOCK]
        value += int((_BYTE[part] * _POWERS[: len(part)]).sum(dtype=np.uint64)) * pow(_BASE, at, 1 << 64)
    return int(mix(np.array([(value + len(data)) % (1 << 64)], dtype=np.uint64))[0])


def word_hashes(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """For each text, the hashes of its words in order, A-Z taken as a-z."""
    group: list[bytes] = []
    size = 0

    def hashed() -> Iterator[np.ndarray]:
        start, words = _hash_words(b"".join(group))
        ends = np.searchsorted(start, np.cumsum([len(x) for x in group]))
        yield from np.split(words, ends[:-1])

    for text in texts:
        raw = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER) + b" "
        if size + len(raw) > BLOCK and group:
            yield from hashed()
            group, size = [], 0
        if len(raw) > BLOCK:
            yield np.concatenate([_hash_words(x)[1] for x in _blocks(raw)])
        else:
            group.append(raw)
            size += len(raw)
    if group:
        yield from hashed()


def shingle_sets(texts: Iterable[str | None], words: int) -> Iterator[np.ndarray]:
    """For each text, its distinct shingles of ``words`` words, sorted.

    A text of fewer words is one shingle, one without words has none.
    """
    for own in word_hashes(texts):
        n = min(words, len(own))
        if n == 0:
            yield own
            continue
        shingles = np.full(len(own) - n + 1, n, dtype=np.uint64)
        for i in range(n):
            shingles = mix(shingles * np.uint64(0x9E3779B97F4A7C15) + own[i : len(own) - n + 1 + i])
        shingles.sort()
        yield shingles[np.r_[True, shingles[1:] != shingles[:-1]]]
