"""Sets of word n-grams as 64-bit hashes, computed for whole texts with numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed together up to about this many bytes; a longer text is hashed alone and whole.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that any of their bits can serve as a random order."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random 64-bit value for each byte; upper-case ASCII letters count as lower case.
_BYTE = mix((_LOWER + 1).astype(np.uint64) * np.uint64(_BASE))
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers 0 to n of the base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) <= n:
        inverse = pow(_BASE, -1, 1 << 64)
        _powers = tuple(np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n, b, np.uint64))]) for b in (_BASE, inverse))
    return _powers


def _word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, and how many words precede each text. data: the texts' bytes, starts: where each begins."""
    space = _SPACE[data]
    first = ~space
    first[1:] &= space[:-1]  # texts are joined with a separating blank
    begins = np.flatnonzero(first)
    last = ~space
    last[:-1] &= space[1:]
    ends = np.flatnonzero(last) + 1
    up, down = _powers_to(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[begins]) * down[begins]), np.searchsorted(begins, starts)


def shingle_sets(texts: Iterable[str | None], words: int) -> Iterator[np.ndarray]:
    """For each text its sorted, distinct hashes of `words` consecutive words.

    Words are runs of anything but ASCII white space, compared with A-Z in lower case. A text
    with fewer words counts as one n-gram; a text without words, or null, has an empty set.
    """
    held: list[bytes] = []
    size = 0
    for text in texts:
        held.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(held[-1]) + 1
        if size >= CHUNK_BYTES:
            yield from _sets(held, words)
            held, size = [], 0
    if held:
        yield from _sets(held, words)


def _sets(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    starts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    hashes, bounds = _word_hashes(data, starts)
    grams = np.zeros(len(hashes), np.uint64)
    for k in range(words):
        grams[: len(hashes) - k] += hashes[k:] * np.uint64(pow(_BASE, k + 1, 1 << 64))
    grams = mix(grams)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= words:
            yield np.unique(grams[a : b - words + 1])
        elif b > a:
            short = np.uint64(0)
            with np.errstate(over="ignore"):
                for k in range(a, b):
                    short += hashes[k] * np.uint64(pow(_BASE, int(k - a) + 1, 1 << 64))
            yield mix(np.array([short]))
        else:
            yield np.empty(0, np.uint64)


def as_longs(sets: Iterable[np.ndarray]) -> pa.Array:
    """The sets as an Arrow list column of signed 64-bit integers."""
    sets = list(sets)
    ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
    values = np.concatenate([*sets, np.empty(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))
