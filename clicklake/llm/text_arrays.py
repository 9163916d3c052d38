"""Texts of an Arrow batch as flat numpy arrays.

The UTF-8 bytes of many texts lie in one buffer, so splitting into words,
hashing and shingling are a few array passes and no Python loop runs per word.
Work is cut into chunks of half a megabyte; a longer text is a chunk of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Bytes of words set off by white space.
SPACED = ~_SPACE
#: Bytes of words made of ASCII letters and digits and of all other scripts.
ALNUM = np.zeros(256, bool)
ALNUM[0x80:] = ALNUM[0x30:0x3A] = ALNUM[0x41:0x5B] = ALNUM[0x61:0x7B] = True

_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256).astype(np.uint64)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[0x41:0x5B] = _BYTE_CODES[0x61:0x7B]


class Texts(NamedTuple):
    """``data[offsets[i]:offsets[i + 1]]`` holds text ``i``; ``rows`` is the part of the batch they come from."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Start and end byte, hash and text number of every word, in order."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    text: np.ndarray


def chunks(batch: pa.RecordBatch, column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The texts of a batch in chunks of about ``limit`` bytes; missing texts are empty."""
    texts = batch.column(column).cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        own = offsets[first : last + 1]
        yield Texts(batch.slice(first, last - first), data[own[0] : own[-1]], own - own[0])
        first = last


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for base in (_BASE, _INVERSE):
        p = np.full(n, base, np.uint64)
        p[0] = 1
        both.append(np.cumprod(p, dtype=np.uint64))
    return both[0], both[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    return _powers_up_to(max(CHUNK_BYTES + 1, 1 << int(n).bit_length()))


def prefix_hashes(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Running polynomial hash: entry ``i`` covers the first ``i`` bytes."""
    out = np.zeros(len(data) + 1, np.uint64)
    codes = (_FOLDED_CODES if fold_case else _BYTE_CODES)[data]
    codes *= powers(len(data) + 1)[0][: len(data)]
    np.cumsum(codes, out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans, equal for equal bytes wherever they stand."""
    return mixed((prefix[ends] - prefix[starts]) * powers(len(prefix))[1][starts])


def text_numbers(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The text that each byte position lies in."""
    return np.searchsorted(offsets, positions, "right") - 1


def words(texts: Texts, letters: np.ndarray, fold_case: bool = False, prefix: np.ndarray | None = None) -> Words:
    """Maximal runs of ``letters`` bytes; no word spans two texts."""
    inside = letters[texts.data]
    n = len(inside)
    edges = np.zeros(n + 1, bool)
    edges[texts.offsets] = True
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before &= ~edges[:n]
    after &= ~edges[1:]
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    prefix = prefix_hashes(texts.data, fold_case) if prefix is None else prefix
    return Words(starts, ends, span_hashes(prefix, starts, ends), text_numbers(texts.offsets, starts))


def shingles(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and their texts.  A text with fewer
    words has one shingle of all of them; one without words has none.  In text order."""
    n = len(w.hashes)
    weights = powers(size)[0]
    total = np.zeros(max(0, n - size + 1), np.uint64)
    for k in range(size):
        total += w.hashes[k : n - size + 1 + k] * weights[k] if len(total) else total
    whole = w.text[: len(total)] == w.text[size - 1 :] if len(total) else np.zeros(0, bool)
    found, of = total[whole], w.text[: len(total)][whole]
    if n:
        firsts = np.flatnonzero(np.diff(w.text, prepend=-1))
        lengths = np.diff(firsts, append=n)
        short = lengths < size
        if short.any():
            place = np.arange(n) - np.repeat(firsts, lengths)
            own = np.add.reduceat(w.hashes * weights[np.minimum(place, size)], firsts)[short] + lengths[short].astype(np.uint64)
            found, of = np.concatenate([found, own]), np.concatenate([of, w.text[firsts[short]]])
            order = np.argsort(of, kind="stable")
            found, of = found[order], of[order]
    return mixed(found), of


def short_runs(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and their texts, as :func:`shingles` gives them to a text of that many words alone."""
    n = max(0, len(w.hashes) - size + 1)
    weights, total = powers(size)[0], np.full(n, size, np.uint64)
    for k in range(size):
        total += w.hashes[k : n + k] * weights[k]
    whole = w.text[:n] == w.text[size - 1 :][:n]
    return mixed(total[whole]), w.text[:n][whole]


def distinct_in_text(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each hash once per text, ordered by text and hash."""
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], text[new]


def lists(values: np.ndarray, text: np.ndarray, n_texts: int) -> pa.ListArray:
    """One list per text from values ordered by text."""
    ends = np.searchsorted(text, np.arange(n_texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def signed(h: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's long."""
    return h.view(np.int64)
