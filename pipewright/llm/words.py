"""Hashes of words and of runs of words, computed for whole batches of text at once."""

from __future__ import annotations

import numpy as np

_BLOCK = 1 << 20
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95
# A sentence also ends at a comma, semicolon or colon: a passage that was pasted into the middle of a sentence then still lines up.
_ENDS = np.isin(np.arange(256), np.frombuffer(b".!?;:,\n", np.uint8))
# The same marks in other scripts, as UTF-8 bytes read as one number.
_FOREIGN_ENDS = np.array([int.from_bytes(c.encode(), "big") for c in "。、！？．；：，｡､…।॥၊။។៕።፣፤፥፧།؟۔؛،։"])


def powers_of(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n, modulo 2**64."""
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Which bytes belong to words, a random number per byte (A-Z as a-z), and powers of a base with their inverses."""
    word = np.zeros(256, bool)
    word[0x80:] = True
    for low, high in ((0x30, 0x3A), (0x41, 0x5B), (0x61, 0x7B)):
        word[low:high] = True
    values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64)
    values[0x41:0x5B] = values[0x61:0x7B]
    values[~word] = 0
    return word, values, powers_of(_BASE, _BLOCK), powers_of(pow(_BASE, -1, 1 << 64), _BLOCK)


_CACHE: list = []


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the differences between 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def marks(data: np.ndarray) -> tuple[np.ndarray, np.ndarray | None, np.ndarray | None]:
    """Where sentences end, the bytes of other scripts' marks, and where words begin in scripts without spaces: there each character counts as one."""
    ends = _ENDS[data]
    lead = np.flatnonzero(data >= 0xC0)
    if not len(lead):
        return ends, None, None
    a, b, c = (np.append(data, [0, 0]).astype(np.int64)[lead + k] for k in range(3))
    size = np.where(a >= 0xF0, 4, np.where(a >= 0xE0, 3, 2))
    code = np.where(size == 2, a << 8 | b, a << 16 | b << 8 | c)
    stop = np.isin(code, _FOREIGN_ENDS) & (size < 4)
    gap, new = np.zeros(len(data), bool), np.zeros(len(data) + 4, bool)
    for k in range(3):
        gap[lead[stop & (size > k)] + k] = True
    ends[lead[stop]] = True
    # Thai and Lao, Burmese, Khmer, kana and Chinese characters.
    alone = (((a == 0xE0) & (b >= 0xB8) & (b <= 0xBB)) | ((a == 0xE1) & np.isin(b, [0x80, 0x81, 0x82, 0x9E, 0x9F]))
             | ((a >= 0xE3) & (a <= 0xE9)) | ((a == 0xF0) & (b >= 0xA0) & (b <= 0xB3)))
    new[lead[alone]] = new[lead[alone] + size[alone]] = True
    return ends, gap, new[:len(data)]


def hash_words(data: np.ndarray, gap: np.ndarray | None = None, new: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word in UTF-8 bytes.

    A word is a run of ASCII letters, digits and non-ASCII characters; A-Z
    count as a-z. Bytes marked in ``gap`` belong to no word either, and one marked
    in ``new`` begins another word. The bytes are taken in blocks, so memory follows
    the number of words, not eight times the text; a word that crosses blocks is
    put together from its parts and has the same hash wherever it lies.
    """
    if not _CACHE:
        _CACHE.extend(_tables())
    word, values, powers, inverses = _CACHE
    sums_of, starts, ends = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at in range(0, len(data), _BLOCK):
        part = data[at:at + _BLOCK]
        stop = at + len(part)
        inside = word[part] if gap is None else word[part] & ~gap[at:stop]
        if new is None:
            edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).view(np.int8)))
            a, b = edges[::2], edges[1::2]
        else:
            cut = np.concatenate([[True], ~inside[:-1] | ~inside[1:] | new[at + 1:stop], [True]])
            a, b = np.flatnonzero(inside & cut[:-1]), np.flatnonzero(inside & cut[1:]) + 1
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[part] * powers[:len(part)])])
        found, a, b = (sums[b] - sums[a]) * inverses[a], a + at, b + at
        if len(a) and a[0] == at and len(ends[-1]) and ends[-1][-1] == at and (new is None or not new[at]):
            a[0] = starts[-1][-1]
            found[:1] = sums_of[-1][-1:] + found[:1] * np.uint64(pow(_BASE, int(at - a[0]), 1 << 64))
            sums_of[-1], starts[-1], ends[-1] = sums_of[-1][:-1], starts[-1][:-1], ends[-1][:-1]
        sums_of.append(found)
        starts.append(a)
        ends.append(b)
    first, last = np.concatenate(starts), np.concatenate(ends)
    return mix(np.concatenate(sums_of) + (last - first).astype(np.uint64)), first, last


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; fewer words than that, but not none, make one run."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    total, step = np.zeros(len(words) - size + 1, np.uint64), np.uint64(1)
    with np.errstate(over="ignore"):
        for k in range(size):
            total += words[k:len(words) - size + 1 + k] * step
            step *= _STEP
    return mix(total + np.uint64(size))


def run_hashes(words: np.ndarray, first: np.ndarray, last: np.ndarray, step: int = int(_STEP)) -> np.ndarray:
    """Hash of the words ``first[i]`` to ``last[i] - 1`` for every i; equal runs of words have equal hashes. Another odd ``step`` gives an independent hash."""
    inverse = pow(step, -1, 1 << 64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers_of(step, len(words))[:-1])])
    return mix((sums[last] - sums[first]) * powers_of(inverse, len(words))[first] + (last - first).astype(np.uint64))
