"""Word shingles of texts and signatures that similar shingle sets share.

The signatures follow PartEnum.  Sets are put in bands by size.  Within a band
two sets of the wanted similarity differ in at most k shingles, so when all
shingles are dealt over enough partitions by hash, some partitions hold the same
shingles in both.  Each signature is the content of one partition, or, for small
sets, of one subset of sub-partitions.  Where too many of these are empty to be
sure of a common one, the shingles are dealt again.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations
from math import exp

import numpy as np

WIDTH = 5
#: How often a set is dealt at most.  Each dealing leaves less than 1 similar pair in 100 without a common signature.
DEALINGS = 8
_ODD = [np.uint64(x | 1) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63)]


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that all their bits depend on each other."""
    x = (x ^ (x >> np.uint64(32))) * _ODD[0]
    x = (x ^ (x >> np.uint64(29))) * _ODD[1]
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str | None, width: int = WIDTH) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``width`` words.

    A-Z count as a-z, and words end at ASCII white space.  A text with fewer
    words has one shingle, all of it; one without words has none.
    """
    from xxhash import xxh3_64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(hashes))
    total = np.full(len(hashes) - width + 1, width, np.uint64)
    for k in range(width):
        total = _mixed(total + hashes[k:len(hashes) - width + 1 + k] * _ODD[k % 5])
    return np.unique(total)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have a Jaccard similarity of at least ``percent`` / 100."""
    small, large = sorted((len(a), len(b)))
    if 100 * small < percent * large:
        return False
    shared = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


@lru_cache(None)
def _band_ends(percent: int, upto: int) -> tuple[int, ...]:
    """The largest size in each band: a set's partners are in its own band or the next ones to it."""
    ends = [1]
    while ends[-1] < upto:
        ends.append((ends[-1] + 1) * 100 // percent)
    return tuple(ends)


def _parts_for_many(differences: int) -> int:
    """Partitions enough that some hold no difference.

    One more than the differences always is.  Many differences dealt by hash
    fall together, and fewer partitions do: the chance that none of n is left
    without one is about exp(-n * exp(-differences / n)), held below 1e-12 even if
    one partition in 16 is empty.
    """
    certain = differences + 2 + differences // 10
    return next((n for n in range(differences // 16 + 1, certain) if n * exp(-differences / n) >= 30), certain)


@lru_cache(None)
def _dealing(differences: int) -> tuple[int, int, np.ndarray, int]:
    """How to deal shingles for at most so many differences.

    Partitions, sub-partitions, subsets of the latter, and how many of all
    subsets must be empty before similar sets may have no other one in common.
    """
    same = 1
    if differences <= 4:
        parts, subs, lost = 1, differences + 3, differences
    elif differences <= 20:
        parts, subs, lost = differences // 2 + 1, 3, 1
    else:
        parts, subs, lost = _parts_for_many(differences), 1, 0
        same = max(parts - differences, parts // 16 + 1)
    return parts, subs, np.array(list(combinations(range(subs), subs - lost))), same


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """64-bit signatures; sets of the wanted similarity have at least one in common.

    Sets so small that only equal ones are similar have none.
    """
    size, found = len(shingles), []
    ends = _band_ends(percent, 1 << max(8, size.bit_length() + 1))
    own = int(np.searchsorted(ends, size))
    for band in (own, own + 1) if size else ():
        differences = 2 * ends[band] * (100 - percent) // (100 + percent)
        if not differences:
            continue
        parts, subs, subsets, same = _dealing(differences)
        for deal in range(DEALINGS):
            place = (_mixed(shingles + np.uint64(band + (deal << 32))) >> np.uint64(33)) % np.uint64(parts * subs)
            sums = np.zeros(parts * subs, np.uint64)
            np.add.at(sums, place.astype(np.int64), _mixed(shingles))
            content = sums.reshape(parts, subs)[:, subsets].sum(axis=2, dtype=np.uint64)
            salt = np.arange(content.size, dtype=np.uint64).reshape(content.shape) + np.uint64((band << 40) + (deal << 56))
            found.append(_mixed(content + salt * _ODD[2])[content != 0])
            # Similar sets see the same empty subsets, so both are dealt again.
            if np.count_nonzero(content == 0) < same:
                break
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


SKETCH_BINS = 256


def sketch(shingles: np.ndarray) -> bytes:
    """How many shingles fall in each of SKETCH_BINS bins, 255 at most."""
    return np.minimum(np.bincount((shingles >> np.uint64(56)).astype(np.int64), minlength=SKETCH_BINS), 255).astype(np.uint8).tobytes()


def may_be_similar(a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray, percent: int) -> np.ndarray:
    """For rows of sketches: whether the sets can be similar, as far as these tell.

    Sets differ in at least as many shingles as their bins do.
    """
    apart = np.abs(a.astype(np.int16) - b.astype(np.int16)).sum(axis=1, dtype=np.int64)
    return apart * (100 + percent) <= (sizes_a + sizes_b) * (100 - percent)


def links_within(sets: list[np.ndarray], groups: np.ndarray, percent: int, width: int = 4_096) -> list[tuple[int, int]]:
    """Pairs of similar sets from different groups, by one matrix of overlaps for all."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(counts > 1) - 1  # a shingle of one set alone adds to no overlap
    shared = counts[column] > 1
    owner, column = owner[shared], number[column[shared]]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column.max(initial=-1)) + 1, width):
        here = (column >= start) & (column < start + width)
        marks = np.zeros((len(sets), width), np.float32)
        marks[owner[here], column[here] - start] = 1
        overlap += marks @ marks.T
    union = sizes[:, None] + sizes[None, :] - overlap
    found = np.triu((100 * overlap >= percent * union) & (groups[:, None] != groups[None, :]), 1)
    return list(zip(*(x.tolist() for x in np.nonzero(found))))
