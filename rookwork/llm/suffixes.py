"""Suffix array construction and search within one shard of a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from rookwork.llm.batches import run_ids

# The powers of two modulo 73 are a difference cover: every residue is the difference of two of them.
PERIOD = 73
DIFFERENCE_COVER = np.array(sorted(pow(2, exponent, PERIOD) for exponent in range(9)))
BUCKET_SUFFIXES = 1 << 16


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a sequence of non-negative integers, in lexicographic order."""
    bits = int(symbols.max(initial=1)).bit_length()
    width = 63 // bits
    padded = np.pad(symbols, (0, width))
    prefixes = np.zeros(len(symbols), np.int64)
    for shift in range(width):
        prefixes = prefixes << bits | padded[shift : shift + len(symbols)]
    sorter = _IncrementalSort(prefixes)
    sorter.double(width)
    return sorter.order


def common_prefix_length(
    text: np.ndarray,
    text_starts: np.ndarray,
    pattern: np.ndarray,
    pattern_starts: np.ndarray,
    limit: np.ndarray,
) -> np.ndarray:
    """Return the longest common prefix length of the text and pattern at each pair of offsets, capped at `limit`.

    The text must end with a sentinel symbol that does not occur in the pattern.
    """
    lengths = np.zeros(len(text_starts), np.int64)
    active = np.arange(len(text_starts))
    offset = 0
    while len(active := active[limit[active] > offset]):
        active = active[
            text[text_starts[active] + offset]
            == pattern[pattern_starts[active] + offset]
        ]
        offset += 1
        lengths[active] = offset
    return lengths


def bisect_suffix_array(
    text: np.ndarray,
    suffix_array: np.ndarray,
    pattern: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    after: bool = False,
) -> np.ndarray:
    """Run a vectorized binary search of the text's suffix array for many substrings of the pattern.

    Returns the rank of the first suffix that starts with each substring or, with `after`, one past the last.
    """
    low = np.zeros(len(starts), np.int64)
    high = np.full(len(starts), len(suffix_array))
    while len(active := np.flatnonzero(low < high)):
        middle = (low[active] + high[active]) // 2
        text_starts = suffix_array[middle]
        pattern_starts = starts[active]
        size = sizes[active]
        lcp = common_prefix_length(text, text_starts, pattern, pattern_starts, size)
        go_right = np.where(
            lcp == size,
            after,
            text[text_starts + lcp]
            < pattern[pattern_starts + np.minimum(lcp, size - 1)],
        )
        low[active[go_right]], high[active[~go_right]] = (
            middle[go_right] + 1,
            middle[~go_right],
        )
    return low


def blockwise_suffix_array(
    data: bytes, starts: np.ndarray, bucket_size: int = BUCKET_SUFFIXES
) -> Iterator[np.ndarray]:
    """Yield the suffix offsets in `starts` in lexicographic order, in buckets of about `bucket_size`.

    This is the difference-cover construction of Kärkkäinen (2007). Only suffixes in the cover sample, an eighth of
    the total, are ranked up front. Each bucket is then sorted by its first `PERIOD` bytes. Remaining ties are broken by
    shifting both suffixes by the same offset into the sample and comparing their ranks there. Suffixes with the same
    first eight bytes always share a bucket.
    """
    words = np.ndarray(
        len(data) + PERIOD, ">u8", data + bytes(PERIOD + 8), strides=(1,)
    )
    sample = _CoverSample(words, len(data))
    prefixes = words[starts].astype(np.uint64)
    stride = max(bucket_size // 64, 1)
    splitters = np.unique(
        np.sort(prefixes[::stride])[bucket_size // stride :: bucket_size // stride]
    )
    bucket_ids = np.searchsorted(splitters, prefixes, "right").astype(
        np.min_scalar_type(len(splitters))
    )
    for bucket_id in range(len(splitters) + 1):
        suffixes = starts[bucket_ids == bucket_id]
        sorter = _sort_by_period(words, suffixes)
        while len(sorter.tied):
            sorter.refine(
                sample.compare(
                    suffixes[sorter.order[sorter.tied]], suffixes[sorter.pivots()]
                )
                + 1,
                bits=2,
            )
        yield suffixes[sorter.order]


class _IncrementalSort:
    """Sorts items by an initial key, then breaks ties incrementally with additional keys."""

    def __init__(self, keys: np.ndarray) -> None:
        self.order = np.argsort(keys)
        self.opens = np.ones(len(keys), bool)
        self.tied = np.arange(len(keys))
        self._split(keys[self.order])

    def refine(self, keys: np.ndarray, bits: int) -> None:
        """Sort each group of tied items by `keys`, which must fit in `bits` bits."""
        keys = np.cumsum(self.opens[self.tied]) << bits | keys
        key_order = np.argsort(keys, kind="stable")
        self.order[self.tied] = self.order[self.tied[key_order]]
        self._split(keys[key_order])

    def pivots(self) -> np.ndarray:
        """Return the middle item of each tied item's group."""
        group_starts = np.flatnonzero(self.opens[self.tied])
        group_sizes = np.diff(group_starts, append=len(self.tied))
        return self.order[self.tied[group_starts + group_sizes // 2]][
            run_ids(group_sizes)
        ]

    def double(self, prefix_length: int) -> np.ndarray:
        """Finish sorting suffixes already ordered by `prefix_length` symbols using prefix doubling; return their ranks."""
        size = len(self.order)
        ranks = np.empty(size, np.int64)
        changed = np.arange(size)
        while len(changed):
            ranks[self.order[changed]] = np.maximum.accumulate(
                np.where(self.opens[changed], changed, 0)
            )
            changed = self.tied
            suffixes = self.order[self.tied]
            # Suffixes that end within the prefix sort before the others, shortest first.
            keys = np.where(
                suffixes + prefix_length < size,
                size + ranks[np.minimum(suffixes + prefix_length, size - 1)],
                size - 1 - suffixes,
            )
            self.refine(keys, (2 * size).bit_length())
            prefix_length *= 2
        return ranks

    def _split(self, keys: np.ndarray) -> None:
        is_group_start = np.ones(len(keys) + 1, bool)
        is_group_start[1:-1] = keys[1:] != keys[:-1]
        self.opens[self.tied] = is_group_start[:-1]
        self.tied = self.tied[~(is_group_start[:-1] & is_group_start[1:])]


class _CoverSample:
    """Ranks of the suffixes whose start offset modulo `PERIOD` is in `DIFFERENCE_COVER`."""

    def __init__(self, words: np.ndarray, size: int) -> None:
        positions = (
            np.arange(0, size + PERIOD, PERIOD)[:, None] + DIFFERENCE_COVER
        ).ravel()
        ranks = _sort_by_period(words, positions[positions < size]).double(
            len(DIFFERENCE_COVER)
        )
        self.ranks = np.concatenate(
            [ranks, -1 - np.arange(len(positions) - len(ranks))]
        )
        residues = np.arange(PERIOD)
        self.slots = np.searchsorted(DIFFERENCE_COVER, residues)
        is_sampled = np.isin((residues[:, None] + residues) % PERIOD, DIFFERENCE_COVER)
        self.shifts = (is_sampled[:, None] & is_sampled).argmax(axis=2)

    def compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes that share their first `PERIOD` bytes, returning -1, 0 or 1 for each."""
        shift = self.shifts[left % PERIOD, right % PERIOD]
        return np.sign(self._rank(left + shift) - self._rank(right + shift))

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        return self.ranks[
            positions // PERIOD * len(DIFFERENCE_COVER) + self.slots[positions % PERIOD]
        ]


def _sort_by_period(words: np.ndarray, starts: np.ndarray) -> _IncrementalSort:
    """Sort suffixes by their first `PERIOD` bytes: eight bytes first, then five at a time to break ties."""
    sorter = _IncrementalSort(words[starts].astype(np.uint64))
    for depth in range(8, PERIOD, 5):
        sorter.refine(
            (words[starts[sorter.order[sorter.tied]] + depth] >> 24).view(np.int64),
            bits=40,
        )
    return sorter
