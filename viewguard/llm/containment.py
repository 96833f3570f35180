"""Size-partitioned MinHash for containment search: finding short shingle sets inside long ones.

MinHash collisions estimate Jaccard similarity, which is tiny for a short item in a long document.
As in LSH Ensemble (Zhu et al., 2016), items are therefore partitioned by size. Each partition
converts the containment threshold to a collision probability, which determines how many hash
functions it needs. Documents are probed using each partition's window size, so that probability
does not decrease with document length.

A MinHash is represented by its *sample*, the 64-bit shingle that attains the minimum. Unrelated
texts therefore do not collide, regardless of the number of items.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np

from viewguard.llm.text import (
    distinct,
    isin_sorted,
    odd_constants,
    lengths_to_offsets,
    concat_ranges,
)

# The prefilter derives a sample's bitmap slot from the bits at and above this position.
SLOT_SHIFT = 33

_SLOTS_PER_SAMPLE = 1024


class Signature(NamedTuple):
    """An item's size partition, identified by window size, and its distinct MinHash samples."""

    window: int
    samples: np.ndarray


class SamplePrefilter(NamedTuple):
    """The size partitions in use, and a bitmap with a bit set for every indexed sample."""

    windows: list[int]
    bitmap: np.ndarray

    @staticmethod
    def slots_for(num_samples: int, max_bytes: int) -> int:
        """Return a power-of-two bit count that keeps the bitmap sparse, if ``max_bytes`` allows."""
        target_bits = min(
            _SLOTS_PER_SAMPLE * num_samples, 8 * max_bytes, 2 ** (64 - SLOT_SHIFT)
        )
        return 1 << (max(target_bits, 64).bit_length() - 1)

    def admits(self, hashes32: np.ndarray) -> np.ndarray:
        """Check whether each shingle, given by its upper 32 bits, may be an indexed sample."""
        slots = (hashes32 >> 1) & (8 * len(self.bitmap) - 1)
        return (
            (self.bitmap.take(slots >> 3) >> (slots & 7).astype(np.uint8)) & 1
        ).view(bool)


@dataclass(frozen=True)
class LSHEnsemble:
    """LSH scheme that finds items with at least ``min_containment`` in a text at ``target_recall``.

    A partition holds the items with more than ``window / 2`` and at most ``window`` shingles. A
    shared shingle causes a collision if it is the minimum of both its item and its window. This has
    probability at least ``1 / (size + window - 1)`` and is true of at most one shingle, so the
    probabilities add up regardless of how the shared shingles are distributed in the text.
    """

    min_containment: float
    target_recall: float

    def __post_init__(self) -> None:
        if not (0 < self.min_containment <= 1 and 0 < self.target_recall < 1):
            raise ValueError(
                "min_containment must be in (0, 1] and target_recall in (0, 1)"
            )

    def functions(self, window: int) -> int:
        """Return the number of hash functions a partition needs for its smallest items."""
        min_size = window // 2 + 1
        collision_prob = self.min_containment * min_size / (min_size + window)
        return math.ceil(math.log1p(-self.target_recall) / math.log1p(-collision_prob))

    def sign(self, shingles: np.ndarray) -> Signature:
        """Compute the MinHash signature of a non-empty shingle set."""
        window = 1 << (len(shingles) - 1).bit_length()
        multipliers, _ = _permutations(self.functions(window))
        min_indices = (_truncate_hashes(shingles)[:, None] * multipliers).argmin(axis=0)
        return Signature(window, distinct(shingles[min_indices]))

    def probe(
        self, hashes: np.ndarray, offsets: np.ndarray, prefilter: SamplePrefilter
    ) -> list[np.ndarray]:
        """Return each text's window samples that pass the prefilter, given its ordered shingles."""
        hashes32 = _truncate_hashes(hashes)
        counts = np.diff(offsets)
        text_prefixes = np.arange(len(counts), dtype=np.uint64) << 32
        hit_keys = [np.empty(0, np.uint64)]
        for window in prefilter.windows:
            num_windows = -(-counts // window)
            text_ids = np.repeat(np.arange(len(counts)), num_windows)
            starts = (
                offsets[text_ids]
                + concat_ranges(np.zeros_like(num_windows), num_windows) * window
            )
            indices = np.minimum(
                starts + np.arange(window)[:, None], offsets[text_ids + 1] - 1
            )
            window_hashes = hashes32[indices]
            multipliers, inverses = _permutations(self.functions(window))
            minhashes = np.stack([(window_hashes * m).min(axis=0) for m in multipliers])
            samples = (minhashes * inverses[:, None]).ravel()
            hits = np.flatnonzero(prefilter.admits(samples))
            hit_keys.append(
                text_prefixes[text_ids[hits % max(len(text_ids), 1)]] | samples[hits]
            )
        is_sampled = isin_sorted(
            np.repeat(text_prefixes, counts) | hashes32,
            distinct(np.concatenate(hit_keys)),
        )
        indices = np.flatnonzero(is_sampled)
        return np.split(hashes[indices], np.searchsorted(indices, offsets[1:-1]))


class ContainmentIndex:
    """In-memory inverted index from MinHash samples to non-empty shingle sets."""

    def __init__(
        self, items: list[np.ndarray], ensemble: LSHEnsemble, max_prefilter_bytes: int
    ) -> None:
        signatures = [ensemble.sign(item) for item in items]
        samples = np.concatenate(
            [np.empty(0, np.uint64), *(item_samples for _, item_samples in signatures)]
        )
        item_ids = np.repeat(
            np.arange(len(items)), [len(item_samples) for _, item_samples in signatures]
        )
        order = np.argsort(samples)
        self._ensemble, self._items = ensemble, items
        self._samples = samples[order]
        self._owners = item_ids[order]

        occupied = np.zeros(
            SamplePrefilter.slots_for(len(samples), max_prefilter_bytes), bool
        )
        occupied[(samples >> SLOT_SHIFT) % len(occupied)] = True
        windows = sorted({window for window, _ in signatures})
        self._screen = SamplePrefilter(
            windows, np.packbits(occupied, bitorder="little")
        )

    def search(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> list[list[tuple[int, int, int]]]:
        """Return each text's contained items as (item index, shared shingle count, item size)."""
        samples_by_text = self._ensemble.probe(hashes, offsets, self._screen)
        return [
            self._contained(samples, hashes[start:end]) if len(samples) else []
            for samples, start, end in zip(samples_by_text, offsets, offsets[1:])
        ]

    def _contained(
        self, samples: np.ndarray, text_hashes: np.ndarray
    ) -> list[tuple[int, int, int]]:
        samples = distinct(samples)
        starts = np.searchsorted(self._samples, samples)
        counts = np.searchsorted(self._samples, samples, side="right") - starts
        if not counts.any():
            return []
        item_ids = distinct(self._owners[concat_ranges(starts, counts)])
        candidates = [self._items[item_id] for item_id in item_ids]
        sizes = np.array([len(item) for item in candidates])
        overlaps = count_overlaps(
            np.concatenate(candidates), sizes, np.sort(text_hashes)
        )
        is_contained = overlaps / sizes >= self._ensemble.min_containment
        return list(
            zip(
                *(
                    column[is_contained].tolist()
                    for column in (item_ids, overlaps, sizes)
                )
            )
        )


def count_overlaps(
    items: np.ndarray, sizes: np.ndarray, text_hashes: np.ndarray
) -> np.ndarray:
    """Count each item's shingles in the sorted ``text_hashes``, given the concatenated items."""
    return np.add.reduceat(
        isin_sorted(items, text_hashes), lengths_to_offsets(sizes)[:-1], dtype=np.int32
    )


def _truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 32).astype(np.uint32) | 1


@cache
def _permutations(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return multipliers that permute 32-bit integers, and their modular inverses."""
    multipliers = odd_constants("containment", count, "<u4")
    return multipliers, np.array(
        [pow(m, -1, 2**32) for m in multipliers.tolist()], np.uint32
    )
