"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005) that stops at a target recall."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from viewguard.llm.text import odd_constants

# A set's path in one tree is DEPTH MinHash digits packed into 64 bits, root digit first.
# Sorting paths numerically therefore gives trie order, where each node is a contiguous range.
DEPTH = 8
DIGIT_BITS = 8
# Once this fraction of a group's pairs has matched, verifying all pairs is no more expensive.
DENSE_SHARE = 0.1

_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class LSHForest:
    """Finds pairs of sets at Jaccard similarity ``threshold`` with probability ``target_recall``.

    Recall is higher for more similar pairs. Signatures are independent of both parameters, which
    only control how far the search ascends from the leaves towards the roots.
    """

    threshold: float = 0.8
    target_recall: float = 0.9999
    trees: int = 32

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.target_recall < 1):
            raise ValueError("threshold must be in (0, 1] and target_recall in (0, 1)")
        if self.recall([1] * self.trees) < self.target_recall:
            raise ValueError(
                f"{self.trees} trees cannot reach this recall at this threshold"
            )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a shingle set as one packed path per tree."""
        hashes = (shingles >> 32).astype(np.uint32) | 1
        minhashes = np.full(self.trees * DEPTH, 2**32 - 1, np.uint32)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            permuted = (
                hashes[start : start + _SHINGLE_BATCH_SIZE, None] * self._permutations
            )
            np.minimum(minhashes, permuted.min(axis=0), out=minhashes)
        digits = (minhashes * np.uint32(0x9E3779B1)) >> (32 - DIGIT_BITS)
        return digits.astype(np.uint8).view(">i8").astype(np.int64)

    def recall(self, depths: list[int]) -> float:
        """Return the probability that a pair at the threshold collides in any tree at ``depths``."""
        return 1 - float(np.prod([1 - self.threshold**depth for depth in depths]))

    @cached_property
    def ascent(self) -> list[tuple[int, int]]:
        """The (tree, depth) search steps, dropping digits round-robin until target recall is met."""
        steps: list[tuple[int, int]] = []
        for depth in range(DEPTH, 0, -1):
            for tree in range(self.trees):
                if self.recall(list(dict(steps).values())) >= self.target_recall:
                    return steps
                steps.append((tree, depth))
        return steps

    @property
    def dropped_bits(self) -> dict[int, int]:
        """The number of trailing path bits dropped in each tree by the end of the ascent."""
        return {tree: DIGIT_BITS * (DEPTH - depth) for tree, depth in self.ascent}

    def candidates(self, signatures: np.ndarray, eligible: np.ndarray) -> np.ndarray:
        """Return a mask, shaped like ``eligible``, of the group's eligible pairs that share a prefix.

        The search adapts to the group. If many pairs already match on long prefixes, it skips to
        the root and returns all eligible pairs (recall 1). Otherwise it stops at the target recall.
        """
        leaf_order = np.argsort(signatures, axis=0)
        unmatched = eligible.copy()
        matches_until_dense = DENSE_SHARE * np.count_nonzero(eligible)
        for tree, depth in self.ascent:
            leaves = leaf_order[:, tree]
            prefixes = signatures[leaves, tree] >> (DIGIT_BITS * (DEPTH - depth))
            same_prefix = np.concatenate(
                ([False], prefixes[1:] == prefixes[:-1], [False])
            )
            for first, last in np.flatnonzero(
                same_prefix[1:] != same_prefix[:-1]
            ).reshape(-1, 2):
                bucket = leaves[first : last + 1]
                matches_until_dense -= np.count_nonzero(
                    unmatched[bucket[:, None], bucket]
                )
                unmatched[bucket[:, None], bucket] = False
            if matches_until_dense <= 0:
                return eligible
        return eligible & ~unmatched

    @cached_property
    def _permutations(self) -> np.ndarray:
        return odd_constants("forest", self.trees * DEPTH, "<u4")
