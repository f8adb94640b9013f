"""Executor-side computations for the Jaccard join: n-gram sets, MinHash band hashes and exact similarities."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricemend.llm.batches import concat_ranges
from pricemend.llm.words import Words, mix64, shingles, segment_sums

_CELLS_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class JoinSettings:
    """Join settings. Texts are linked if their lower-cased word ``n``-gram sets reach ``threshold`` similarity.

    A pair exactly at the threshold is found with probability at least ``recall``, and more similar pairs with much
    higher probability, using up to ``max_hashes`` MinHash values. The block sizes affect only the execution plan.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_hashes: int = 144
    seed: int = 0
    block_texts: int = 384
    block_ngrams: int = 500_000

    def banding(self) -> tuple[int, int]:
        """Return the band count and rows per band that meet the recall, maximizing rows to minimize false positives."""
        for rows_per_band in range(self.max_hashes, 0, -1):
            band_match_prob = self.threshold**rows_per_band
            for n_bands in range(1, self.max_hashes // rows_per_band + 1):
                if 1 - (1 - band_match_prob) ** n_bands >= self.recall:
                    return n_bands, rows_per_band
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


@dataclass(frozen=True)
class NgramSets:
    """Non-empty sets of distinct 64-bit n-gram hashes. Set ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n: int) -> NgramSets:
        """Build the n-gram set of each full text in ``texts``."""
        words = Words.of(pc.utf8_lower(texts))
        values, offsets = shingles(words.hashes(), words.bounds, n)
        for start, end in pairwise(offsets.tolist()):
            values[start:end].sort()
        is_first_occurrence = np.diff(values, prepend=values[:1]) != 0
        is_first_occurrence[offsets[:-1]] = True
        unique_indices = np.flatnonzero(is_first_occurrence)
        return cls(values[unique_indices], np.searchsorted(unique_indices, offsets))

    def sizes(self) -> np.ndarray:
        """Return the number of n-grams in each set."""
        return np.diff(self.bounds)

    def fingerprints(self) -> np.ndarray:
        """Return a 128-bit fingerprint per set. Equal sets have equal fingerprints."""
        return np.column_stack(
            [
                np.add.reduceat(hashes, self.bounds[:-1])
                for hashes in (self.values, mix64(self.values))
            ]
        )

    def digests(self) -> np.ndarray:
        """Return the XOR of each set's hashes, so that individual n-grams can later be XORed out."""
        return np.bitwise_xor.reduceat(self.values, self.bounds[:-1]).view(np.int64)

    def band_hashes(self, n_bands: int, rows_per_band: int, seed: int) -> np.ndarray:
        """Return one hash per set and band, combining the band index and its ``rows_per_band`` MinHash values."""
        values = self.values.astype(np.uint32)
        permuted = np.empty(len(self.values), np.uint32)
        hashes = np.repeat(
            mix64(np.arange(n_bands, dtype=np.uint64))[:, None],
            len(self.bounds) - 1,
            axis=1,
        )
        # Multiplying by an odd number permutes the 32-bit values, which are already well mixed.
        factors = (
            np.random.default_rng(seed).integers(
                1 << 32, size=(rows_per_band, n_bands), dtype=np.uint32
            )
            | 1
        )
        for row in factors:
            minima = [
                np.minimum.reduceat(
                    np.multiply(values, factor, out=permuted), self.bounds[:-1]
                )
                for factor in row
            ]
            hashes = mix64(hashes + np.array(minima))
        return hashes.T

    def closeness(self, is_reference: np.ndarray) -> np.ndarray:
        """Score each set's closeness to the core: the n-grams found in a majority of the ``is_reference`` sets.

        The intersection of two sets contains the core minus what either is missing, and their union is at most the
        core plus their extra n-grams. The smaller of their two scores is therefore a lower bound on their similarity.
        """
        sizes = self.sizes()
        ngrams, counts = np.unique(
            self.values[np.repeat(is_reference, sizes)], return_counts=True
        )
        core = ngrams[2 * counts > is_reference.sum()]
        n_shared = segment_sums(np.isin(self.values, core), self.bounds)
        n_missing = len(core) - n_shared
        n_extra = sizes - n_shared
        return (len(core) - 2 * n_missing) / (len(core) + 2 * n_extra)

    def similarities(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact pairwise Jaccard similarities between the ``left`` and ``right`` sets.

        Intersection sizes are a product of incidence matrices over the n-grams that occur on both sides.
        """
        members = np.append(left, right)
        sizes = self.bounds[members + 1] - self.bounds[members]
        rows = np.repeat(np.arange(len(members)), sizes)
        ngrams = pa.array(
            self.values[concat_ranges(self.bounds[members], sizes)]
        ).dictionary_encode()
        columns = ngrams.indices.to_numpy()
        occurs_on_side = np.zeros((2, len(ngrams.dictionary)), bool)
        occurs_on_side[(rows >= len(left)).view(np.uint8), columns] = True
        is_common = occurs_on_side[0] & occurs_on_side[1]
        common_indices = np.flatnonzero(is_common[columns])
        rows = rows[common_indices]
        columns = (np.cumsum(is_common) - 1)[columns[common_indices]]

        intersections = np.zeros((len(left), len(right)))
        n_common = int(is_common.sum())
        width = math.ceil(_CELLS_PER_BATCH / len(members))
        for start in range(0, n_common, width):
            incidence = np.zeros(
                (len(members), min(width, n_common - start)), np.float32
            )
            in_batch = (columns >= start) & (columns < start + width)
            incidence[rows[in_batch], columns[in_batch] - start] = 1
            intersections += incidence[: len(left)] @ incidence[len(left) :].T
        return intersections / (
            sizes[: len(left), None] + sizes[len(left) :] - intersections
        )


@dataclass(frozen=True)
class Tile:
    """The links between the ``left`` and ``right`` sets, as a ``similarity`` matrix with 0 for unlinked pairs."""

    left: np.ndarray
    right: np.ndarray
    similarity: np.ndarray

    @classmethod
    def verify(
        cls,
        sets: NgramSets,
        members: np.ndarray,
        sides: np.ndarray,
        own_bands: np.ndarray,
        earlier_bands: np.ndarray,
        threshold: float,
    ) -> Tile:
        """Compare cross-side pairs of ascending ``members`` that match in ``own_bands`` but not ``earlier_bands``."""
        left, right = np.flatnonzero(sides <= 0), np.flatnonzero(sides >= 0)
        matches_own, matches_earlier = (
            (bands[left, None] == bands[right]).any(axis=2)
            for bands in (own_bands, earlier_bands)
        )
        is_candidate = matches_own & ~matches_earlier
        if not sides[0]:
            is_candidate &= left[:, None] < right
        left_mask = is_candidate.any(axis=1)
        right_mask = is_candidate.any(axis=0)
        left, right = members[left[left_mask]], members[right[right_mask]]
        similarity = sets.similarities(left, right) if len(left) else np.zeros((0, 0))
        return cls(
            left,
            right,
            similarity
            * (is_candidate[left_mask][:, right_mask] & (similarity >= threshold)),
        )

    def summaries(self, weights: np.ndarray) -> list[tuple[np.ndarray, ...]]:
        """Return each side's linked sets with their total neighbor weight, root, nearest neighbor and similarity."""
        is_linked = self.similarity > 0
        sides = (
            (self.left, self.right, self.similarity, is_linked),
            (self.right, self.left, self.similarity.T, is_linked.T),
        )
        results = []
        for (src, dst, similarity, adjacency), roots in zip(
            sides, self._roots(is_linked)
        ):
            rows = np.flatnonzero(adjacency.any(axis=1))
            nearest = similarity[rows].argmax(axis=1) if len(rows) else rows
            results.append(
                (
                    src[rows],
                    adjacency[rows] @ weights[dst],
                    roots[rows],
                    dst[nearest],
                    similarity[rows, nearest],
                )
            )
        return results

    def _roots(self, is_linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, per side, the smallest set index in each set's connected component within this tile."""
        members, inverse = np.unique(
            np.append(self.left, self.right), return_inverse=True
        )
        left, right = np.split(inverse, [len(self.left)])
        roots = np.arange(len(members))
        src, dst = np.nonzero(is_linked)
        src, dst = left[src], right[dst]
        while len(src):
            np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            is_unmerged = roots[src] != roots[dst]
            src = roots[src[is_unmerged]]
            dst = roots[dst[is_unmerged]]
        return members[roots[left]], members[roots[right]]
