"""Shingle sets, and a pigeonhole partition scheme that guarantees similar sets become candidate pairs.

The shingle universe is hash-partitioned into segments. Two sets that differ in at most ``d`` shingles must be equal in
at least one of any ``d + 1`` segments. A segment counts double if they differ there by two or more shingles, which is
checked by also matching each side's one-deletion neighbours against the other's whole subset. A set may choose any
``d + 1`` *probes*, and chooses those that produce the fewest candidates.

See Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity Joins" (2015).
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from closebell.llm import ragged
from closebell.llm.words import Words

# Wider bands assign fewer sets to two bands, but split a band's smallest sets into more segments than necessary.
_BAND_RATIO = Fraction(3, 2)

_MAX_SET_SIZE = 2**31


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each ASCII-lowercased text's ``width``-word n-grams, and offsets."""
    words = Words(pc.ascii_lower(texts))
    shingles, counts = words.windows(words.hashes(), width)
    offsets = ragged.lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = ragged.run_starts(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], ragged.lengths_to_offsets(ragged.sums(is_first, offsets))


@dataclass(frozen=True)
class BandAssignments:
    """Assignments of sets to size bands, with one entry per (set, band) pair.

    Attributes:
        n_probes: One more than the maximum number of shingles by which a matching set in that band can differ.
    """

    sets: np.ndarray
    bands: np.ndarray
    n_segments: np.ndarray
    n_probes: np.ndarray


class PartitionScheme:
    """The set size bands for a similarity threshold, and the number of segments in each band.

    A pair is compared in the band of its smaller set. Each set is therefore assigned to its own band and, if a matching
    set could be that small, to the band below.
    """

    def __init__(self, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        upper_bounds = [1]
        while upper_bounds[-1] < _MAX_SET_SIZE:
            upper_bounds.append(
                int(upper_bounds[-1] * max(_BAND_RATIO, 1 / self.threshold)) + 1
            )
        self.tops = np.array(upper_bounds)
        # Extra segments let a set skip those that are empty or contain only boilerplate.
        self.n_segments = self._n_probes(self.tops) * 6 // 5 + 2

    def links(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether the Jaccard similarity meets the threshold. Also accepts Spark columns."""
        return (
            intersection_sizes * self.threshold.denominator
            >= union_sizes * self.threshold.numerator
        )

    def place(self, sizes: np.ndarray) -> BandAssignments:
        """Assign sets to bands by size. Empty sets are not assigned to any band."""
        min_match_sizes = -(
            -sizes * self.threshold.numerator // self.threshold.denominator
        )
        lowest_bands = np.searchsorted(self.tops, min_match_sizes)
        n_bands = np.where(
            sizes > 0, np.searchsorted(self.tops, sizes) - lowest_bands + 1, 0
        )
        set_indices = ragged.parent_indices(n_bands)
        bands = ragged.concat_ranges(lowest_bands, n_bands)
        n_probes = self._n_probes(np.minimum(sizes[set_indices], self.tops[bands]))
        return BandAssignments(set_indices, bands, self.n_segments[bands], n_probes)

    def _n_probes(self, smaller_sizes: np.ndarray) -> np.ndarray:
        return (
            smaller_sizes
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
            + 1
        )


class Segments:
    """A batch of sets, each partitioned into one subset per segment of its bands.

    A subset's signature is the sum of its shingle hashes and a hash of its segment, so deleting a shingle is a
    subtraction.

    Attributes:
        signatures, placement_of, set_of: Each subset's signature, index into ``placements``, and set index.
    """

    def __init__(
        self, scheme: PartitionScheme, shingles: np.ndarray, offsets: np.ndarray
    ):
        self.placements = assignments = scheme.place(np.diff(offsets))
        self.placement_of = ragged.parent_indices(assignments.n_segments)
        self.set_of = assignments.sets[self.placement_of]
        self.signatures = ragged.hash64(
            ragged.concat_ranges(assignments.bands << 32, assignments.n_segments)
        )

        sizes = np.diff(offsets)[assignments.sets]
        self._shingles = shingles[
            ragged.concat_ranges(offsets[assignments.sets], sizes)
        ]
        self._subset_of = np.repeat(
            ragged.lengths_to_offsets(assignments.n_segments)[:-1], sizes
        )
        self._subset_of += ragged.hash_to_bucket(
            self._shingles, np.repeat(assignments.n_segments, sizes)
        )
        np.add.at(self.signatures, self._subset_of, self._shingles)

    def deletions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the signature of every one-deletion neighbour, and the index of its source subset."""
        return self.signatures[self._subset_of] - self._shingles, self._subset_of

    def allocate(
        self, exact_costs: np.ndarray, near_costs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select the cheapest probes for each placement.

        Returns two masks: the subsets to probe for exact matches, and those among them to also probe for near matches.
        """
        n_subsets = len(self.signatures)
        assignments = self.placements
        costs = np.concatenate([exact_costs, np.maximum(exact_costs, near_costs)])
        order = np.lexsort((costs, np.tile(self.placement_of, 2)))
        is_selected = np.zeros(2 * n_subsets, bool)
        is_selected[
            order[
                ragged.concat_ranges(
                    2 * ragged.lengths_to_offsets(assignments.n_segments)[:-1],
                    assignments.n_probes,
                )
            ]
        ] = True
        return is_selected[:n_subsets], is_selected[n_subsets:]
