"""DartMinHash (Christiani, 2020): signatures whose per-coordinate collision probability is weighted Jaccard similarity.

Each element has a weight-rank plane containing random points ("darts"), drawn from a Poisson process shared by all
sets. A dart hits a set if it lies below the element's weight in that set. Each dart is assigned to one signature
coordinate, which keeps its lowest-ranked hit. Only low-ranked darts are generated, so a signature of length k costs
about k log k darts plus one pass over the elements, rather than k hashes per element.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np

from tapeline.llm import arrays

_COUNT_BITS = 16


def compute_dart_minhash(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return one signature per set. ``offsets`` splits hashed ``elements`` and positive ``weights`` into non-empty sets."""
    set_idx = arrays.parent_row_indices(np.diff(offsets))
    min_ranks = np.full((len(offsets) - 1, num_hashes), np.inf)
    # This rank limit fills every coordinate for about 7 in 8 sets. The rest are retried, doubling the limit each time.
    max_rank = (
        num_hashes * (math.log(num_hashes) + 2) / arrays.row_sums(weights, offsets)
    )
    active = np.arange(len(elements))
    while len(active):
        for element_idx, dart_hash, rank in _generate_darts(
            elements[active], weights[active], max_rank[set_idx[active]]
        ):
            coordinate = ((dart_hash >> 32) * num_hashes >> 32).astype(np.int64)
            np.minimum.at(
                min_ranks.ravel(),
                set_idx[active[element_idx]] * num_hashes + coordinate,
                rank,
            )
        active = np.flatnonzero(np.isinf(min_ranks).any(axis=1)[set_idx])
        max_rank = 2 * max_rank
    # A rank has enough random bits to serve as its dart's fingerprint.
    return min_ranks.view(np.uint64)


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, max_ranks: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (element index, hash, rank) arrays per region for the darts below each element's weight and rank limit.

    Regions double in size along both axes. Each is divided into unit-area cells that contain one dart on average.
    """
    poisson_table = _build_poisson_table()
    for weight_level in count():
        if not len(active := np.flatnonzero(weights > 2**weight_level - 1)):
            return
        for rank_level in count():
            if not len(active := active[max_ranks[active] > 2**rank_level - 1]):
                break
            cell_height = 2.0 ** (weight_level - rank_level)
            height = np.minimum(
                (weights[active] - (2**weight_level - 1)) / cell_height, 2**rank_level
            )
            width = np.minimum(
                (max_ranks[active] - (2**rank_level - 1)) * cell_height, 2**weight_level
            )
            num_rows = np.ceil(height).astype(np.int64)
            num_columns = np.ceil(width).astype(np.int64)
            element_idx = arrays.parent_row_indices(num_rows * num_columns)
            row, column = np.divmod(
                arrays.concat_ranges(0, num_rows * num_columns),
                num_columns[element_idx],
            )
            cell_hash = arrays.chain(
                arrays.chain(elements[active], weight_level << 16 | rank_level)[
                    element_idx
                ],
                row << 32 | column,
            )

            dart_counts = poisson_table[cell_hash >> (64 - _COUNT_BITS)]
            cell_idx = arrays.parent_row_indices(dart_counts)
            dart_hash = arrays.chain(
                cell_hash[cell_idx], arrays.concat_ranges(0, dart_counts)
            )
            element_idx = element_idx[cell_idx]
            y = row[cell_idx] + dart_hash.astype(np.uint32) / 2**32
            x = column[cell_idx] + arrays.mix64(dart_hash) / 2.0**64
            hits = np.flatnonzero((y < height[element_idx]) & (x < width[element_idx]))
            yield active[element_idx[hits]], dart_hash[hits], 2**rank_level - 1 + x[
                hits
            ] / cell_height


def _build_poisson_table() -> np.ndarray:
    """Build a lookup table of evenly spaced quantiles of the Poisson distribution with mean 1."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])
    return arrays.parent_row_indices(
        np.diff(np.round(cdf * 2**_COUNT_BITS).astype(np.int64), prepend=0)
    )
