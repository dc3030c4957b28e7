"""Link 64-bit fingerprints within a given Hamming distance using the generalised pigeonhole principle.

If two fingerprints differ in at most d bits, and the thresholds of m bit partitions sum to d - m + 1, then
at least one partition differs by no more than its threshold. A threshold of -1 skips a partition.
Thresholds are chosen per fingerprint to minimise its estimated candidate count. See Qin, Wang, Xiao, Wang,
Lin and Ishikawa, "GPH: similarity search in Hamming space" (2018).
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from rosterflow.llm.arrays import split_balanced_ranges, lengths_to_offsets
from rosterflow.llm.tasks import broadcast_model

# Cost of one index lookup, relative to verifying one candidate.
_PROBE_COST = 4
# Candidate counts are estimated from exact histograms over partition segments of this many bits.
_SEGMENT_BITS = 11
# Caps the number of cells, and therefore the size of the broadcast table of skewed cells.
_MAX_CELL_BITS = 20
_PAIRS_PER_BATCH = 2**20
# Sentinel radius that distinguishes index rows from probe rows.
_INDEX_ROW_MARKER = -1


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = 65_536
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must have distinct, non-null ``fingerprint`` values and is scanned several times.

    A cell holds the fingerprints that share the first bits of one partition, and each fingerprint probes
    the cells within its threshold. A cell with more than ``tile_rows`` index or probe rows is split into
    tiles of that size. Each tile verifies the exact distance of its candidates and emits one edge per
    linked fingerprint, so a cluster of near-duplicates produces no more edges than rows.
    """
    count = fingerprints.count()
    if count < 2:
        return fingerprints.selectExpr("fingerprint AS a", "fingerprint AS b").limit(0)
    partitions = partition_bits(
        _sum_statistic(fingerprints, _bit_products) / count,
        _choose_partition_count(count, max_distance),
    )
    histograms = _sum_statistic(
        fingerprints, partial(_build_segment_histograms, partitions)
    )
    cell_bits = min(
        (8 * count // tile_rows).bit_length(), _MAX_CELL_BITS, *map(len, partitions)
    )
    index = broadcast_model(
        _HammingIndex(
            partitions,
            _count_by_distance(histograms, max_distance),
            count,
            cell_bits,
            max_distance,
        )
    )

    routed_df = fingerprints.mapInArrow(
        lambda batches: (
            rows
            for batch in batches
            for rows in index.value.route(_unsigned_fingerprints(batch))
        ),
        "cell int, fingerprint long, radius byte",
    )
    is_index_row = col("radius") == _INDEX_ROW_MARKER
    sides = {"stored": is_index_row, "probing": ~is_index_row}
    skewed_cells_df = (
        routed_df.groupBy("cell")
        .agg(
            *(
                ceil(count_if(is_side) / tile_rows).alias(side)
                for side, is_side in sides.items()
            )
        )
        .filter("stored > 1 OR probing > 1")
    )
    tiled_df = routed_df.join(broadcast(skewed_cells_df), "cell", "left")
    for side, is_side in sides.items():
        tiled_df = tiled_df.withColumn(
            side, explode(_assign_slices(is_side, greatest(side, lit(1))))
        )
    return (
        tiled_df.groupBy("cell", *sides)
        .applyInArrow(lambda tile: index.value.link(tile), "a long, b long")
        .distinct()
    )


def partition_bits(mean_products: np.ndarray, num_partitions: int) -> list[list[int]]:
    """Split the 64 bits into partitions of near-equal width, grouping correlated and biased bits together.

    This concentrates skew in a few partitions, which fingerprints in dense clusters can skip.
    ``mean_products`` holds the mean product of each pair of bits, with bits encoded as -1 or 1.
    """
    affinity = mean_products**2 - np.eye(64)
    unassigned, partitions = list(range(64)), []
    for width in _partition_widths(num_partitions):
        bits: list[int] = []
        while len(bits) < width:
            bits.append(
                unassigned.pop(
                    int(
                        np.argmax(
                            affinity[np.ix_(unassigned, bits or unassigned)].sum(axis=1)
                        )
                    )
                )
            )
        partitions.append(bits)
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds per partition and fingerprint that guarantee full recall.

    Uses dynamic programming over ``costs[partition, threshold + 1, fingerprint]``, which covers thresholds
    from -1 to the maximum distance.
    """
    _, num_choices, num_rows = costs.shape
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: budget + 1] + min_costs[budget::-1] for budget in range(num_choices)
        ]
        backpointers.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    remaining = np.full(num_rows, num_choices - 1)
    allocations = []
    for backpointer in reversed(backpointers):
        allocations.append(backpointer[remaining, np.arange(num_rows)])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1


@dataclass(frozen=True)
class _HammingIndex:
    """Bit partitions and statistics used to route fingerprints to cells and link near-duplicates.

    ``shells[partition, segment, d, value]`` counts the fingerprints at distance d from ``value`` in that segment.
    """

    partitions: list[list[int]]
    shells: np.ndarray
    count: int
    cell_bits: int
    max_distance: int

    def route(self, fingerprints: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Emit one index row per fingerprint and partition, plus probe rows with the remaining search radius."""
        values = [_extract_bits(fingerprints, bits) for bits in self.partitions]
        thresholds = allocate_thresholds(
            np.array([self._costs(*partition) for partition in enumerate(values)])
        )
        for partition_index, (value, threshold) in enumerate(zip(values, thresholds)):
            index_cells = partition_index << self.cell_bits | value & (
                (1 << self.cell_bits) - 1
            )
            yield _build_cell_batch(
                index_cells[:, None],
                fingerprints,
                np.full(len(index_cells), _INDEX_ROW_MARKER),
            )
            for flips in range(min(threshold.max(initial=-1), self.cell_bits) + 1):
                within_threshold = threshold >= flips
                probe_cells = index_cells[within_threshold, None] ^ _build_flip_masks(
                    self.cell_bits, flips
                )
                yield _build_cell_batch(
                    probe_cells,
                    fingerprints[within_threshold],
                    threshold[within_threshold] - flips,
                )

    def _costs(self, partition_index: int, values: np.ndarray) -> np.ndarray:
        """Estimate probe and verification cost per threshold, assuming a partition's segments are independent."""
        width = len(self.partitions[partition_index])
        distances = range(self.max_distance + 1)
        distance_probs = np.eye(len(distances), 1)
        for shells, segment in zip(
            self.shells[partition_index], _split_segments(values, width)
        ):
            segment_probs = shells[:, segment] / self.count
            distance_probs = np.array(
                [
                    (distance_probs[: distance + 1] * segment_probs[distance::-1]).sum(
                        axis=0
                    )
                    for distance in distances
                ]
            )
        return _cumulative_costs(width, self.count * distance_probs)

    def link(self, tile: pa.Table) -> pa.Table:
        """Find and verify candidates in one tile, linking each match to the smallest fingerprint in its component."""
        bits = self.partitions[tile["cell"][0].as_py() >> self.cell_bits][
            self.cell_bits :
        ]
        fingerprints, nodes = np.unique(
            _unsigned_fingerprints(tile), return_inverse=True
        )
        keys = _extract_bits(fingerprints, bits)
        radius = tile["radius"].to_numpy()
        order = np.argsort(keys[nodes])
        nodes, radius = nodes[order], radius[order]
        index_nodes = nodes[radius == _INDEX_ROW_MARKER]
        roots = np.arange(len(fingerprints))
        index_keys = keys[index_nodes]
        for flips in range(radius.max() + 1):
            probe_nodes = nodes[radius >= flips]
            for mask in _build_flip_masks(len(bits), flips):
                for left, right in _iter_matching_pairs(
                    keys[probe_nodes] ^ mask, index_keys
                ):
                    left = probe_nodes[left]
                    right = index_nodes[right]
                    is_match = (
                        np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                        <= self.max_distance
                    )
                    _union_sets(roots, left[is_match], right[is_match])
        linked = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table(
            {
                "a": fingerprints[roots[linked]].view(np.int64),
                "b": fingerprints[linked].view(np.int64),
            }
        )


def _choose_partition_count(num_fingerprints: int, max_distance: int) -> int:
    """Return the lowest-cost number of bit partitions, assuming uniformly distributed fingerprints."""

    def estimate_cost(num_partitions: int) -> float:
        sphere_sizes = {
            width: _hamming_sphere_sizes(width, max_distance + 1)
            for width in _partition_widths(num_partitions)
        }
        costs = np.array(
            [
                _cumulative_costs(
                    width, num_fingerprints / 2**width * sphere_sizes[width]
                )
                for width in _partition_widths(num_partitions)
            ]
        )
        return costs[
            np.arange(num_partitions), allocate_thresholds(costs)[:, 0] + 1, 0
        ].sum()

    # With more partitions than max_distance, every threshold would be zero or less.
    return min(range(2, min(max(max_distance, 2), 16) + 1), key=estimate_cost)


def _partition_widths(num_partitions: int) -> list[int]:
    return [len(bits) for bits in np.array_split(range(64), num_partitions)]


def _hamming_sphere_sizes(width: int, num_distances: int) -> np.ndarray:
    return np.array(
        [[math.comb(width, distance)] for distance in range(num_distances)], float
    )


def _cumulative_costs(width: int, candidate_counts: np.ndarray) -> np.ndarray:
    """Return the cost of each threshold starting at -1, given the candidate count at each exact distance."""
    costs = np.cumsum(
        candidate_counts
        + _PROBE_COST * _hamming_sphere_sizes(width, len(candidate_counts)),
        axis=0,
    )
    return np.vstack([np.zeros_like(costs[:1]), costs])


def _sum_statistic(
    fingerprints: DataFrame, statistic: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum a fixed-shape integer ``statistic`` over all fingerprints."""
    zero = statistic(np.zeros(0, np.uint64))

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = sum(
            (statistic(_unsigned_fingerprints(batch)) for batch in batches), zero
        ).ravel()
        yield pa.record_batch({"place": np.flatnonzero(sums), "value": sums[sums != 0]})

    sums = (
        fingerprints.mapInArrow(compute_partial_sums, "place long, value long")
        .groupBy("place")
        .sum("value")
        .toArrow()
    )
    total = zero.copy()
    total.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return total


def _bit_products(fingerprints: np.ndarray) -> np.ndarray:
    signs = 2.0 * (fingerprints[:, None] >> np.arange(64, dtype=np.uint64) & 1) - 1
    return (signs.T @ signs).astype(np.int64)


def _build_segment_histograms(
    partitions: list[list[int]], fingerprints: np.ndarray
) -> np.ndarray:
    counts = np.zeros(
        (
            len(partitions),
            math.ceil(len(partitions[0]) / _SEGMENT_BITS),
            1 << _SEGMENT_BITS,
        ),
        np.int64,
    )
    for partition_index, bits in enumerate(partitions):
        for segment_index, segment in enumerate(
            _split_segments(_extract_bits(fingerprints, bits), len(bits))
        ):
            counts[partition_index, segment_index] = np.bincount(
                segment, minlength=1 << _SEGMENT_BITS
            )
    return counts


def _count_by_distance(histograms: np.ndarray, max_distance: int) -> np.ndarray:
    shells = np.zeros((*histograms.shape[:2], max_distance + 1, 1 << _SEGMENT_BITS))
    shells[:, :, 0] = histograms
    for bit in range(_SEGMENT_BITS):
        shells[:, :, 1:] += shells[
            :, :, :-1, np.arange(1 << _SEGMENT_BITS) ^ (1 << bit)
        ]
    return shells


def _split_segments(values: np.ndarray, width: int) -> list[np.ndarray]:
    return [
        values >> shift & ((1 << _SEGMENT_BITS) - 1)
        for shift in range(0, width, _SEGMENT_BITS)
    ]


def _extract_bits(fingerprints: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    """Pack the selected bits of each fingerprint into an integer, with the first as the least significant."""
    values = np.zeros(len(fingerprints), np.uint64)
    for position, bit in enumerate(bits):
        values |= (fingerprints >> bit & 1) << position
    return values.view(np.int64)


def _build_flip_masks(width: int, flips: int) -> np.ndarray:
    return np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(width), flips)],
        np.int64,
    )


def _unsigned_fingerprints(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def _build_cell_batch(
    cells: np.ndarray, fingerprints: np.ndarray, radius: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "cell": cells.ravel().astype(np.int32),
            "fingerprint": np.repeat(fingerprints.view(np.int64), cells.shape[1]),
            "radius": np.repeat(radius.astype(np.int8), cells.shape[1]),
        }
    )


def _assign_slices(is_own_side: Column, num_slices: Column) -> Column:
    """Salt a cell: hash each row to one slice of its own side and replicate it to every slice of the other."""
    hashed_slice = array(pmod(xxhash64("fingerprint"), num_slices))
    return when(is_own_side, hashed_slice).otherwise(
        sequence(lit(0).cast("long"), num_slices - 1)
    )


def _iter_matching_pairs(
    probe_keys: np.ndarray, sorted_keys: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs of all matches between ``probe_keys`` and ``sorted_keys``, in bounded batches."""
    match_starts = np.searchsorted(sorted_keys, probe_keys)
    match_counts = np.searchsorted(sorted_keys, probe_keys, "right") - match_starts
    offsets = lengths_to_offsets(match_counts)
    for start, stop in split_balanced_ranges(offsets, _PAIRS_PER_BATCH):
        left = np.repeat(np.arange(start, stop), match_counts[start:stop])
        yield left, np.arange(offsets[start], offsets[stop]) + (
            match_starts - offsets[:-1]
        )[left]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place. On entry and exit, ``roots`` maps each node to its set's smallest member."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
