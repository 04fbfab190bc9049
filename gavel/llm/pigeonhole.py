"""Hamming distance self-join of 64-bit fingerprints, using the general pigeonhole principle.

Split the bits into `m` parts and assign each a threshold of at least -1, such that the thresholds
sum to `distance - m + 1`. Any fingerprint within `distance` is then within the threshold of at
least one part (Qin et al., 2018). Thresholds are chosen per fingerprint to minimise the expected
candidate count. The choice of parts and thresholds affects only performance, never the result.
"""

import functools
import itertools
import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.operators.joins import lookup_join
from gavel.sources.scratch import Scratch
from gavel.sources.shipping import ship_library

BITS = 64

# Candidate counts are estimated from exact histograms over segments of at most this many bits.
_SEGMENT_BITS = 11
# Each probe shuffles one row, which costs roughly this many comparisons.
_PROBE_COST = 30
_BLOCK_ROWS = 8192


def find_hamming_pairs(
    fingerprints: DataFrame, distance: int, scratch: Scratch, max_bucket_size: int = 256
) -> DataFrame:
    """Return the fingerprint pairs `a < b` whose Hamming distance is at most `distance`.

    The input must be a materialised table of distinct `fingerprint` values. The result may contain
    duplicate pairs. Buckets larger than `max_bucket_size` are also joined on the remaining bits,
    which avoids an all-pairs comparison without losing any matches.
    """
    ship_library(fingerprints.sparkSession)
    size = fingerprints.count()
    cooccurrence = _sum_over_fingerprints(fingerprints, _bit_cooccurrence)
    parts = partition_correlated_bits(cooccurrence, size, part_count(size, distance))
    histograms = _sum_over_fingerprints(
        fingerprints, functools.partial(segment_histograms, parts)
    )
    estimator = CandidateCountEstimator(parts, histograms, distance)

    def allocate_thresholds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for values in _iter_fingerprint_blocks(batches):
            thresholds = optimize_thresholds(estimator.costs(values), distance)
            part, row = np.nonzero(thresholds >= 0)
            columns = {
                "a": values[row],
                "part": part,
                "threshold": thresholds[part, row],
            }
            yield pa.record_batch(columns)

    masks = F.array(
        *(F.lit(_to_signed_int64(_bitmask(bits))).cast("long") for bits in parts)
    )
    mask = masks[F.col("part").cast("int")]
    probes = (
        fingerprints.mapInArrow(
            allocate_thresholds, "a long, part long, threshold long"
        )
        .withColumn(
            "flip", F.explode(_flip_masks_column(parts, F.col("threshold"), distance))
        )
        .select(
            "a",
            "part",
            F.col("a").bitwiseAND(mask).bitwiseXOR(F.col("flip")).alias("key"),
        )
    )
    index = fingerprints.select(
        F.col("fingerprint").alias("b"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(len(parts) - 1))).alias(
            "part"
        ),
    ).withColumn("key", F.col("b").bitwiseAND(mask))

    join_keys = ["part", "key"]
    hot_keys = scratch.keep(
        index.groupBy(*join_keys).count().filter(F.col("count") > max_bucket_size)
    )
    other_bits = [[bit for bit in range(BITS) if bit not in bits] for bits in parts]

    def split_hot_keys(df: DataFrame, column: str, radius: int) -> DataFrame:
        """Extend skewed join keys with the remaining bits. Each side covers half the distance."""
        flagged = lookup_join(df, hot_keys, join_keys, "left")
        flips = F.when(
            F.isnotnull("count"), _flip_masks_column(other_bits, F.lit(radius), radius)
        )
        subkey = F.col(column).bitwiseAND(F.bitwise_not(mask)).bitwiseXOR(F.col("flip"))
        key = F.col("key").bitwiseOR(F.zeroifnull(subkey)).alias("key")
        return flagged.withColumn("flip", F.explode_outer(flips)).select(
            column, "part", key
        )

    if not hot_keys.isEmpty():
        probes = split_hot_keys(probes, "a", distance // 2)
        index = split_hot_keys(index, "b", distance - distance // 2)
    is_match = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    return (
        probes.join(index, join_keys)
        .filter(F.expr("a < b") & is_match)
        .select("a", "b")
    )


def part_count(size: int, distance: int) -> int:
    """Return the number of parts that minimises the join cost for `size` random fingerprints."""

    def estimate_cost(num_parts: int) -> float:
        width, budget = BITS // num_parts, distance + 1
        thresholds = (
            budget // num_parts + (i < budget % num_parts) - 1 for i in range(num_parts)
        )
        num_probes = sum(
            _hamming_ball_size(width, threshold) for threshold in thresholds
        )
        return (num_parts + num_probes) * _PROBE_COST + num_probes * size / 2**width

    return min(range(1, distance + 2), key=estimate_cost)


def partition_correlated_bits(
    cooccurrence: np.ndarray, size: int, num_parts: int
) -> list[list[int]]:
    """Partition the bits into `num_parts` parts, greedily adding the most correlated bit to each.

    `cooccurrence[i, j]` counts how many of the `size` fingerprints have both bits set. Correlated
    bits skew a part's distribution, which threshold allocation exploits: a fingerprint can skip
    the parts in which its value is frequent.
    """
    joint_probs = cooccurrence / max(size, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    abs_corr = np.abs(covariance / np.outer(stddev, stddev)) * (1 - np.eye(BITS))
    unassigned, parts = list(range(BITS)), []
    for parts_left in range(num_parts, 0, -1):
        width = len(unassigned) // parts_left
        part = [
            unassigned.pop(
                abs_corr[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(part) < width:
            part.append(
                unassigned.pop(abs_corr[np.ix_(unassigned, part)].sum(axis=1).argmax())
            )
        parts.append(part)
    return parts


def optimize_thresholds(costs: np.ndarray, distance: int) -> np.ndarray:
    """Find the minimum-cost thresholds for each part and fingerprint by dynamic programming.

    `costs[part, threshold + 1, row]` is the cost of a threshold. With this offset, a budget of
    `distance + 1` units is allocated across the parts, and `min_costs[u]` is the minimum cost of
    allocating `u` units to the parts processed so far.
    """
    budget = distance + 1
    rows = np.arange(costs.shape[2])
    min_costs, backpointers = costs[0], []
    for part_costs in costs[1:]:
        options = [
            min_costs[total::-1] + part_costs[: total + 1]
            for total in range(budget + 1)
        ]
        backpointers.append(np.stack([option.argmin(axis=0) for option in options]))
        min_costs = np.stack([option.min(axis=0) for option in options])
    remaining = np.full(len(rows), budget)
    allocations = []
    for choices in reversed(backpointers):
        allocations.append(choices[remaining, rows])
        remaining = remaining - allocations[-1]
    return np.stack([remaining, *reversed(allocations)]) - 1


class CandidateCountEstimator:
    """Estimates a fingerprint's candidate count for each part and threshold.

    Each part is split into segments. The distribution of Hamming distances from each segment value
    to all fingerprints is known exactly; the segments of a part are assumed to be independent.
    """

    def __init__(
        self, parts: Sequence[Sequence[int]], histograms: np.ndarray, distance: int
    ) -> None:
        self._parts, self._distance = parts, distance
        histograms = histograms.reshape(-1, 2**_SEGMENT_BITS)
        self._size = max(1, histograms[0].sum())
        values = np.arange(2**_SEGMENT_BITS)
        self._shares = np.zeros(
            (len(histograms), distance + 1, len(values)), np.float32
        )
        for mask in _flip_masks(range(_SEGMENT_BITS), distance):
            self._shares[:, mask.bit_count()] += (
                histograms[:, values ^ mask] / self._size
            )

    def costs(self, values: np.ndarray) -> np.ndarray:
        """Return expected candidate count plus probe cost, indexed by `[part, threshold + 1, row]`."""
        radii = range(self._distance + 1)
        counts = np.zeros((len(self._parts), len(radii), len(values)))
        counts[:, 0] = self._size
        for segment_probs, (part, segment) in zip(
            self._shares, _iter_segments(self._parts, values)
        ):
            probs = segment_probs[:, segment]
            counts[part] = [
                (counts[part, r::-1] * probs[: r + 1]).sum(axis=0) for r in radii
            ]
        probes = np.array(
            [[_hamming_ball_size(len(bits), r) for r in radii] for bits in self._parts]
        )
        return np.pad(
            counts.cumsum(axis=1) + _PROBE_COST * probes[..., None],
            ((0, 0), (1, 0), (0, 0)),
        )


def segment_histograms(
    parts: Sequence[Sequence[int]], values: np.ndarray
) -> np.ndarray:
    """Count the fingerprints with each value in each segment."""
    segments = (segment for _, segment in _iter_segments(parts, values))
    return np.stack(
        [np.bincount(segment, minlength=2**_SEGMENT_BITS) for segment in segments]
    )


def _iter_segments(
    parts: Sequence[Sequence[int]], values: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each segment's part index and its integer value in every fingerprint."""
    bits = _bit_matrix(values)
    for part_index, part in enumerate(parts):
        for segment in np.array_split(part, math.ceil(len(part) / _SEGMENT_BITS)):
            yield part_index, bits[:, segment] @ (1 << np.arange(len(segment)))


def _bit_matrix(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        values.astype("<i8").view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def _bit_cooccurrence(values: np.ndarray) -> np.ndarray:
    bits = _bit_matrix(values).astype(np.float32)
    return (bits.T @ bits).astype(np.int64)


def _iter_fingerprint_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        values = batch["fingerprint"].to_numpy()
        yield from np.split(values, range(_BLOCK_ROWS, len(values), _BLOCK_ROWS))


def _sum_over_fingerprints(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum `count_fn` over all fingerprints. It must return an array of a fixed shape."""
    totals = count_fn(np.zeros(0, np.int64))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial = sum(
            map(count_fn, _iter_fingerprint_blocks(batches)),
            count_fn(np.zeros(0, np.int64)),
        ).ravel()
        yield pa.record_batch(
            {"cell": np.flatnonzero(partial), "n": partial[partial > 0]}
        )

    cells = (
        fingerprints.mapInArrow(sum_partition, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    totals.flat[cells[0].to_numpy()] = cells[1].to_numpy()
    return totals


def _flip_masks(bits: Sequence[int], radius: int) -> list[int]:
    """Return all masks with at most `radius` of the given bits set, in ascending popcount order."""
    combinations = (itertools.combinations(bits, count) for count in range(radius + 1))
    return [_bitmask(subset) for subset in itertools.chain(*combinations)]


def _flip_masks_column(
    parts: Sequence[Sequence[int]], radius: Column, max_radius: int
) -> Column:
    """Return the masks flipping up to `radius` bits of a row's `part`, for `radius <= max_radius`."""
    masks = [
        [_to_signed_int64(mask) for mask in _flip_masks(bits, max_radius)]
        for bits in parts
    ]
    sizes = [
        [_hamming_ball_size(len(bits), r) for r in range(max_radius + 1)]
        for bits in parts
    ]
    masks, sizes = (
        F.from_json(F.lit(str(rows)), "array<array<long>>") for rows in (masks, sizes)
    )
    part = F.col("part").cast("int")
    return F.slice(masks[part], 1, sizes[part][radius.cast("int")].cast("int"))


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, count) for count in range(radius + 1))


def _bitmask(bits: Sequence[int]) -> int:
    return sum(1 << bit for bit in bits)


def _to_signed_int64(mask: int) -> int:
    return mask - (mask >> BITS - 1 << BITS)
