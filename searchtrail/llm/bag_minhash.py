"""Vectorized BagMinHash (Ertl, 2018) over batches of bags.

The probability that two signatures match in a component equals the bags' weighted Jaccard
similarity. Weights are discrete: an element of weight w occupies levels 1 to w. Each level of
each element has a Poisson process of rate 1 whose points are assigned to random components. Each
component keeps the minimum arrival time among its points from occupied levels.

Rather than being processed individually, levels are grouped into the ranges 1, 2, 3-4, 5-8 and so
on. Each range has one process at the combined rate, and random bits assign each point to a single
level, so a weight needs O(log w) processes. A process stops once it exceeds its signature's maximum
component, so n elements and m components need about n + m log m points instead of n * m.
"""

import numpy as np

from searchtrail.llm import ragged


def compute_signatures(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, num_components: int
) -> np.ndarray:
    """Return one signature row per bag of distinct hashed ``elements``; empty bags get infinity."""
    process_offsets = ragged.lengths_to_offsets(np.frexp(weights - 1)[1] + 1)
    element_idx = ragged.sequence_indices(process_offsets)
    range_idx = ragged.positions_in_sequence(process_offsets)
    levels_below = (1 << range_idx) >> 1
    rates = np.maximum(levels_below, 1)
    occupied = weights[element_idx] - levels_below
    seeds = ragged.hash_with_salt(elements[element_idx], range_idx)
    bag_idx = ragged.sequence_indices(offsets)[element_idx]

    signatures = np.full((len(offsets) - 1, num_components), np.inf)
    last_times, num_drawn = np.zeros(len(seeds)), 0
    while len(seeds):
        # Double the points drawn on each pass, so even a single-element bag needs few passes.
        draw_idx = np.arange(num_drawn, max(2 * num_drawn, 1))[:, None]
        hashes = ragged.hash_with_salt(seeds, draw_idx)
        times = (
            last_times - np.log(((hashes >> 11) + 1) * 2.0**-53).cumsum(axis=0) / rates
        )
        random_bits = (ragged.mix64(hashes) >> 1).astype(np.int64)
        is_occupied = (random_bits >> 32) & (rates - 1) < occupied
        flat_idx = bag_idx * num_components + (
            (random_bits & 0xFFFFFFFF) * num_components >> 32
        )
        np.minimum.at(signatures.ravel(), flat_idx[is_occupied], times[is_occupied])

        num_drawn += len(draw_idx)
        active = np.flatnonzero(times[-1] < signatures.max(axis=1)[bag_idx])
        seeds = seeds[active]
        bag_idx = bag_idx[active]
        rates = rates[active]
        occupied = occupied[active]
        last_times = times[-1, active]
    # Cast to float32 to mask platform-dependent rounding differences in the logarithm.
    return signatures.astype(np.float32)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` LSH bands and hash each band with its position."""
    hashes = ragged.hash_with_salt(
        signatures.view(np.uint32).astype(np.uint64), np.arange(signatures.shape[1])
    )
    return (
        hashes.reshape(len(signatures), num_bands, signatures.shape[1] // num_bands)
        .sum(axis=2)
        .view(np.int64)
    )
