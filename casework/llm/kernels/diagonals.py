"""Find the token end offsets shared by two tokenizations of the same bytes, by diagonal skipping.

While tokens align one to one, end ``i`` of the first equals end ``i + shift`` of the second. The
length of such a run is found by galloping (probes of doubling length). At a mismatch, the side with
the smaller offset advances until the ends match again, which closes a misaligned group and gives
the new shift.

The arrays are first split at a few shared ends into short *lanes*, which are processed in lockstep.
"""

import numpy as np

from casework.llm.kernels.arrays import mix64, expand_ranges

_LANE_TOKENS = 64


def find_shared_ends(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask per array of the values in both. Both must increase to the same last value."""
    masks = np.zeros(len(first), bool), np.zeros(len(second), bool)
    positions, shifts, stops = _split_into_lanes(first, second)
    while (active := positions < stops).any():
        positions = positions[active]
        shifts = shifts[active]
        stops = stops[active]
        positions, shifts = _find_next_match(first, second, positions, shifts)
        lengths = _compute_run_lengths(
            first, second, positions, shifts, stops - positions
        )
        masks[0][expand_ranges(positions, lengths)] = masks[1][
            expand_ranges(positions + shifts, lengths)
        ] = True
        positions += lengths
    return masks


def _split_into_lanes(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, shift and stop of each lane."""
    lane_ids = np.arange(len(first) // _LANE_TOKENS)
    # Jitter the split points so that periodic text is not misaligned at all of them.
    first_idx = lane_ids * _LANE_TOKENS + (
        mix64(lane_ids.view(np.uint64)) % _LANE_TOKENS
    ).view(np.int64)
    second_idx = second.searchsorted(first[first_idx])
    is_shared = second[second_idx] == first[first_idx]
    bounds = np.r_[0, first_idx[is_shared] + 1, len(first)]
    return bounds[:-1], np.r_[0, (second_idx - first_idx)[is_shared]], bounds[1:]


def _find_next_match(
    first: np.ndarray, second: np.ndarray, positions: np.ndarray, shifts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position of each lane's next shared end and the shift at that position."""
    first_idx = positions.copy()
    second_idx = positions + shifts
    unmatched = np.arange(len(positions))
    while len(unmatched):
        diffs = first[first_idx[unmatched]] - second[second_idx[unmatched]]
        first_idx[unmatched] += diffs < 0
        second_idx[unmatched] += diffs > 0
        unmatched = unmatched[diffs != 0]
    return first_idx, second_idx - first_idx


def _compute_run_lengths(
    first: np.ndarray,
    second: np.ndarray,
    positions: np.ndarray,
    shifts: np.ndarray,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Count the consecutive matches on each lane's current diagonal, capped at ``max_lengths``.

    Each probe compares every end it would skip, because two misaligned groups can cancel out.
    """
    lengths = np.ones(len(positions), np.int64)
    active = np.arange(len(positions))
    width = 2
    while len(active):
        offsets = lengths[active] + np.arange(width)[:, None]
        probe_idx = positions[active] + offsets
        is_match = first.take(probe_idx, mode="clip") == second.take(
            probe_idx + shifts[active], mode="clip"
        )
        match_counts = np.logical_and.accumulate(
            is_match & (offsets < max_lengths[active])
        ).sum(axis=0)
        lengths[active] += match_counts
        active = active[match_counts == width]
        width = 2 * width
    return lengths
