"""Banded Levenshtein edit distance."""

from collections.abc import Hashable, Sequence

_MIN_BAND_WIDTH = 28


def within_edit_distance(
    first: Sequence[Hashable],
    second: Sequence[Hashable],
    max_edits: int,
    lower_bound: int = 0,
) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_edits``.

    The band width starts from ``lower_bound``, a known minimum distance, and doubles up to
    ``max_edits``. This keeps long but similar sequences cheap to compare.
    """
    shorter, longer = sorted((first, second), key=len)
    band_width = max(lower_bound, len(longer) - len(shorter))
    if band_width > max_edits:
        return False
    band_width = min(band_width + _MIN_BAND_WIDTH, max_edits)
    while not _aligns_within_band(longer, shorter, band_width):
        if band_width == max_edits:
            return False
        band_width = min(2 * band_width, max_edits)
    return True


def _aligns_within_band(
    longer: Sequence[Hashable], shorter: Sequence[Hashable], max_edits: int
) -> bool:
    """Check for an alignment within ``max_edits``, computing only the reachable diagonals.

    The DP matrix is filled column by column. Each column is encoded as two bit vectors of positive
    and negative vertical deltas (Hyyrö, "A Bit-Vector Algorithm for Computing Levenshtein and
    Damerau Edit Distances", 2003). Distance is tracked along the diagonal ending in the last cell.
    """
    distance = len(longer) - len(shorter)
    upper_width = (max_edits - distance) // 2
    lower_width = distance + upper_width
    high_bit = 1 << upper_width + lower_width
    final_diagonal_bit = 1 << lower_width
    band_mask = 2 * high_bit - 1
    vert_pos = band_mask >> upper_width << upper_width
    vert_neg = 0
    match_masks = {}
    for row in range(len(shorter) + lower_width):
        if row < len(longer):
            prev = match_masks.get(longer[row])
            match_masks[longer[row]] = row, (
                prev[1] >> row - prev[0] | high_bit if prev else high_bit
            )
        if row < lower_width:
            continue
        prev = match_masks.get(shorter[row - lower_width])
        matches = prev[1] >> row - prev[0] if prev else 0
        diag_zero = (
            (matches & vert_pos) + vert_pos ^ vert_pos | matches | vert_neg
        ) & band_mask
        if not diag_zero & final_diagonal_bit:
            distance += 1
            if distance > max_edits:
                return False
        horiz_pos = vert_neg | band_mask ^ (diag_zero | vert_pos)
        vert_pos = diag_zero & vert_pos | band_mask ^ (diag_zero >> 1 | horiz_pos)
        vert_neg = diag_zero >> 1 & horiz_pos
    return True
