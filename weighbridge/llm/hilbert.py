"""The Hilbert curve: an ordering of grid cells in which consecutive cells are adjacent."""

import numpy as np

INDEX_BITS = 63


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates below ``2 ** bits``, in any number of dimensions.

    Uses the method of Skilling, "Programming the Hilbert curve", 2004, vectorized over all rows.
    """
    if cells.shape[1] * bits > INDEX_BITS:
        raise ValueError(
            f"{cells.shape[1]} dimensions of {bits} bits do not fit into a 64-bit integer"
        )
    axes = np.array(cells.T, np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        lower_bits = (1 << level) - 1
        for axis in axes:
            invert_mask = (axis >> level & 1) * lower_bits
            swap_mask = (axes[0] ^ axis) & lower_bits & ~invert_mask
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    index = np.zeros(len(cells), np.int64)
    digit = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            digit ^= axis >> level & 1
            index = index << 1 | digit
    return index
