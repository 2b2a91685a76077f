"""Hilbert curve indexing in any number of dimensions, using Skilling's algorithm (2004)."""

import numpy as np


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Encode each row of coordinates in ``[0, 2**bits)`` as a byte key that sorts in Hilbert order.

    Rows with consecutive Hilbert indices differ by one step in one dimension.
    """
    axes = coords.T.astype(np.uint32, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = np.uint32(2**level - 1)
        for axis in axes:
            is_bit_set = axis >> level & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes)
    last_axis = axes[-1].copy()
    for level in range(1, bits):
        axes ^= last_axis >> level
    bit_planes = [axes >> level & 1 == 1 for level in reversed(range(bits))]
    return np.packbits(np.concatenate(bit_planes).T, axis=1)
