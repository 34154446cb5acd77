"""Joining linked rows within one task."""

import numpy as np


def roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` places the smallest one reachable by the links ``a[i]``-``b[i]``, itself included."""
    root = np.arange(count)
    while len(a):
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b):
            np.minimum.at(new, side, low)
            np.minimum.at(new, root[side], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    return root
