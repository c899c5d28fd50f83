"""Links within bounded blocks of items, reduced to counts and groups.

A task that compares two blocks never returns the pairs it finds: each item gets the number
of its partners and the smallest item of its connected group in the block, which is all that
counting links and joining groups across blocks needs.
"""

from __future__ import annotations

import numpy as np


def linked_groups(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group number of each row and each column of a boolean matrix of links (-1: no link).

    Groups grow breadth first, a whole frontier at a time.
    """
    rows, cols = np.full(linked.shape[0], -1), np.full(linked.shape[1], -1)
    for start in np.flatnonzero(linked.any(axis=1)):
        if rows[start] >= 0:
            continue
        front = np.array([start])
        rows[start] = start
        while len(front):
            new_cols = np.flatnonzero(linked[front].any(axis=0) & (cols < 0))
            cols[new_cols] = start
            front = np.flatnonzero(linked[:, new_cols].any(axis=1) & (rows < 0)) if len(new_cols) else new_cols
            rows[front] = start
    return rows, cols


def smallest_of_group(groups: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each item the smallest id in its group; items without a group keep their own."""
    out = ids.copy()
    has = groups >= 0
    if has.any():
        _, place = np.unique(groups[has], return_inverse=True)
        low = np.full(place.max() + 1, np.iinfo("int64").max)
        np.minimum.at(low, place, ids[has])
        out[has] = low[place]
    return out
