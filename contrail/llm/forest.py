"""Groups of linked rows inside one task, with only the links that join two groups."""

from __future__ import annotations

import numpy as np


class Forest:
    """Groups of the rows 0 to ``size - 1``, joined by links."""

    def __init__(self, size: int) -> None:
        self._group = np.arange(size)
        self._edges: list[tuple[int, int]] = []

    def same(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether rows are in one group already."""
        return self._group[a] == self._group[b]

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join the groups of the linked rows ``a[i]`` and ``b[i]``."""
        while True:
            x, y = self._group[a], self._group[b]
            low, high = np.minimum(x, y), np.maximum(x, y)
            apart = np.nonzero(low != high)[0]
            if not len(apart):
                return
            # Each group joins the smallest one that it has a link with.
            order = apart[np.lexsort((low[apart], high[apart]))]
            groups, first = np.unique(high[order], return_index=True)
            chosen = order[first]
            self._edges += zip(a[chosen].tolist(), b[chosen].tolist())
            target = np.arange(len(self._group))
            target[groups] = low[chosen]
            while not np.array_equal(target, target[target]):
                target = target[target]
            self._group = target[self._group]

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """The links that joined two groups, fewer than there are rows."""
        found = np.array(self._edges, np.int64).reshape(-1, 2)
        return found[:, 0], found[:, 1]
