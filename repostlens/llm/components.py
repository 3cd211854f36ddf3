"""Links inside one block of rows.

Tasks report them as stars (member, root), so their output never exceeds the rows
they read; connected components then join the stars of all blocks.
"""

from __future__ import annotations

import numpy as np


class Forest:
    """Union-find over positions 0..n-1; the root of a set is its smallest position."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def roots(self, members: np.ndarray | None = None) -> np.ndarray:
        """Root of each of ``members`` (default: of every position)."""
        found = self.parent if members is None else self.parent[members]
        while True:
            above = self.parent[found]
            if np.array_equal(above, found):
                return found
            found = above

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Join the sets of ``left[i]`` and ``right[i]`` for every i."""
        while len(left):
            left, right = self.roots(left), self.roots(right)
            apart = left != right
            left, right = left[apart], right[apart]
            np.minimum.at(self.parent, np.maximum(left, right), np.minimum(left, right))
