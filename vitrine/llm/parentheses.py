"""Ordered trees as balanced parentheses, with matching by blocks of running minima."""

from __future__ import annotations

import numpy as np

BLOCK = 64


class Parentheses:
    """A tree in preorder: every node is an opening parenthesis, and closes after its subtree.

    The excess at a place is the number of nodes open after it.  A node closes where the
    excess first falls below its own, so a tree of minima over blocks of places finds the
    block, and a few places in it are looked at one by one - for all nodes at once.
    """

    def __init__(self, opening: np.ndarray):
        """``opening``: for every place whether a node opens there, or else one closes."""
        self.open = np.flatnonzero(opening)
        self._excess = np.cumsum(np.where(opening, 1, -1))
        blocks = -(-len(opening) // BLOCK)
        self._leaves = 1 << max(blocks - 1, 0).bit_length()
        padded = np.full(self._leaves * BLOCK, np.iinfo(np.int64).max)
        padded[:len(opening)] = self._excess
        level = padded.reshape(-1, BLOCK).min(axis=1)
        self._minima = np.concatenate([[0], *self._levels(level)])
        self.close = self._find_close()
        #: Node i's subtree is the nodes from i up to ``end[i]``, the end excluded.
        self.end = np.arange(len(self.open)) + (self.close - self.open + 1) // 2

    @staticmethod
    def _levels(level: np.ndarray) -> list[np.ndarray]:
        """Minima of 1, 2, 4, ... parts: the children of entry i are the entries 2i and 2i + 1."""
        levels = [level]
        while len(levels[0]) > 1:
            levels.insert(0, levels[0].reshape(-1, 2).min(axis=1))
        return levels

    def _scan(self, close: np.ndarray, nodes: np.ndarray, at: np.ndarray, below: np.ndarray) -> np.ndarray:
        """Look for each node's close from ``at`` to the end of its block; returns those without."""
        without = []
        last = np.minimum(at // BLOCK * BLOCK + BLOCK, len(self._excess))
        while len(nodes):
            over = at == last
            without.append(nodes[over])
            nodes, at, last = nodes[~over], at[~over], last[~over]
            found = self._excess[at] == below[nodes]
            close[nodes[found]] = at[found]
            nodes, at, last = nodes[~found], at[~found] + 1, last[~found]
        return np.concatenate(without) if without else nodes

    def _find_close(self) -> np.ndarray:
        close = np.zeros(len(self.open), np.int64)
        below = self._excess[self.open] - 1
        every = np.arange(len(self.open))
        inside = self.open % BLOCK != BLOCK - 1
        far = np.concatenate([every[~inside],
                              self._scan(close, every[inside], self.open[inside] + 1, below)])
        entry = self._leaves + self.open[far] // BLOCK
        climbing = np.ones(len(far), bool)
        while climbing.any():  # up, until a part to the right falls low enough
            right = climbing & (entry % 2 == 0)
            right[right] = self._minima[entry[right] + 1] <= below[far[right]]
            entry[right] += 1
            climbing &= ~right
            entry[climbing] //= 2
        while (upper := entry < self._leaves).any():  # down, to its first such block
            entry[upper] *= 2
            entry[upper] += self._minima[entry[upper]] > below[far[upper]]
        self._scan(close, far, (entry - self._leaves) * BLOCK, below)
        return close

    def is_leaf(self) -> np.ndarray:
        """For every node whether it closes right after it opens."""
        return self.close == self.open + 1

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum of the nodes' values over each node's subtree, itself included."""
        upto = np.concatenate([[0], np.cumsum(values)])
        return upto[self.end] - upto[:-1]
