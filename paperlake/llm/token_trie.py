"""A prefix tree over ordered token sets, searched by overlap."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class Node:
    """Tokens that all sets below share next, the sets that end here, and the branches."""

    tokens: np.ndarray
    ends: list[int]
    longest: int
    smallest: int
    all_joined: bool
    branches: list[Node] = field(default_factory=list)


class TokenTrie:
    """Sets of increasing token numbers, with what a search needs to skip branches.

    ``sizes`` may exceed the stored tokens (tokens that no other set holds can
    be left out). ``joined`` marks sets known to belong to one class: once a
    search has found one of them, branches with only such sets are skipped.
    """

    def __init__(self, sets: list[np.ndarray], sizes: list[int], joined: list[bool]):
        self.sets, self.sizes, self.joined = sets, sizes, joined
        order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
        self.root = self._node(order, 0)

    def _node(self, order: list[int], depth: int) -> Node:
        first, last = self.sets[order[0]], self.sets[order[-1]]
        n = min(len(first), len(last))
        differ = np.flatnonzero(first[depth:n] != last[depth:n])
        stop = depth + int(differ[0]) if len(differ) else n
        node = Node(
            first[depth:stop],
            [i for i in order if len(self.sets[i]) == stop],
            max(len(self.sets[i]) for i in order) - stop,
            min(self.sizes[i] for i in order),
            all(self.joined[i] for i in order),
        )
        rest = [i for i in order if len(self.sets[i]) > stop]
        start = 0
        for k in range(1, len(rest) + 1):
            if k == len(rest) or self.sets[rest[k]][stop] != self.sets[rest[start]][stop]:
                node.branches.append(self._node(rest[start:k], stop))
                start = k
        return node

    def links(self, tokens: np.ndarray, size: int, percent: int, held: np.ndarray) -> list[int]:
        """Sets whose Jaccard similarity with the query is at least ``percent``.

        ``held`` is a scratch array of flags, one per token number, all false.
        The overlap of a shared path is counted once. A branch is left when even
        all tokens still to come, on either side, could not reach the limit.
        """
        held[tokens] = True
        found, met = [], False
        stack = [(self.root, 0)]
        while stack:
            node, overlap = stack.pop()
            if met and node.all_joined:
                continue
            overlap += int(np.count_nonzero(held[node.tokens]))
            for i in node.ends:
                if 100 * overlap >= percent * (size + self.sizes[i] - overlap) and not (met and self.joined[i]):
                    found.append(i)
                    met |= self.joined[i]
            to_come = len(tokens) - int(np.searchsorted(tokens, node.tokens[-1], "right")) if len(node.tokens) else len(tokens) - overlap
            most = overlap + min(to_come, node.longest)
            if 100 * most >= percent * (size + node.smallest - most):
                stack.extend((branch, overlap) for branch in node.branches)
        held[tokens] = False
        return found
