"""Periodic runs of a word sequence, found through a suffix automaton.

The states of a suffix automaton form a tree by their suffix links: the way
from the root to the state of a prefix passes all suffixes of that prefix,
short ones first. Words are appended one at a time. Each step colours the way
of the new prefix with its end position, so every state knows where its words
last ended. The states of one colour lie on one path, held as a splay tree;
`access` walks the few paths that the new way takes over.

Taking over a path of colour `j` at end `i` says that the longest common
suffix of both prefixes has the length of the deepest state taken. If that is
at least `i - j`, the text there repeats with period `i - j`: a square, which
reaches back as far as the suffix does. Where the next word breaks the period,
it is the end of a maximal run. Shorter periods take their states first, so
the period found is always the smallest one.
"""

from __future__ import annotations

from collections.abc import Sequence


def _automaton(words: Sequence[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix link and longest word of each state (1 is the root), and the state of each prefix."""
    moves: list[dict[int, int]] = [{}, {}]
    link, longest, prefixes = [0, 0], [0, 0], []
    last = 1
    for word in words:
        state = len(link)
        moves.append({})
        longest.append(longest[last] + 1)
        link.append(1)
        while last and word not in moves[last]:
            moves[last][word] = state
            last = link[last]
        if last:
            after = moves[last][word]
            if longest[after] == longest[last] + 1:
                link[state] = after
            else:
                copy = len(link)
                moves.append(moves[after].copy())
                longest.append(longest[last] + 1)
                link.append(link[after])
                link[after] = link[state] = copy
                while last and moves[last].get(word) == after:
                    moves[last][word] = copy
                    last = link[last]
        prefixes.append(state)
        last = state
    return link, longest, prefixes


class _ColouredPaths:
    """Paths of equal colour in a tree, each a splay tree ordered by depth.

    `above` is the parent within a splay tree, or else the tree's parent of
    the path's top. `colour` counts only at the root of a splay tree.
    """

    def __init__(self, parents: list[int]):
        self.above = parents.copy()
        self.upper = [0] * len(parents)
        self.lower = [0] * len(parents)
        self.colour = [-1] * len(parents)

    def _lift(self, node: int) -> None:
        """Make `node` the root of its splay tree."""
        above, upper, lower = self.above, self.upper, self.lower
        parent = above[node]
        while parent and (upper[parent] == node or lower[parent] == node):
            grand = above[parent]
            if grand and (upper[grand] == parent or lower[grand] == parent):
                same_side = (upper[grand] == parent) == (upper[parent] == node)
                self._rotate(parent if same_side else node)
            self._rotate(node)
            parent = above[node]

    def _rotate(self, node: int) -> None:
        """Swap `node` with its parent in the splay tree, keeping the order by depth."""
        above, upper, lower = self.above, self.upper, self.lower
        parent = above[node]
        grand = above[parent]
        if upper[parent] == node:
            moved = upper[parent] = lower[node]
            lower[node] = parent
        else:
            moved = lower[parent] = upper[node]
            upper[node] = parent
        if moved:
            above[moved] = parent
        if grand and upper[grand] == parent:
            upper[grand] = node
        elif grand and lower[grand] == parent:
            lower[grand] = node
        else:
            self.colour[node] = self.colour[parent]
        above[parent], above[node] = node, grand

    def access(self, node: int, colour: int) -> list[tuple[int, int]]:
        """Colour the way from the root to `node`; return the deepest state and colour of each path it takes over."""
        taken, below = [], 0
        while node:
            self._lift(node)
            old = self.colour[node]
            if old >= 0:
                taken.append((node, old))
            cut = self.lower[node]
            if cut:
                self.colour[cut] = old
            self.lower[node] = below
            below, node = node, self.above[node]
        self.colour[below] = colour
        return taken


def periodic_runs(words: Sequence[int], periods: int, least: int) -> list[tuple[int, int, int]]:
    """Maximal runs of at least `periods` smallest periods and `least` words: start, length, period."""
    link, longest, prefixes = _automaton(words)
    paths = _ColouredPaths(link)
    runs, n = [], len(words)
    for end, state in enumerate(prefixes):
        for node, before in paths.access(state, end):
            period = end - before
            length = longest[node] + period
            if length >= periods * period and length >= least and (end + 1 == n or words[end + 1] != words[end + 1 - period]):
                runs.append((end + 1 - length, length, period))
    return runs
