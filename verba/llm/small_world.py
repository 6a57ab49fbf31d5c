"""Hierarchical navigable small-world graph over unit vectors, built and searched for many vectors at once."""

from __future__ import annotations

import numpy as np

NEIGHBOURS = 12
BATCH = 512
BUILD_BEAM = 32


class SmallWorld:
    """Links between near vectors on levels of falling size; the lowest level holds every vector.

    `links[l]` has a row for each vector of level l (numbered by `members[l]`
    and found by `places[l]`): up to twice `neighbours` places, -1 where free.
    """

    def __init__(self, units: np.ndarray, neighbours: int = NEIGHBOURS, seed: int = 11):
        self.units = np.ascontiguousarray(units, np.float32)
        self.width = 2 * neighbours
        count = len(units)
        order = np.random.default_rng(seed)
        heights = (-np.log(1 - order.random(count)) / np.log(neighbours)).astype(int)
        self.links, self.members = [], []
        for level in range(max(1, heights.max(initial=0) + 1)):
            members = np.flatnonzero(heights >= level)
            if level and len(members) < self.width:
                break
            self.members.append(members)
            self.links.append(np.full((count, self.width), -1, np.int32))
        self.neighbours = neighbours
        for level in reversed(range(len(self.members))):
            self._build(level)

    def packed(self) -> tuple[bytes, bytes]:
        """Links and members of all levels as bytes, to send the graph to other tasks."""
        sizes = [[len(members), *members] for members in self.members]
        return np.stack(self.links).astype("<i4").tobytes(), np.concatenate(sizes).astype("<i8").tobytes()

    @classmethod
    def restore(cls, units: np.ndarray, links: bytes, members: bytes) -> SmallWorld:
        """The graph over `units` that `packed` gave."""
        graph = cls.__new__(cls)
        graph.units, graph.members = np.ascontiguousarray(units, np.float32), []
        rest = np.frombuffer(members, "<i8")
        while len(rest):
            graph.members.append(rest[1 : 1 + rest[0]])
            rest = rest[1 + rest[0] :]
        graph.links = list(np.frombuffer(links, "<i4").reshape(len(graph.members), len(units), -1))
        return graph

    def _build(self, level: int) -> None:
        """Add the members of a level in batches no larger than what it already holds."""
        members, done = self.members[level], 0
        while done < len(members):
            batch = members[done : done + min(BATCH, max(self.width, done))]
            near = self.units[batch] @ self.units[batch].T
            np.fill_diagonal(near, -2)
            few = min(self.neighbours, len(batch))
            closest = np.argpartition(-near, few - 1, axis=1)[:, :few]
            found, scores = batch[closest], np.take_along_axis(near, closest, axis=1)
            if done:
                # The first members of a level are a fair sample of it, and serve as its entries.
                start = self._enter(self.units[batch], level, members[:1])
                ids, sims = self._beam(self.units[batch], level, start, BUILD_BEAM)
                found, scores = np.hstack((found, ids)), np.hstack((scores, sims))
            chosen = self._spread(found, np.where(found >= 0, scores, -2), self.neighbours)
            self.links[level][batch, : self.neighbours] = chosen
            self._link_back(level, batch, chosen)
            done += len(batch)

    def _spread(self, ids: np.ndarray, scores: np.ndarray, keep: int) -> np.ndarray:
        """Up to `keep` of each row's ids, nearest first, leaving out those nearer to one already chosen.

        Links therefore lead out of dense groups instead of staying in them.
        Free places take the nearest of those left out.
        """
        order = np.argsort(-scores, axis=1, kind="stable")
        ids, scores = np.take_along_axis(ids, order, axis=1), np.take_along_axis(scores, order, axis=1)
        vectors = self.units[ids]
        between = np.matmul(vectors, vectors.transpose(0, 2, 1))
        real = scores > -2
        taken, shade = np.zeros(ids.shape, bool), np.full(ids.shape, -2, np.float32)
        for place in range(ids.shape[1]):
            pick = real[:, place] & (shade[:, place] < scores[:, place]) & (taken.sum(axis=1) < keep)
            taken[pick, place] = True
            shade[pick] = np.maximum(shade[pick], between[pick, place])
        repeated = shade > 1 - 1e-6
        rank = np.where(taken, 0, np.where(real & ~repeated, 1, 2))
        first = np.argsort(rank, axis=1, kind="stable")[:, :keep]
        return np.where(np.take_along_axis(rank, first, axis=1) < 2, np.take_along_axis(ids, first, axis=1), -1)

    def _link_back(self, level: int, batch: np.ndarray, chosen: np.ndarray) -> None:
        """Give chosen vectors a link back, and choose anew among the links of those that have too many."""
        links = self.links[level]
        ends, starts = chosen.ravel(), np.repeat(batch, chosen.shape[1])
        ends, starts = ends[ends >= 0], starts[ends >= 0]
        near = (self.units[ends] * self.units[starts]).sum(axis=1)
        order = np.lexsort((-near, ends))
        ends, starts = ends[order], starts[order]
        begins = np.flatnonzero(np.concatenate(([True], ends[1:] != ends[:-1])))
        rank = np.arange(len(ends)) - np.repeat(begins, np.diff(np.append(begins, len(ends))))
        targets, at = np.unique(ends, return_inverse=True)
        extra = np.full((len(targets), self.width), -1)
        fits = rank < self.width
        extra[at[fits], rank[fits]] = starts[fits]
        every = np.hstack((links[targets], extra))
        full = (every >= 0).sum(axis=1) > self.width
        roomy = np.argsort(every[~full] < 0, axis=1, kind="stable")[:, : self.width]
        links[targets[~full]] = np.take_along_axis(every[~full], roomy, axis=1)
        if full.any():
            ids = every[full]
            scores = np.matmul(self.units[ids], self.units[targets[full]][:, :, None])[:, :, 0]
            links[targets[full]] = self._spread(ids, np.where(ids >= 0, scores, -2), self.width)

    def _enter(self, asked: np.ndarray, level: int, entry: np.ndarray) -> np.ndarray:
        """Where to begin on a level: the nearest vector found on the levels above, or `entry` on the highest."""
        top = len(self.members) - 1
        start = np.broadcast_to(self.members[top][:1] if level < top else entry, (len(asked), 1))
        for above in range(top, level, -1):
            start = self._beam(asked, above, start, 8)[0][:, :4 if above == level + 1 else 1]
        return start

    def _beam(self, asked: np.ndarray, level: int, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The `width` nearest vectors that following links finds for each row of `asked`, nearest first."""
        links, rows = self.links[level], np.arange(len(asked))
        met = np.zeros((len(asked), len(self.units)), bool)
        ids = np.full((len(asked), width), -1)
        scores = np.full((len(asked), width), -2, np.float32)
        open_ = np.zeros((len(asked), width), bool)
        first = start[:, :width]
        ids[:, : first.shape[1]], open_[:, : first.shape[1]] = first, first >= 0
        scores[:, : first.shape[1]] = np.where(first >= 0, np.matmul(self.units[first], asked[:, :, None])[:, :, 0], -2)
        met[rows[:, None], np.where(first >= 0, first, first[:, :1])] = True
        while len(rows := np.flatnonzero(open_.any(axis=1))):
            best = np.argmax(np.where(open_[rows], scores[rows], -3), axis=1)
            open_[rows, best] = False
            nearby = links[ids[rows, best]]
            fresh = (nearby >= 0) & ~met[rows[:, None], nearby]
            met[rows[:, None], np.where(fresh, nearby, ids[rows, best][:, None])] = True
            near = np.where(fresh, np.matmul(self.units[nearby], asked[rows][:, :, None])[:, :, 0], -2)
            every = np.hstack((scores[rows], near))
            keep = np.argpartition(-every, width - 1, axis=1)[:, :width]
            scores[rows] = np.take_along_axis(every, keep, axis=1)
            ids[rows] = np.take_along_axis(np.hstack((ids[rows], np.where(fresh, nearby, -1))), keep, axis=1)
            open_[rows] = np.take_along_axis(np.hstack((open_[rows], fresh)), keep, axis=1)
        order = np.argsort(-scores, axis=1)
        return np.take_along_axis(ids, order, axis=1), np.take_along_axis(scores, order, axis=1)

    def search(self, asked: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Places (-1: none) and approximate cosines of the `width` nearest vectors found, nearest first."""
        asked = np.ascontiguousarray(asked, np.float32)
        found = []
        for at in range(0, len(asked), BATCH):
            part = asked[at : at + BATCH]
            found.append(self._beam(part, 0, self._enter(part, 0, self.members[0][:1]), width))
        return np.concatenate([ids for ids, _ in found]), np.concatenate([scores for _, scores in found])
