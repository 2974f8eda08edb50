"""A hierarchical navigable small-world graph over unit vectors, built and searched in numpy batches."""

from __future__ import annotations

import numpy as np

BATCH = 256


class SmallWorld:
    """Layers of neighbour lists; each layer holds about 1 / ``links`` of the nodes below it, and always the first ones."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors, self.layers = vectors, layers

    @classmethod
    def built(cls, vectors: np.ndarray, links: int = 16, width: int = 48) -> "SmallWorld":
        """Insert all ``vectors``, which must stand in random order."""
        graph, size, sizes = cls(vectors, []), len(vectors), []
        while size:
            sizes.append(size)
            size //= links
        for depth, size in reversed(list(enumerate(sizes))):
            graph.layers.append(np.full((size, links if depth else 2 * links), -1, dtype=np.int32))
            for start in range(0, size, BATCH):
                graph._insert(np.arange(start, min(start + BATCH, size)), width)
        return graph

    def _similar(self, ids: np.ndarray, q: np.ndarray) -> np.ndarray:
        """Similarity of each row's ``ids`` to the row's vector."""
        return (self.vectors[ids] @ q[:, :, None])[:, :, 0]

    def _insert(self, new: np.ndarray, width: int) -> None:
        near, q, there = self.layers[-1], self.vectors[new], int(new[0])
        similar = q @ q.T
        np.fill_diagonal(similar, -np.inf)
        order = np.argsort(-similar, axis=1)[:, :width]
        ids, sims = new[order], np.take_along_axis(similar, order, 1)
        if there:
            old, old_sims = self._beam(near[:there], q, self._entry(q, there), min(width, there))
            ids, sims = np.concatenate((ids, old), 1), np.concatenate((sims, old_sims), 1)
        near[new] = self._spread(q, ids, sims, near.shape[1] // 2)
        # Links back: each target keeps a spread choice of its old and new neighbours.
        source, target = np.repeat(new, near.shape[1]), near[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        by = np.argsort(target, kind="stable")
        source, (target, first, count) = source[by], np.unique(target[by], return_index=True, return_counts=True)
        for start in range(0, len(target), BATCH):
            part = slice(start, start + BATCH)
            extra = np.full((len(target[part]), int(count[part].max())), -1)
            for row, (f, c) in enumerate(zip(first[part].tolist(), count[part].tolist())):
                extra[row, :c] = source[f : f + c]
            known = near[target[part]]
            extra[(extra[:, :, None] == known[:, None, :]).any(2)] = -1
            ids = np.concatenate((known, extra), 1)
            sims = np.where(ids >= 0, self._similar(ids, self.vectors[target[part]]), -np.inf)
            near[target[part]] = self._spread(self.vectors[target[part]], ids, sims, near.shape[1])

    def _spread(self, q: np.ndarray, ids: np.ndarray, sims: np.ndarray, most: int) -> np.ndarray:
        """Up to ``most`` of each row's ``ids``: first those closer to the row's vector than to any chosen one, then the closest."""
        order = np.argsort(-sims, axis=1, kind="stable")
        ids, sims = np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)
        ids, sims = ids[:, : 3 * most], sims[:, : 3 * most]
        of = self.vectors[ids]
        between = of @ of.transpose(0, 2, 1)
        chosen, closest = np.zeros(ids.shape, dtype=bool), np.full(ids.shape, -np.inf, dtype=np.float32)
        for k in range(ids.shape[1]):
            take = (sims[:, k] > closest[:, k]) & (chosen.sum(1) < most) & (sims[:, k] > -np.inf)
            chosen[:, k] = take
            closest[take] = np.maximum(closest[take], between[take, k])
        rank = np.where(sims > -np.inf, np.arange(ids.shape[1]) + np.where(chosen, 0, ids.shape[1]), 1 << 20)
        best = np.argsort(rank, axis=1)[:, :most]
        out = np.where(np.take_along_axis(rank, best, 1) < 1 << 20, np.take_along_axis(ids, best, 1), -1)
        return np.pad(out, ((0, 0), (0, self.layers[-1].shape[1] - out.shape[1])), constant_values=-1)

    def _entry(self, q: np.ndarray, there: int) -> np.ndarray:
        """A close node for each vector, found from the top layer down (the last layer left out)."""
        at = np.zeros((len(q), 1), dtype=np.int64)
        for near in self.layers[:-1]:
            at = self._beam(near, q, at, min(4, len(near)))[0][:, :1]
        return np.where(at < there, at, 0)

    def _beam(self, near: np.ndarray, q: np.ndarray, start: np.ndarray, width: int, steps: int = 4) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` most similar nodes that a search from ``start`` finds in one layer, best first."""
        rows, ids = np.arange(len(q)), np.zeros((len(q), width), dtype=np.int64)
        sims, unread = np.full(ids.shape, -np.inf, dtype=np.float32), np.zeros(ids.shape, dtype=bool)
        seen = np.zeros((len(q), len(near) + 1), dtype=bool)
        seen[:, -1] = True  # where -1 points
        ids[:, :1], unread[:, 0] = start, True
        sims[:, 0] = np.einsum("ad,ad->a", self.vectors[start[:, 0]], q)
        seen[rows, start[:, 0]] = True
        while len(rows):
            found = []
            for _ in range(min(steps, width)):
                best = np.where(unread[rows], sims[rows], -np.inf).argmax(1)
                there = unread[rows, best]
                unread[rows, best] = False
                next_ = np.where(there[:, None], near[ids[rows, best]], -1)
                next_[seen[rows[:, None], next_]] = -1
                seen[rows[:, None], next_] = True
                found.append(next_)
            found = np.concatenate(found, 1)
            new = np.where(found >= 0, self._similar(found, q[rows]), -np.inf)
            every = np.concatenate((sims[rows], new), 1)
            top = np.argpartition(-every, width - 1, axis=1)[:, :width]
            sims[rows] = np.take_along_axis(every, top, 1)
            ids[rows] = np.take_along_axis(np.concatenate((ids[rows], found), 1), top, 1)
            unread[rows] = np.take_along_axis(np.concatenate((unread[rows], found >= 0), 1), top, 1)
            rows = rows[unread[rows].any(1)]
        order = np.argsort(-sims, axis=1)
        return np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)

    def within(self, q: np.ndarray, least: float, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs ``(row of q, node)`` with a similarity of ``least`` or more.

        A beam of ``width`` finds the way; from its hits the search goes on
        through neighbours that are hits too, however many there are.
        """
        near, size, pairs = self.layers[-1], len(self.vectors), [(np.zeros(0, np.int64),) * 2]
        for start in range(0, len(q), BATCH):
            part = q[start : start + BATCH]
            ids, sims = self._beam(near, part, self._entry(part, size), min(width, size))
            hit = sims >= least
            row, node = np.repeat(np.arange(len(part)), hit.sum(1)), ids[hit]
            seen = np.zeros(len(part) * size, dtype=bool)
            seen[row * size + node] = True
            while len(row):
                pairs.append((row + start, node))
                more = []
                for k in range(0, len(row), 4096):
                    next_ = near[node[k : k + 4096]]
                    key = (row[k : k + 4096, None] * size + next_)[next_ >= 0]
                    key = np.unique(key[~seen[key]])
                    seen[key] = True
                    a, b = key // size, key % size
                    more.append(key[np.einsum("ad,ad->a", part[a], self.vectors[b]) >= least])
                key = np.concatenate(more)
                row, node = key // size, key % size
        return np.concatenate([p[0] for p in pairs]), np.concatenate([p[1] for p in pairs])
