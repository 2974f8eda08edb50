"""Probabilistic automata inferred from example strings by merging compatible prefix-tree states."""

from __future__ import annotations

from math import log, sqrt

# Characters of one class are equally likely where the class is.
CLASSES = ("0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", "-", "_", "+", "/", "=", ".")
CLASS_OF = {c: k for k, cs in enumerate(CLASSES) for c in cs}
OTHER, END = len(CLASSES), len(CLASSES) + 1


class _State:
    __slots__ = ("ends", "next", "passed")

    def __init__(self):
        self.passed, self.ends, self.next = 0, 0, {}


def _differ(f1: int, n1: int, f2: int, n2: int, bound: float) -> bool:
    """Whether two shares are further apart than chance allows (Hoeffding)."""
    return abs(f1 / n1 - f2 / n2) > bound * (1 / sqrt(n1) + 1 / sqrt(n2))


def _compatible(a: _State, b: _State, bound: float) -> bool:
    todo = [(a, b)]
    while todo:
        a, b = todo.pop()
        if _differ(a.ends, a.passed, b.ends, b.passed, bound):
            return False
        for k in a.next.keys() | b.next.keys():
            x, y = a.next.get(k), b.next.get(k)
            if _differ(x.passed if x else 0, a.passed, y.passed if y else 0, b.passed, bound):
                return False
            if x and y:
                todo.append((x, y))
    return True


def _absorb(a: _State, b: _State) -> None:
    """Add the tree below ``b`` to ``a``."""
    todo = [(a, b)]
    while todo:
        a, b = todo.pop()
        a.passed, a.ends = a.passed + b.passed, a.ends + b.ends
        for k, y in b.next.items():
            if k in a.next:
                todo.append((a.next[k], y))
            else:
                a.next[k] = y


class Automaton:
    """States with the log-probability of each class of characters, and of the end, after them."""

    def __init__(self, examples: list[str], alpha: float = 0.01):
        root, bound = _State(), sqrt(0.5 * log(2 / alpha))
        for text in examples:
            state = root
            state.passed += 1
            for c in text:
                state = state.next.setdefault(CLASS_OF.get(c, OTHER), _State())
                state.passed += 1
            state.ends += 1
        # Settled states have no compatible pair; the states after them are merged into one or settle themselves.
        settled, number = [root], {id(root): 0}
        waiting = [(root, k) for k in sorted(root.next)]
        while waiting:
            waiting.sort(key=lambda x: x[0].next[x[1]].passed)
            parent, k = waiting.pop()
            state = parent.next[k]
            same = next((s for s in settled if _compatible(s, state, bound)), None) if id(state) not in number else state
            if same is None:
                number[id(state)] = len(settled)
                settled.append(state)
                waiting += [(state, j) for j in sorted(state.next)]
            elif same is not state:
                parent.next[k] = same
                _absorb(same, state)
                waiting = [(s, j) for s in settled for j in sorted(s.next) if id(s.next[j]) not in number]
        self.next = [{k: number[id(y)] for k, y in s.next.items()} for s in settled]
        self.logs = self._logs(examples)

    def _logs(self, examples: list[str]) -> list[list[float]]:
        """Smoothed log-probabilities from one more walk of the examples through the merged states."""
        counts = [[0.1] * (END + 1) for _ in self.next]
        for text in examples:
            state = 0
            for k in (CLASS_OF.get(c, OTHER) for c in text):
                counts[state][k] += 1
                state = self.next[state].get(k, 0)
            counts[state][END] += 1
        sizes = [*map(len, CLASSES), 100, 1]
        return [[log(n / sum(row) / size) for n, size in zip(row, sizes)] for row in counts]

    def score(self, text: str) -> float:
        """Mean log-probability of the characters and the end."""
        state, total = 0, 0.0
        for k in (CLASS_OF.get(c, OTHER) for c in text):
            total += self.logs[state][k]
            state = self.next[state].get(k, 0)
        return (total + self.logs[state][END]) / (len(text) + 1)
