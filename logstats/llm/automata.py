"""Probabilistic finite automata learnt from example strings by merging states.

The examples form a prefix tree.  Its states are visited from the root; each
merges into the first known state whose ending and next characters are as
frequent as far as the counts can tell (Hoeffding's bound), and becomes a
known state itself if there is none.
"""

from __future__ import annotations

from heapq import heappop, heappush
from math import inf, log, sqrt

#: Chance to tell two equal states apart; smallest chance of a character that a state never saw.
DOUBT, UNSEEN = 0.01, 1e-3


class _State:
    __slots__ = ("ends", "next", "seen")

    def __init__(self):
        self.seen, self.ends, self.next = 0, 0, {}


def _alike(a: _State, b: _State) -> bool:
    """Whether two states, and those that follow both, agree in their frequencies."""
    pairs = [(a, b)]
    while pairs:
        a, b = pairs.pop()
        most = sqrt(log(2 / DOUBT) / 2) * (1 / sqrt(a.seen) + 1 / sqrt(b.seen))
        if most >= 1:
            continue  # too few examples to tell, here and further on
        if abs(a.ends / a.seen - b.ends / b.seen) > most:
            return False
        for c in a.next.keys() | b.next.keys():
            x, y = a.next.get(c), b.next.get(c)
            if abs((x[0] if x else 0) / a.seen - (y[0] if y else 0) / b.seen) > most:
                return False
            if x and y and x[1] is not y[1]:
                pairs.append((x[1], y[1]))
    return True


def _fold(into: _State, tree: _State) -> list[_State]:
    """Add the counts of a part of the prefix tree to a state and those that follow it.

    Returns the states that took over followers from the tree.
    """
    pairs, grown = [(into, tree)], []
    while pairs:
        into, tree = pairs.pop()
        into.seen += tree.seen
        into.ends += tree.ends
        for c, (n, follower) in tree.next.items():
            if c in into.next:
                m, known = into.next[c]
                into.next[c] = (m + n, known)
                pairs.append((known, follower))
            else:
                into.next[c] = (n, follower)
                grown.append(into)
    return grown


class Automaton:
    """Learns from ``examples``; ``score`` says how likely a string is among them."""

    def __init__(self, examples: list[str]):
        root = _State()
        for text in examples:
            at = root
            at.seen += 1
            for c in text:
                n, follower = at.next.get(c) or (0, _State())
                at.next[c] = (n + 1, follower)
                at = follower
                at.seen += 1
            at.ends += 1
        known, number, waiting = [root], {id(root): 0}, [0]
        while waiting:
            state = known[heappop(waiting)]
            for c in sorted(state.next):
                n, follower = state.next[c]
                if id(follower) in number:
                    continue
                same = next((k for k in known if _alike(k, follower)), None)
                if same is None:
                    number[id(follower)] = len(known)
                    heappush(waiting, len(known))
                    known.append(follower)
                else:
                    state.next[c] = (n, same)
                    for grown in _fold(same, follower):
                        if id(grown) in number:
                            heappush(waiting, number[id(grown)])
        #: Per state: the log chance to end, and per character its log chance and the state after it.
        self.states = [(log(max(s.ends / max(s.seen, 1), UNSEEN)),
                        {c: (log(n / s.seen), number[id(f)]) for c, (n, f) in s.next.items()}) for s in known]

    def score(self, text: str, least: float = -inf) -> float:
        """Mean log chance of the characters of ``text`` and of its end there; unseen characters leave the state as it is.

        Minus infinity as soon as it's sure to be below ``least``: chances only lower the sum.
        """
        at, total, unseen = 0, 0.0, log(UNSEEN)
        lowest = least * (len(text) + 1) - 1e-6  # rounding must not count
        for c in text:
            if step := self.states[at][1].get(c):
                total += step[0]
                at = step[1]
            else:
                total += unseen
            if total < lowest:
                return -inf
        return (total + self.states[at][0]) / (len(text) + 1)
