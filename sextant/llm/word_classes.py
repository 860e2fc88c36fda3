"""Exchange clustering: put items into classes so that a class predicts the
next class as well as it can (Brown's criterion)."""

from __future__ import annotations

import numpy as np


def _plogp(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_classes(follows: np.ndarray, classes: int, rounds: int = 10) -> np.ndarray:
    """The class of each item.  ``follows[a, b]`` counts b right after a.

    Starting from classes by frequency, every item in turn moves to the class
    that most raises the likelihood of the class sequence, until none moves.
    """
    n = len(follows)
    follows = follows.astype(float)
    total = follows.sum(axis=0) + follows.sum(axis=1)
    of = np.empty(n, dtype=np.int64)
    of[np.argsort(-total, kind="stable")] = np.arange(n) % classes
    member = np.zeros((n, classes))
    member[np.arange(n), of] = 1
    pair = member.T @ follows @ member
    for _ in range(rounds):
        moved = 0
        for w in np.argsort(-total, kind="stable"):
            if not total[w]:
                continue
            right, left, twice = follows[w] @ member, member.T @ follows[:, w], follows[w, w]
            old = of[w]
            right[old] -= twice
            left[old] -= twice
            pair[old] -= right
            pair[:, old] -= left
            pair[old, old] -= twice
            rows, columns, own = pair.sum(axis=1), pair.sum(axis=0), np.diag(pair)
            gain = (_plogp(pair + right) - _plogp(pair)).sum(axis=1) + (_plogp(pair + left[:, None]) - _plogp(pair)).sum(axis=0)
            gain -= _plogp(own + right) - _plogp(own) + _plogp(own + left) - _plogp(own)
            gain += _plogp(own + right + left + twice) - _plogp(own)
            gain -= _plogp(rows + right.sum() + twice) - _plogp(rows) + _plogp(columns + left.sum() + twice) - _plogp(columns)
            new = int(np.argmax(gain))
            if gain[new] <= gain[old] + 1e-9:
                new = old
            moved += new != old
            of[w] = new
            member[w, old], member[w, new] = 0, 1
            pair[new] += right
            pair[:, new] += left
            pair[new, new] += twice
        if not moved:
            break
    return of
