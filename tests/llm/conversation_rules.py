"""What the conversation operators should find, worked out the slow way."""

from __future__ import annotations

import heapq
import re
from collections import Counter, defaultdict

TURNS = {"": ("s", "u"), "s": ("u",), "u": ("a",), "a": ("u",)}


def trie_of(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """(conv_id, depth, parent, conversations, children, leaves, saved, ends) of
    every opening."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    children = Counter(k[:-1] for k in members if k)
    leaves, saved = Counter(), Counter()
    for k, m in members.items():
        for depth in range(len(k) + 1):
            leaves[k[:depth]] += not children[k]
            saved[k[:depth]] += (len(m) - 1) * len(k[-1][1]) if k else 0
    return {
        (min(m), len(k), min(members[k[:-1]]) if k else None, len(m), children[k], leaves[k], saved[k],
         tuple(sorted(c for c in m if len(conversations[c]) == len(k))))
        for k, m in members.items()
    }


def faults_of(turns: list[tuple[str, str]]) -> str:
    seen, out = set(), ""
    for role, text in turns:
        end = re.sub(r"[ \t-\r]+$", "", text)[-1:]
        out += "b" if not end else "d" if (role, text) in seen else "-" if end in ".!?" else "t"
        seen.add((role, text))
    return out


def cheapest_repair(turns: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Cost, edits and result of the cheapest repair, tried in the order of cost
    and then of the edits' letters."""
    faults = faults_of(turns)
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, last, out = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return cost, edits, list(out)
        if (at, last) in done:
            continue
        done.add((at, last))
        put = {"u": "user", "a": "assistant"}[TURNS[last][-1]]
        heapq.heappush(heap, (cost + 5, edits + "I", at, put[0], (*out, (put, ""))))
        if at == len(turns):
            continue
        role, text = turns[at]
        heapq.heappush(heap, (cost + 2, edits + "D", at + 1, last, out))
        if faults[at] in "t-":
            cost += 5 * (faults[at] == "t")
            heapq.heappush(heap, (cost + 1, edits + "R", at + 1, put[0], (*out, (put, text))))
            if role[:1] in TURNS[last]:
                heapq.heappush(heap, (cost, edits + "K", at + 1, role[0], (*out, (role, text))))
