"""Deep-shallow suffix sorting.

Multikey quicksort orders strings by one byte at a time down to a shallow
depth.  Strings that still agree there are likely to agree for long, and
comparing them byte by byte would be slow; a blind trie orders them by the few
bytes at which they part.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

SHALLOW = 8


def common_prefix(a: bytes, b: bytes) -> int:
    """The number of leading bytes that ``a`` and ``b`` share."""
    n = min(len(a), len(b))
    apart = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (apart.bit_length() + 7) // 8


def deep_shallow_order(strings: Sequence[bytes], shallow: int = SHALLOW) -> list[int]:
    """The places of ``strings`` in ascending order; equal ones in any order."""
    ordered: list[int] = []
    waiting = [(list(range(len(strings))), 0)]
    while waiting:
        places, depth = waiting.pop()
        if len(places) < 2:
            ordered += places
        elif depth >= shallow:
            ordered += _blind_trie_order(strings, places)
        else:
            pivot = strings[places[len(places) // 2]][depth:depth + 1]
            parts: tuple[list[int], list[int], list[int]] = [], [], []
            for place in places:
                own = strings[place][depth:depth + 1]
                parts[(own > pivot) - (own < pivot) + 1].append(place)
            # An empty pivot is the end of the string: those in the middle are equal.
            waiting += [(parts[2], depth), (parts[1], depth + 1 if pivot else shallow), (parts[0], depth)]
    return ordered


def _blind_trie_order(strings: Sequence[bytes], places: list[int]) -> list[int]:
    """``places`` in order of their strings. An inner node is ``[depth, {byte: child}]``, a leaf a list of equal strings' places."""
    root: list = [places[0]]
    inner: set[int] = set()
    for place in places[1:]:
        own, node = strings[place], root
        while id(node) in inner:
            # Bytes between branches are not compared on the way down, so any child does where none fits.
            node = node[1].get(own[node[0]:node[0] + 1]) or next(iter(node[1].values()))
        other = strings[node[0]]
        depth = common_prefix(own, other)
        if depth == len(own) == len(other):
            node.append(place)
            continue
        above, node = None, root
        while id(node) in inner and node[0] < depth:
            above, node = node, node[1][own[node[0]:node[0] + 1]]
        if id(node) in inner and node[0] == depth:
            node[1][own[depth:depth + 1]] = [place]
            continue
        branch = [depth, {other[depth:depth + 1]: node, own[depth:depth + 1]: [place]}]
        inner.add(id(branch))
        if above is None:
            root = branch
        else:
            above[1][own[above[0]:above[0] + 1]] = branch
    ordered, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        if id(node) in inner:
            waiting += [node[1][byte] for byte in sorted(node[1], reverse=True)]
        else:
            ordered += node
    return ordered


def suffix_order(strings: Sequence[bytes], starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each group's strings in order, and how many bytes each shares with the one before it; -1 opens a group.

    ``starts`` has the first place of each group and the number of strings last.
    """
    order, shared = np.empty(len(strings), np.int64), np.full(len(strings), -1, np.int64)
    for lo, hi in zip(starts, starts[1:]):
        own = deep_shallow_order(strings[lo:hi])
        order[lo:hi] = np.add(own, lo)
        shared[lo + 1:hi] = [common_prefix(strings[lo + a], strings[lo + b]) for a, b in zip(own, own[1:])]
    return order, shared
