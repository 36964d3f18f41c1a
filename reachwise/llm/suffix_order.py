"""Deep-shallow sorting of suffixes: multikey quicksort, then blind tries for long common prefixes."""

from __future__ import annotations

import numpy as np

#: Bytes compared at a time, and depth at which a group goes to a blind trie.
SYMBOL, SHALLOW = 8, 40


class _Node:
    """A branching point: strings below agree on ``depth`` bytes and differ in the next one."""

    __slots__ = ("children", "depth")

    def __init__(self, depth: int):
        self.depth, self.children = depth, {}


def common_prefix(a: bytes, b: bytes) -> int:
    """Number of leading bytes that two strings share."""
    size = min(len(a), len(b))
    differing = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (differing.bit_length() + 7) // 8


def trie_order(strings: list[bytes], group: list[int], depth: int) -> list[int]:
    """Order a group of strings that share ``depth`` bytes with a blind trie.

    A search looks only at the bytes where the trie branches, which may lead to a wrong leaf;
    one comparison with that leaf tells where the string really branches off.
    """
    end = lambda s, at: s[at] if at < len(s) else -1
    root: _Node | list[int] = [group[0]]
    for item in group[1:]:
        text, node = strings[item], root
        while isinstance(node, _Node):
            node = node.children.get(end(text, node.depth)) or next(iter(node.children.values()))
        leaf = strings[node[0]]
        shared = depth + common_prefix(text[depth:], leaf[depth:])
        if shared == len(text) == len(leaf):
            node.append(item)
            continue
        parent, node = None, root
        while isinstance(node, _Node) and node.depth < shared:
            parent, node = node, node.children[end(text, node.depth)]
        if not isinstance(node, _Node) or node.depth != shared:
            branch = _Node(shared)
            branch.children[end(leaf, shared)] = node
            if parent is None:
                root = branch
            else:
                parent.children[end(text, parent.depth)] = branch
            node = branch
        node.children[end(text, shared)] = [item]
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        if isinstance(node, _Node):
            stack += [node.children[c] for c in sorted(node.children, reverse=True)]
        else:
            order += node
    return order


def sort_suffixes(strings: list[bytes]) -> list[int]:
    """Indexes of the strings in order; equal strings keep their order."""
    order: list[int] = []
    stack = [(list(range(len(strings))), 0)]
    while stack:
        group, depth = stack.pop()
        if len(group) < 2:
            order += group
        elif depth >= SHALLOW:
            order += trie_order(strings, group, depth)
        else:
            keys = [strings[i][depth : depth + SYMBOL] for i in group]
            pivot = keys[len(keys) // 2]
            less = [i for i, k in zip(group, keys, strict=True) if k < pivot]
            same = [i for i, k in zip(group, keys, strict=True) if k == pivot]
            more = [i for i, k in zip(group, keys, strict=True) if k > pivot]
            stack += [(more, depth)] if more else []
            if len(pivot) < SYMBOL:  # the strings end here
                stack += [([i], depth) for i in reversed(same)]
            else:
                stack.append((same, depth + SYMBOL))
            stack += [(less, depth)] if less else []
    return order


def neighbour_prefixes(strings: list[bytes], order: list[int]) -> np.ndarray:
    """For each place in the order, the bytes shared with the string before it (first: 0)."""
    return np.array([0, *(common_prefix(strings[a], strings[b]) for a, b in zip(order, order[1:]))], np.int64)[: len(order)]
