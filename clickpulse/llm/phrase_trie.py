"""Phrase counts in a HAT-trie.

Phrases are rows of word ids. The trie branches by the first word; below lie hash
containers with the rest of each phrase, and a container that grows too large
bursts into a branch by the next word. When the whole trie is full, its largest
subtrees leave it as sorted runs, and what stays goes on gathering counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np

ID_BYTES = 8


class Branch(dict):
    """Subtrees by the next word of the phrase."""


def as_bytes(phrases: np.ndarray) -> list[bytes]:
    """Each row of word ids as one value."""
    return np.ascontiguousarray(phrases).view(f"V{ID_BYTES * phrases.shape[1]}").ravel().tolist()


def _size(node: Branch | Counter) -> int:
    return sum(map(_size, node.values())) if type(node) is Branch else len(node)


def _sorted_run(node: Branch | Counter, prefix: bytes) -> Iterator[tuple[list[bytes], list[int]]]:
    """The phrases of a subtree in order, with their counts, container by container."""
    if type(node) is Branch:
        for word in sorted(node):
            yield from _sorted_run(node[word], prefix + word)
    else:
        rests = sorted(node)
        yield [prefix + rest for rest in rests], [node[rest] for rest in rests]


class PhraseTrie:
    """Counts phrases of two words or more, with about ``capacity`` different ones in memory."""

    def __init__(self, capacity: int = 500_000, container: int = 16_384):
        self.capacity, self.container = capacity, container
        self.root = Branch()
        self.size = 0

    def add(self, phrases: np.ndarray) -> None:
        """Count each row of word ids once."""
        if len(phrases):
            self._add(self.root, phrases)

    def _add(self, branch: Branch, phrases: np.ndarray) -> None:
        phrases = phrases[np.argsort(phrases[:, 0], kind="stable")]
        edges = [0, *(np.flatnonzero(phrases[1:, 0] != phrases[:-1, 0]) + 1).tolist(), len(phrases)]
        words, rests = as_bytes(phrases[edges[:-1], :1]), as_bytes(phrases[:, 1:])
        for word, low, high in zip(words, edges[:-1], edges[1:], strict=True):
            node = branch.get(word)
            if type(node) is Branch:
                self._add(node, phrases[low:high, 1:])
                continue
            if node is None:
                node = branch[word] = Counter()
            before = len(node)
            node.update(rests[low:high])
            self.size += len(node) - before
            if len(node) > self.container and phrases.shape[1] > 2:
                branch[word] = burst = Branch()
                for rest, count in node.items():
                    burst.setdefault(rest[:ID_BYTES], Counter())[rest[ID_BYTES:]] = count

    def full(self) -> bool:
        return self.size > self.capacity

    def spill(self) -> Iterator[tuple[list[bytes], list[int]]]:
        """Take the largest subtrees out, until half of the capacity is free, each as a sorted run."""
        for size, word in sorted(((_size(node), word) for word, node in self.root.items()), reverse=True):
            if self.size <= self.capacity // 2:
                return
            self.size -= size
            yield from _sorted_run(self.root.pop(word), word)

    def drain(self) -> Iterator[tuple[list[bytes], list[int]]]:
        """Take out all that is left as one sorted run."""
        root, self.root, self.size = self.root, Branch(), 0
        yield from _sorted_run(root, b"")
