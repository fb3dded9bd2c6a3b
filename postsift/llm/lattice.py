"""Probability of words under a unigram model of subwords, over all their segmentations.

A word is a path through its bytes; each piece of the vocabulary that stands
somewhere in it is an arc.  The forward recursion adds up, in log space, the
probabilities of all paths to each byte.  Many words are worked on at once, one
distance from their start at a time.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np


class Lattice:
    """Arcs and recursions over a fixed vocabulary, which must hold every single byte."""

    def __init__(self, pieces: list[bytes]):
        self.pieces = pieces

    @cached_property
    def _trie(self) -> tuple[np.ndarray, np.ndarray]:
        """Following node by node and byte (0: none), and the piece that ends at each node (-1: none)."""
        nodes = {b"": 0}
        for piece in self.pieces:
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes))
        after = np.zeros((len(nodes), 256), np.int32)
        for prefix, node in nodes.items():
            if prefix:
                after[nodes[prefix[:-1]], prefix[-1]] = node
        ends = np.full(len(nodes), -1, np.int32)
        ends[[nodes[p] for p in self.pieces]] = np.arange(len(self.pieces))
        return after, ends

    def _arcs(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First node of each word; from node, to node, piece and distance from the word's start of each arc."""
        after, ends = self._trie
        data = np.frombuffer(b"".join(words), np.uint8)
        lengths = np.array([len(w) for w in words], np.int64)
        word = np.repeat(np.arange(len(words)), lengths)
        begins = np.concatenate([[0], np.cumsum(lengths)])
        at, node, found, length = np.arange(len(data)), np.zeros(len(data), np.int32), [], 0
        while len(at):
            node = after[node, data[at + length]]
            length += 1
            hit = ends[node] >= 0
            found.append((at[hit], np.full(int(hit.sum()), length), ends[node[hit]]))
            on = (node > 0) & (at + length < begins[word[at] + 1])
            at, node = at[on], node[on]
        start, length, piece = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (data,) * 3
        # A word has one more node than bytes.
        source = start + word[start]
        return begins + np.arange(len(begins)), source, source + length, piece, start - begins[word[start]] + length

    @staticmethod
    def _spread(value: np.ndarray, source: np.ndarray, to: np.ndarray, cost: np.ndarray, step: np.ndarray) -> None:
        """Carry ``value`` along all arcs, in the order of ``step``, adding up in log space."""
        order = np.lexsort((to, step))
        source, to, cost, step = source[order], to[order], cost[order], step[order]
        cuts = np.flatnonzero(np.diff(step)) + 1
        for first, last in zip(np.append(0, cuts), np.append(cuts, len(step)), strict=True):
            if first == last:
                continue
            into = to[first:last]
            begins = np.flatnonzero(np.append(True, into[1:] != into[:-1]))
            total = value[source[first:last]] + cost[first:last]
            most = np.maximum.reduceat(total, begins)
            each = np.diff(np.append(begins, len(into)))
            value[into[begins]] = most + np.log(np.add.reduceat(np.exp(total - np.repeat(most, each)), begins))

    def log_probabilities(self, words: list[bytes], scores: np.ndarray) -> np.ndarray:
        """Natural logarithm of each word's probability; ``scores`` has that of each piece."""
        if not words:
            return np.zeros(0)
        begins, source, to, piece, step = self._arcs(words)
        forward = np.full(begins[-1], -np.inf)
        forward[begins[:-1]] = 0
        self._spread(forward, source, to, scores[piece], step)
        return forward[begins[1:] - 1]

    def expected_counts(self, words: list[bytes], counts: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the words, each word counted ``counts`` times."""
        if not words:
            return np.zeros(len(self.pieces))
        begins, source, to, piece, step = self._arcs(words)
        forward, backward = np.full(begins[-1], -np.inf), np.full(begins[-1], -np.inf)
        forward[begins[:-1]] = 0
        backward[begins[1:] - 1] = 0
        self._spread(forward, source, to, scores[piece], step)
        word = np.searchsorted(begins, source, side="right") - 1
        self._spread(backward, to, source, scores[piece], begins[word] - source + len(backward))
        share = np.exp(forward[source] + scores[piece] + backward[to] - forward[begins[1:] - 1][word])
        return np.bincount(piece, weights=share * counts[word], minlength=len(self.pieces))
