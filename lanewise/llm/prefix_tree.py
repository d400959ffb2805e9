"""Trie-based similarity join of two blocks of sorted sets, run within a single task.

Sets with a common prefix share a path, so the overlap along it is computed once for all of them,
vectorised over the probe sets. A probe is pruned from a subtree as soon as the remaining tokens, in
either the probe or the longest branch, are too few for its overlap to reach the threshold.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import groupby

import numpy as np

_MAX_MEMBERSHIP_CELLS = 2**23


@dataclass
class _TrieNode:
    """A compressed trie node. ``edge`` holds the tokens on its incoming edge."""

    edge: np.ndarray
    longest_rest: int
    smallest_size: int
    ending: list[int]
    children: list = field(default_factory=list)


def _build_trie(sets: Sequence[np.ndarray], sizes: np.ndarray) -> _TrieNode:
    sorted_ids = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
    roots: list[_TrieNode] = []
    stack = [(sorted_ids, 0, roots)]
    while stack:
        set_ids, start, siblings = stack.pop()
        first, last = sets[set_ids[0]], sets[set_ids[-1]]
        min_length = min(len(first), len(last))
        mismatches = np.flatnonzero(first[start:min_length] != last[start:min_length])
        depth = start + mismatches[0] if len(mismatches) else min_length
        terminal_ids = [i for i in set_ids if len(sets[i]) == depth]
        max_length = max(len(sets[i]) for i in set_ids)
        node = _TrieNode(
            first[start:depth], max_length - depth, sizes[set_ids].min(), terminal_ids
        )
        siblings.append(node)
        for _, branch in groupby(
            set_ids[len(terminal_ids) :], lambda i: sets[i][depth]
        ):
            stack.append((list(branch), depth, node.children))
    return roots[0]


def _traverse_trie(
    root: _TrieNode,
    indexed_sizes: np.ndarray,
    membership: np.ndarray,
    probe_sizes: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the ids of indexed sets, each with the ids of its matching probes.

    ``membership[token, probe]`` is 1 if the probe contains the token.
    """
    # overlap / (a + b - overlap) >= n / d if and only if overlap * (n + d) >= n * (a + b).
    overlap_coef = threshold.numerator + threshold.denominator
    size_coef = threshold.numerator
    prefix_counts = membership.cumsum(axis=0, dtype=np.int32)
    stack = [(root, np.arange(len(probe_sizes)), np.zeros(len(probe_sizes), np.int64))]
    while stack:
        node, probe_ids, overlap = stack.pop()
        n_remaining = prefix_counts[-1, probe_ids]
        if len(node.edge):
            overlap = (
                overlap + membership[node.edge].sum(axis=0, dtype=np.int32)[probe_ids]
            )
            n_remaining -= prefix_counts[node.edge[-1], probe_ids]
        max_overlap = overlap + np.minimum(n_remaining, node.longest_rest)
        is_candidate = (
            max_overlap * overlap_coef
            >= (probe_sizes[probe_ids] + node.smallest_size) * size_coef
        )
        probe_ids, overlap = probe_ids[is_candidate], overlap[is_candidate]
        if not len(probe_ids):
            continue
        for set_id in node.ending:
            is_match = (
                overlap * overlap_coef
                >= (probe_sizes[probe_ids] + indexed_sizes[set_id]) * size_coef
            )
            yield set_id, probe_ids[is_match]
        stack.extend((child, probe_ids, overlap) for child in node.children)


def find_similar_sets(
    indexed_sets: Sequence[np.ndarray],
    indexed_sizes: np.ndarray,
    probe_sets: Sequence[np.ndarray],
    probe_sizes: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray]]:
    """Find pairs of indexed and probe sets with a Jaccard similarity of at least ``threshold``.

    Yields an index into ``indexed_sets`` with an array of matching indices into ``probe_sets``.
    Each matching pair appears exactly once.

    Each set is an array of tokens in ascending order. Tokens that occur in no other set may be
    omitted, so the full set sizes are passed separately.
    """
    if not len(indexed_sets):
        return
    vocab = np.unique(np.concatenate(indexed_sets))
    root = _build_trie(
        [vocab.searchsorted(tokens) for tokens in indexed_sets], indexed_sizes
    )
    batch_size = max(1, _MAX_MEMBERSHIP_CELLS // len(vocab))
    for start in range(0, len(probe_sets), batch_size):
        batch = probe_sets[start : start + batch_size]
        membership = np.zeros((len(vocab), len(batch)), np.uint8)
        for probe_id, tokens in enumerate(batch):
            token_ids = vocab.searchsorted(tokens) % len(vocab)
            membership[token_ids[vocab[token_ids] == tokens], probe_id] = 1
        sizes = probe_sizes[start : start + batch_size]
        for set_id, matches in _traverse_trie(
            root, indexed_sizes, membership, sizes, threshold
        ):
            if len(matches):
                yield set_id, start + matches
