"""Forward and backward passes of a unigram model over a trie of words.

A prefix's forward score does not depend on what follows it, so words can share a trie. Each node
is scored once from its ancestors, and each word's result is read from its terminal node.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockwatt.llm.kernels.arrays import decode_code_points, parent_indices, find_runs
from stockwatt.llm.vocabulary import Vocabulary

NODES_AT_ONCE = 2**16
# The smallest code points that need two, three and four bytes in UTF-8.
UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)


class Trie(NamedTuple):
    """Trie nodes sorted by depth, with the root at 0, and the ``terminal`` node of each word."""

    parent: np.ndarray
    symbol: np.ndarray
    depth: np.ndarray
    terminal: np.ndarray


def build_trie(words: pa.Array) -> Trie:
    """Build a trie from non-empty words.

    Words are sorted, so each adds nodes only after its common prefix with the previous word.
    """
    order = pc.sort_indices(words).to_numpy()
    symbols, bounds = decode_code_points(words.take(order))
    lengths = np.diff(bounds)
    word_ids = parent_indices(lengths)
    positions = np.arange(len(symbols))
    offset = positions - bounds[word_ids]
    prev_lengths = np.append(0, lengths)[word_ids]
    differs = (offset >= prev_lengths) | (symbols != symbols[positions - prev_lengths])
    adds_node = np.maximum.accumulate(np.where(differs, word_ids, -1)) == word_ids

    by_depth = np.argsort(
        offset.astype(np.min_scalar_type(lengths.max(initial=0))), kind="stable"
    )
    node_ids = np.empty(len(symbols), np.int64)
    node_ids[by_depth] = np.cumsum(adds_node[by_depth])
    node_positions = by_depth[adds_node[by_depth]]
    terminal = np.empty(len(words), np.int64)
    terminal[order] = node_ids[bounds[1:] - 1]
    parent = np.where(offset[node_positions] > 0, node_ids[node_positions - 1], 0)
    non_root_columns = (parent, symbols[node_positions], offset[node_positions] + 1)
    return Trie(*(np.append(0, values) for values in non_root_columns), terminal)


def viterbi_token_counts(words: pa.Array, vocabulary: Vocabulary) -> np.ndarray:
    """Count the tokens in each word's most likely segmentation, breaking ties by fewest tokens."""
    trie = build_trie(words)
    # Complex numbers compare by real part first, so the imaginary part can track token counts.
    best = _forward_pass(
        trie, vocabulary, np.maximum, lambda scores, n_tokens: scores - 1j * n_tokens
    )
    return -best[trie.terminal].imag


def marginal_log_probs(words: pa.Array, vocabulary: Vocabulary) -> np.ndarray:
    """Return the natural log of each word's probability, marginalized over all segmentations."""
    trie = build_trie(words)
    return _forward_logsumexp(trie, vocabulary)[trie.terminal]


def expected_piece_counts(words: pa.Array, vocabulary: Vocabulary) -> np.ndarray:
    """Return expected piece counts by state, weighting segmentations by posterior probability.

    The backward pass propagates unit probability mass from each word's terminal node to the root,
    splitting it at each node among the pieces that end there. State 0 counts the reserved tokens.
    """
    trie = build_trie(words)
    forward = _forward_logsumexp(trie, vocabulary)
    node_mass = np.bincount(trie.terminal, minlength=len(forward)).astype(float)
    piece_counts = np.zeros(vocabulary.n_states)
    for nodes in reversed(list(_iter_node_blocks(trie))):
        ends, starts, scores, n_tokens, states = _find_arcs(trie, nodes, vocabulary)
        arc_mass = np.exp(forward[starts] + scores - forward[ends])
        for high, low in pairwise(
            [len(ends), *find_runs(trie.depth[ends])[0][::-1].tolist()]
        ):
            arc_mass[low:high] *= node_mass[ends[low:high]]
            np.add.at(node_mass, starts[low:high], arc_mass[low:high])
        piece_counts += np.bincount(states, arc_mass * n_tokens, len(piece_counts))
    return piece_counts


def _forward_logsumexp(trie: Trie, vocabulary: Vocabulary) -> np.ndarray:
    return _forward_pass(
        trie, vocabulary, np.logaddexp, lambda scores, n_tokens: scores
    )


def _forward_pass(
    trie: Trie, vocabulary: Vocabulary, combine: np.ufunc, weight_fn: Callable
) -> np.ndarray:
    """Sum arc weights along the paths to each node and reduce with ``combine``, depth by depth."""
    forward = np.full(len(trie.parent), weight_fn(0.0, 0))
    for nodes in _iter_node_blocks(trie):
        ends, starts, scores, n_tokens, _ = _find_arcs(trie, nodes, vocabulary)
        weights = weight_fn(scores, n_tokens)
        arc_bounds = np.append(find_runs(ends)[0], len(ends))
        for low, high in pairwise(
            [*find_runs(trie.depth[nodes])[0].tolist(), len(nodes)]
        ):
            arcs = slice(arc_bounds[low], arc_bounds[high])
            path_scores = forward[starts[arcs]] + weights[arcs]
            combined = combine.reduceat(path_scores, arc_bounds[low:high] - arcs.start)
            forward[nodes[low:high]] = combined
    return forward


def _iter_node_blocks(trie: Trie) -> Iterator[np.ndarray]:
    for start in range(1, len(trie.parent), NODES_AT_ONCE):
        yield np.arange(start, min(start + NODES_AT_ONCE, len(trie.parent)))


def _find_arcs(
    trie: Trie, nodes: np.ndarray, vocabulary: Vocabulary
) -> list[np.ndarray]:
    """Return the end, start, score, token count and state of arcs into ``nodes``, sorted by end."""
    states = np.zeros(len(nodes), np.int64)
    unknown = nodes[np.isnan(vocabulary.prepend(states, trie.symbol[nodes])[1])]
    continuation_bytes = np.searchsorted(
        UTF8_LENGTH_THRESHOLDS, trie.symbol[unknown], "right"
    )
    n_tokens = 1 + continuation_bytes * vocabulary.byte_fallback
    scores = n_tokens * vocabulary.reserved_score
    arcs = [(unknown, trie.parent[unknown], scores, n_tokens, np.zeros_like(unknown))]
    ends = starts = nodes
    while len(ends):
        states, scores = vocabulary.prepend(states, trie.symbol[starts])
        starts = trie.parent[starts]
        matches = np.flatnonzero(~np.isnan(scores))
        n_tokens = np.ones_like(matches)
        arcs.append(
            (ends[matches], starts[matches], scores[matches], n_tokens, states[matches])
        )
        active = np.flatnonzero((states > 0) & (starts > 0))
        ends = ends[active]
        starts = starts[active]
        states = states[active]
    columns = [np.concatenate(column) for column in zip(*arcs, strict=True)]
    order = np.argsort(columns[0], kind="stable")
    return [column[order] for column in columns]
