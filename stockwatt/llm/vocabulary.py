"""A subword vocabulary with a log probability for every piece."""

import copy
import os
from collections.abc import Mapping

import numpy as np
import pandas as pd
from sentencepiece import SentencePieceProcessor

from stockwatt.llm.kernels.arrays import CODE_POINT_BITS

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
# The 256 byte tokens plus the end-of-text token.
NUM_RESERVED_TOKENS = 257


class Vocabulary:
    """Subword pieces with natural log probabilities, indexed in a trie of reversed strings.

    An out-of-vocabulary character takes one token, or one per UTF-8 byte with ``byte_fallback``.
    These tokens and the end-of-text token are scored with ``reserved_score``.
    """

    def __init__(
        self, pieces: Mapping[str, float], reserved_score: float, byte_fallback: bool
    ):
        self.reserved_score = reserved_score
        self.byte_fallback = byte_fallback
        transitions: dict[int, int] = {}
        scores = {}
        for piece, score in pieces.items():
            state = 0
            for character in reversed(piece):
                state = transitions.setdefault(
                    state << CODE_POINT_BITS | ord(character), len(transitions) + 1
                )
            scores[state] = score
        self._steps = pd.Index(list(transitions), np.int64)
        self._scores = np.full(len(transitions) + 1, np.nan)
        self._scores[list(scores)] = list(scores.values())

    def prepend(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prepend a symbol to each string and return the new states and scores; the root is 0.

        The state resets to 0 if no piece ends with the string. The score is NaN unless the
        string is a piece.
        """
        states = self._steps.get_indexer(states << CODE_POINT_BITS | symbols) + 1
        return states, self._scores[states]

    @property
    def n_states(self) -> int:
        """The number of states that ``prepend`` can return."""
        return len(self._scores)

    def reweighted(self, counts: np.ndarray, prior_count: float) -> "Vocabulary":
        """Return a copy with piece probabilities re-estimated from per-state usage ``counts``.

        State 0 represents all reserved tokens. ``prior_count`` pseudo-counts are distributed in
        proportion to the current probabilities, so that no piece gets zero probability.
        """
        total = counts.sum() + prior_count
        reserved_count = counts[0] / NUM_RESERVED_TOKENS + prior_count * np.exp(
            self.reserved_score
        )
        fitted = copy.copy(self)
        fitted.reserved_score = float(np.log(reserved_count / total))
        fitted._scores = np.log((counts + prior_count * np.exp(self._scores)) / total)
        return fitted


def read_pieces(model_file: str | None = None) -> tuple[dict[str, float], bool]:
    """Return a SentencePiece model's normal pieces by descending score, and a byte fallback flag.

    Defaults to ``DEFAULT_MODEL`` in the folder set by the ``TOKENIZER_DIR`` environment variable.
    """
    if model_file is None:
        if TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise ValueError(
                f"Name a SentencePiece model file, or set {TOKENIZER_DIR_ENV_VAR}."
            )
        model_file = os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_MODEL)
    model = SentencePieceProcessor(model_file=model_file)
    piece_ids = sorted(range(model.get_piece_size()), key=model.get_score, reverse=True)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    pieces = {
        model.id_to_piece(piece_id).replace(SPACE_MARK, " "): model.get_score(piece_id)
        for piece_id in piece_ids
        if not any(check(piece_id) for check in special_checks)
    }
    return pieces, any(map(model.is_byte, piece_ids))


def log_probabilities(pieces: Mapping[str, float]) -> tuple[dict[str, float], float]:
    """Return log probabilities for ``pieces`` (in descending score order) and a reserved token.

    Unigram scores are used as is. BPE scores are integers that only rank the pieces, so they are
    converted to probabilities using Zipf's law. In both cases, the 256 byte tokens and the
    end-of-text token each get the probability of the rarest piece.
    """
    scores = np.array(list(pieces.values()))
    if np.all(scores == np.round(scores)):
        weights = 1 / np.arange(1, len(scores) + 1)
        scores = np.log(weights / (weights.sum() + NUM_RESERVED_TOKENS * weights[-1]))
    # Sums of single-precision values are exact in double precision, so equal paths tie exactly.
    scores = scores.astype(np.float32).tolist()
    return dict(zip(pieces, scores, strict=True)), min(scores)


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load an existing SentencePiece model as a unigram vocabulary, without training."""
    pieces, byte_fallback = read_pieces(model_file)
    return Vocabulary(*log_probabilities(pieces), byte_fallback)
