"""Load a pretrained subword vocabulary as byte strings with probabilities."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from sentencepiece import SentencePieceProcessor

_WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces and probabilities. Every byte is a piece, so any word can be tokenized."""

    pieces: tuple[bytes, ...]
    probabilities: np.ndarray

    @classmethod
    def from_scores(cls, log_probabilities: Mapping[str, float]) -> Vocabulary:
        """Build a vocabulary from unigram scores. A space or SentencePiece marker starts a word.

        Pieces that differ only in ASCII case are merged, and those that span a word boundary are
        dropped. Bytes missing from the vocabulary get the probability of its rarest piece.
        """
        weights: Counter[bytes] = Counter()
        for piece, score in log_probabilities.items():
            normalized = piece.replace(_WORD_START, " ").encode().lower()
            if normalized and b" " not in normalized[1:]:
                weights[normalized] += math.exp(score)
        weights = +weights
        min_weight = min(weights.values(), default=1.0)
        all_weights = {bytes([byte]): min_weight for byte in range(256)} | dict(weights)
        return cls(
            tuple(all_weights),
            np.array(list(all_weights.values())) / sum(all_weights.values()),
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> Vocabulary:
        """Load a vocabulary from a SentencePiece model file.

        Unigram model scores are log probabilities. BPE model scores are integers that only rank
        the pieces, so the ranks are converted to probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=path)
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in range(model.get_piece_size())
            if not any(check(piece_id) for check in special_token_checks)
        }
        if all(score.is_integer() for score in scores.values()):
            ranked = sorted(scores, key=scores.get, reverse=True)
            scores = {
                piece: -math.log(rank) for rank, piece in enumerate(ranked, start=1)
            }
        return cls.from_scores(scores)
