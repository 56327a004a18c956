"""Compute exact SentencePiece token counts with a Viterbi search, without materialising the tokens.

An Aho-Corasick automaton finds the vocabulary matches in a word, ordered by end position. For each position the search
tracks only the best path's score, token count and last piece, so no backtracking is needed.
"""

import math

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from beatbook.llm.arrays import sum_segments
from beatbook.llm.batches import with_text_columns
from beatbook.llm.piece_model import PieceModel
from beatbook.llm.vocabularies import (
    SENTENCEPIECE_FILE,
    cache_per_worker,
    read_tokenizer,
)
from beatbook.llm.words import WordCache, to_python_strings


def with_token_counts(
    docs: DataFrame, model_path: str | None = None, *, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text under the unigram or BPE model, without a shuffle.

    Null and empty texts have a count of 0, and BOS and EOS tokens are not counted. All rows, including duplicates, and
    all other columns are preserved. An existing ``n_tokens`` column is replaced.
    """
    model_bytes = read_tokenizer(model_path, SENTENCEPIECE_FILE)
    get_counter = cache_per_worker(
        docs.sparkSession, model_bytes, lambda model: TokenCounter(PieceModel(model))
    )
    return with_text_columns(docs, text, "n_tokens bigint", get_counter)


class TokenCounter:
    """Counts tokens using SentencePiece's segmentation rules.

    Ties are broken in favour of the path with the longer last piece. An out-of-vocabulary character counts as one token
    per UTF-8 byte if the model has byte fallback; otherwise consecutive unknown characters count as a single token.
    """

    def __init__(self, model: PieceModel):
        self._model = model
        self._alphabet = frozenset(piece for piece in model.pieces if len(piece) == 1)
        self._automaton = ahocorasick.Automaton()
        for piece, piece_id in model.pieces.items():
            self._automaton.add_word(
                piece, (len(piece), piece_id, model.scores[piece_id], 1)
            )
        self._automaton.make_automaton()
        self._memo = WordCache(
            lambda words: pa.array(
                np.fromiter(map(self._count, to_python_strings(words)), np.int32)
            )
        )

    def __call__(self, texts: pa.LargeStringArray) -> dict[str, np.ndarray]:
        words, offsets = self._model.words(texts)
        return {"n_tokens": sum_segments(self._memo(words).to_numpy(), offsets)}

    def _count(self, word: str) -> int:
        unk_id = self._model.unknown
        transitions = self._model.steps
        vocab_size = len(self._model.scores)
        fused_unk_id = None if self._model.byte_ids else unk_id
        # States are indexed by their last character; the extra state at index -1 represents the start of the word.
        best_scores = [-math.inf] * len(word) + [0.0]
        counts = [0] * len(best_scores)
        last_ids = [unk_id] * len(best_scores)
        for end, (length, piece_id, score, n_tokens) in self._matches(word):
            start = end - length
            score += best_scores[start]
            if score > best_scores[end] and (
                transitions is None
                or transitions[last_ids[start] * vocab_size + piece_id]
            ):
                if (
                    piece_id == fused_unk_id
                    and start >= 0
                    and last_ids[start] == fused_unk_id
                ):
                    n_tokens = 0
                best_scores[end], counts[end], last_ids[end] = (
                    score,
                    counts[start] + n_tokens,
                    piece_id,
                )
        return counts[-2]

    def _matches(self, word: str):
        """Return the matching pieces and unknown characters, ordered by end position and then longest first."""
        matches = self._automaton.iter(word)
        if self._alphabet.issuperset(word):
            return matches
        model = self._model
        unknown_matches = [
            (
                index,
                (
                    1,
                    model.unknown,
                    model.scores[model.unknown],
                    len(character.encode()) if model.byte_ids else 1,
                ),
            )
            for index, character in enumerate(word)
            if character not in self._alphabet
        ]
        return sorted([*matches, *unknown_matches], key=lambda match: match[0])
