"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists the vocabulary pieces that end at each character of a word;
the Viterbi recursion then carries the best score and how many pieces it took.  Words start at
white-space markers and are independent, so each task counts every distinct word once.

Ties go the way the ``tokenizers`` library breaks them: of equally good paths to a character,
the one whose last piece is longest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

MARKER = "▁"
#: What an unknown character scores below the worst piece.
UNKNOWN_PENALTY = 10.0
#: Distinct words after which a task starts a new table, which bounds its memory.
TABLE_LIMIT = 1_000_000


def vocabulary(model: bytes) -> list[tuple[str, float]]:
    """Pieces and scores of a serialized SentencePiece model."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    return [(processor.id_to_piece(i), processor.get_score(i)) for i in range(processor.get_piece_size())]


class TokenCounter:
    """Counts the pieces of texts under ``pieces``, the first of which stands for unknown text.

    Unknown characters count as their UTF-8 bytes.
    """

    def __init__(self, pieces: Sequence[tuple[str, float]], table_limit: int = TABLE_LIMIT):
        self._automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self._words = re.compile(f"{MARKER}[^{MARKER}]*")
        self._table: dict[str, int] = {}
        self._limit = table_limit

    def count_word(self, word: str) -> int:
        ends: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, piece in self._automaton.iter(word):
            ends[end].append(piece)
        scores, counts = [0.0], [0]
        for end, pieces in enumerate(ends, 1):
            best, count = float("-inf"), 0
            for length, score in sorted(pieces, reverse=True):  # the longest first: it wins ties
                if (total := scores[end - length] + score) > best:
                    best, count = total, counts[end - length] + 1
            if not any(length == 1 for length, _ in pieces) and scores[-1] + self._unknown > best:
                best, count = scores[-1] + self._unknown, counts[-1] + len(word[end - 1].encode())
            scores.append(best)
            counts.append(count)
        return counts[-1]

    def count(self, text: str | None) -> int:
        """Pieces of the whole text; none for a null or empty one."""
        if not text:
            return 0
        marked = text.replace(" ", MARKER)
        words = self._words.findall(marked if marked[0] == MARKER else MARKER + marked)
        if len(self._table) > self._limit:
            self._table = {}
        table = self._table
        for word in words:
            if word not in table:
                table[word] = self.count_word(word)
        return sum(map(table.__getitem__, words))


_counters: dict[int, TokenCounter] = {}


def count_tokens(text: Column, pieces: Sequence[tuple[str, float]]) -> Column:
    """Number of pieces (long) of ``text`` under the unigram vocabulary ``pieces``; 0 for a null text."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        key = hash(tuple(pieces))
        if key not in _counters:  # workers serve many tasks
            _counters.clear()
            _counters[key] = TokenCounter(pieces)
        for texts in batches:
            yield texts.map(_counters[key].count).astype("int64")

    return count(text)
