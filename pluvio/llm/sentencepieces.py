"""SentencePiece encoding and decoding through a table of distinct chunks.

When no vocabulary piece continues past the start of a whitespace marker, a text can be cut
before every run of markers and the chunks segmented independently: no merge ever joins two
chunks.  Natural text repeats its words, so each task keeps a table from chunk to piece ids,
segments every distinct chunk once, and puts the ids back by position.

The table lives in the task and not in a shuffled global table: shuffling one row for every
word occurrence would move many times the corpus, while a lookup costs nanoseconds.
"""

from __future__ import annotations

import functools
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

MARKER = "▁"
#: Entries after which a task starts a new table, which bounds its memory to some 100 MB.
TABLE_LIMIT = 400_000


class ChunkEncoder:
    """Encodes and decodes like the library does, segmenting each distinct chunk once.

    Raises ValueError for a model whose pieces cross whitespace markers or that rewrites
    whitespace, since its chunks would not be independent.
    """

    def __init__(self, model: bytes, table_limit: int = TABLE_LIMIT):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.processor.id_to_piece, range(self.processor.get_piece_size()))
        if any(re.search(f"[^{MARKER}]{MARKER}", piece) for piece in pieces):
            raise ValueError("the model has pieces that cross whitespace markers")
        if self.processor.normalize(" a  b ") != f"{MARKER * 2}a{MARKER * 2}b{MARKER}":
            raise ValueError("the model rewrites whitespace")
        # The library puts one marker before every text it encodes, so a chunk is encoded
        # without its first marker; a lone marker has no text left and is looked up instead.
        self._lone_marker = {MARKER: np.int32(self.processor.piece_to_id(MARKER)).tobytes()}
        self._limit = table_limit
        self._table = dict(self._lone_marker)
        printable = "".join(map(chr, range(0x21, 0xD800)))
        self._keeps_characters = self.processor.normalize(printable) == MARKER + printable
        self._chunks = re.compile(f"{MARKER}+[^{MARKER}]*")

    def encode(self, text: str | None) -> np.ndarray:
        """Piece ids of the whole text; none for a null or empty text."""
        if not text:
            return np.empty(0, np.int32)
        marked = MARKER + text.replace(" ", MARKER) if self._keeps_characters else self.processor.normalize(text)
        chunks = self._chunks.findall(marked)
        if len(self._table) > self._limit:
            self._table = dict(self._lone_marker)
        table = self._table
        new = list({chunk for chunk in chunks if chunk not in table})
        if new:
            found = self.processor.encode([chunk[1:] for chunk in new], num_threads=1)
            table.update((chunk, array("i", ids).tobytes()) for chunk, ids in zip(new, found))
        return np.frombuffer(b"".join(map(table.__getitem__, chunks)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return self.processor.decode(ids.tolist()) if len(ids) else ""


@functools.lru_cache(maxsize=1)
def _encoder(model: bytes) -> ChunkEncoder:
    return ChunkEncoder(model)


def in_slices(batches: Iterator[pd.Series], rows: int = 500) -> Iterator[pd.Series]:
    """The batches in pieces: ids take several times the room of their texts."""
    for texts in batches:
        for start in range(0, len(texts), rows):
            yield texts.iloc[start : start + rows]


def encode(text: Column, model: bytes) -> Column:
    """Piece ids (array of int) of ``text`` under the serialized SentencePiece ``model``."""

    @F.pandas_udf("array<int>")
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(model)
        for texts in in_slices(batches):
            yield texts.map(encoder.encode)

    return pieces(text)


def encode_and_decode(text: Column, model: bytes) -> Column:
    """Struct of ``ids`` (array of int) and ``decoded``, the text that those ids give back.

    A null text counts as empty: no ids and an empty decoded text.  Characters outside the
    vocabulary become byte pieces and come back unchanged.
    """

    @F.pandas_udf("ids array<int>, decoded string")
    def round_trip(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(model)
        for texts in in_slices(batches):
            ids = [encoder.encode(text) for text in texts]
            yield pd.DataFrame({"ids": ids, "decoded": [encoder.decode(x) for x in ids]})

    return round_trip(text)
