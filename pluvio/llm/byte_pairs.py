"""Byte-level BPE encoding and decoding, with SentencePiece doing the merges.

A vocabulary of byte strings and ranks becomes a SentencePiece BPE model without any training:
each byte is written as one character, a piece's score is its negative rank, and text is not
normalised.  Merging the best-scored pair, the leftmost of equals, is then the same as merging
the pair of lowest rank.  A text is first cut into pre-tokens, which no merge crosses; decoding
maps the ids back to their bytes.
"""

from __future__ import annotations

import base64
import functools
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import sentencepiece
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from pluvio.llm.sentencepieces import in_slices

#: What is cut apart before merging: contractions, then runs of letters, numbers, other characters and space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Longer pre-tokens are segmented each time a text has them, so the table stays small.
LONGEST_KEPT = 40
TABLE_LIMIT = 400_000

_FIRST = 0x100  # byte b is written as the character _FIRST + b: none of these is special to the library
_WRITTEN = {byte: chr(_FIRST + byte) for byte in range(256)}


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Tokens and ranks from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


def _written(data: bytes) -> str:
    return data.decode("latin-1").translate(_WRITTEN)


def serialized_model(tokens: list[bytes]) -> bytes:
    """A SentencePiece BPE model whose piece ids are the places in ``tokens``, best merge first."""
    model = model_format.ModelProto()
    model.trainer_spec.model_type = model_format.TrainerSpec.BPE
    spec = model.normalizer_spec
    spec.name, spec.add_dummy_prefix, spec.remove_extra_whitespaces, spec.escape_whitespaces = "identity", False, False, False
    for place, token in enumerate(tokens):
        model.pieces.add(piece=_written(token), score=-place)
    model.pieces.add(piece="<unk>", type=model_format.ModelProto.SentencePiece.UNKNOWN)
    return model.SerializeToString()


@functools.cache
def _characters(kind: str) -> list[int]:
    """Code points of a class of characters in the Unicode version that byte-level vocabularies are used with."""
    every = "".join(map(chr, itertools.chain(range(0xD800), range(0xE000, 0x110000))))
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    finder = tiktoken.Encoding(kind, pat_str=kind, mergeable_ranks=single_bytes, special_tokens={})
    return [ord(character) for character in finder.decode(finder.encode_ordinary(every))]


def _ranges(kind: str) -> str:
    """The same class, written as ranges for a regular expression."""
    codes = np.array(_characters(kind))
    breaks = np.flatnonzero(np.diff(codes) > 1)
    starts, ends = codes[np.r_[0, breaks + 1]], codes[np.r_[breaks, len(codes) - 1]]
    return "".join(f"\\U{start:08x}-\\U{end:08x}" for start, end in zip(starts, ends))


class Splitter:
    """Cuts texts into pre-tokens.

    The pattern library knows letters and numbers of a later Unicode version.  Texts that hold
    any of those are cut by a slower pattern that lists all characters of each class.
    """

    def __init__(self):
        self._fast = regex.compile(SPLIT)
        letters, numbers, spaces = map(_ranges, (r"\p{L}", r"\p{N}", r"\s"))
        listed = SPLIT.replace(r"[^\s\p{L}\p{N}]", f"[^{spaces}{letters}{numbers}]")
        for kind, characters in {r"\p{L}": letters, r"\p{N}": numbers, r"\s": spaces}.items():
            listed = listed.replace(kind, f"[{characters}]")
        self._listed = re.compile(listed.replace(r"\S", f"[^{spaces}]"))
        known = {*_characters(r"\p{L}"), *_characters(r"\p{N}")}
        now = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(0x80, 0x110000))))
        self._later = frozenset(character for character in now if ord(character) not in known)

    def __call__(self, text: str) -> list[str]:
        pattern = self._fast if text.isascii() or self._later.isdisjoint(text) else self._listed
        return pattern.findall(text)


class BytePairEncoder:
    """Encodes to ranks and decodes to bytes; each distinct short pre-token is segmented once.

    Raises ValueError for a vocabulary that lacks one of the 256 single bytes, since not every
    text could be written in it.
    """

    def __init__(self, ranks: dict[bytes, int], table_limit: int = TABLE_LIMIT):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("the vocabulary lacks single bytes")
        tokens = sorted(ranks, key=ranks.__getitem__)
        self._ranks = np.array([ranks[token] for token in tokens], np.int32)
        self._bytes = {ranks[token]: token for token in tokens}
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=serialized_model(tokens))
        self._split = Splitter()
        self._limit = table_limit
        self._table: dict[str, bytes] = {}

    def encode(self, text: str | None) -> np.ndarray:
        """Ranks of the whole text's tokens; none for a null or empty text."""
        pre_tokens = self._split(text or "")
        if len(self._table) > self._limit:
            self._table = {}
        table = self._table
        new = list({word for word in pre_tokens if word not in table})
        if new:
            found = self._processor.encode([_written(word.encode()) for word in new], num_threads=1)
            table.update((word, self._ranks[ids].tobytes()) for word, ids in zip(new, found))
        ids = np.frombuffer(b"".join(map(table.__getitem__, pre_tokens)), np.int32)
        for word in new:
            if len(word) > LONGEST_KEPT:
                del table[word]
        return ids

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self._bytes.__getitem__, ids.tolist()))


@functools.lru_cache(maxsize=1)
def _encoder(vocabulary: bytes) -> BytePairEncoder:
    return BytePairEncoder(read_ranks(vocabulary))


def encode_and_decode(text: Column, vocabulary: bytes) -> Column:
    """Struct of ``ids`` (array of int) and ``decoded`` (binary), the bytes that those ids give back.

    ``vocabulary`` holds the lines of a rank file.  A null text counts as empty: no ids and no
    bytes.  Every text comes back unchanged, since all bytes are in the vocabulary.
    """

    @F.pandas_udf("ids array<int>, decoded binary")
    def round_trip(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(vocabulary)
        for texts in in_slices(batches):
            ids = [encoder.encode(text) for text in texts]
            yield pd.DataFrame({"ids": ids, "decoded": [encoder.decode(found) for found in ids]})

    return round_trip(text)
