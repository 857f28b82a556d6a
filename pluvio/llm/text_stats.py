"""Counts over whole texts that quality rules and labellers build on.

Words are runs of characters other than ASCII white space; splitting the UTF-8 bytes gives
exactly those, and far faster than a regular expression.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
DIGITS = b"0123456789"
STOPS = b".!?"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_MIX = np.int64(0x5851F42D4C957F2D)  # an odd 63-bit factor

STATS = (
    "n_words",  # words of the text
    "word_chars",  # code points in words
    "n_symbols",  # characters of SYMBOLS
    "n_dup_lines",  # lines with a word that equal an earlier line
    "n_repeat_words",  # words within a 3-word window that occurs twice or more
    "n_lines",  # lines with a word
    "n_digits",
    "n_capitals",  # capitals A-Z
    "n_stops",  # sentence ends
)


def repeated_window_words(words: list[bytes], size: int = 3) -> int:
    """Words that lie in some ``size``-word window found at least twice, the first time included."""
    n_windows = len(words) - size + 1
    if n_windows < 2:
        return 0
    # Hashes of bytes differ between processes, so they are compared within one text only.
    ids = np.fromiter(map(hash, words), np.int64, len(words))
    windows = ids[:n_windows].copy()
    for shift in range(1, size):
        windows = windows * _MIX + ids[shift : shift + n_windows]
    _, numbers, counts = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = np.flatnonzero(counts[numbers] > 1)
    if not len(repeated):
        return 0
    covered = np.zeros(len(words), bool)
    for shift in range(size):
        covered[repeated + shift] = True
    return int(covered.sum())


def _without(data: bytes, characters: bytes) -> int:
    """How many bytes of ``data`` are among ``characters``."""
    return len(data) - len(data.translate(None, characters))


def text_stats(text: str | None) -> tuple[int, ...]:
    """The counts named in STATS; all zero for a null or empty text."""
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text or "") - _without(data, SPACES),
        _without(data, SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
        len(lines),
        _without(data, DIGITS),
        _without(data, CAPITALS),
        _without(data, STOPS),
    )


def rates(stats: pd.DataFrame) -> pd.DataFrame:
    """Measures of texts that don't depend on their size, from the counts of STATS.

    A text without words has zeros.
    """
    words, lines = stats.n_words.clip(lower=1), stats.n_lines.clip(lower=1)
    return pd.DataFrame(
        {
            "symbols_per_word": stats.n_symbols / words,
            "digits_per_word": stats.n_digits / words,
            "stops_per_word": stats.n_stops / words,
            "capital_share": stats.n_capitals / stats.word_chars.clip(lower=1),
            "mean_word_length": stats.word_chars / words,
            "repeated_share": stats.n_repeat_words / words,
            "duplicate_line_share": stats.n_dup_lines / lines,
            "words_per_line": stats.n_words / lines,
        }
    )


def measure(texts: pd.Series) -> pd.DataFrame:
    """STATS and RATES of every text."""
    stats = pd.DataFrame([text_stats(text) for text in texts], columns=list(STATS), dtype="int64")
    return pd.concat([stats, rates(stats)], axis=1)


RATES = tuple(rates(pd.DataFrame(columns=list(STATS), dtype="int64")).columns)


def measures_of(text: Column) -> Column:
    """Struct of STATS and RATES, over the whole text."""
    return F.pandas_udf(measure, ", ".join([f"{x} long" for x in STATS] + [f"{x} double" for x in RATES]))(text)
