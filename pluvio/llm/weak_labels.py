"""A quality classifier trained without labels.

Overlapping heuristics each vote good, bad or nothing on every document.  Expectation
maximisation estimates how accurate each heuristic is from how they agree, which turns the
votes into a probability per document.  Those probabilities train a linear scorer over hashed
byte trigrams and bucketed measures, which then scores every document, also those on which
no heuristic voted.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.llm.text_stats import RATES, measure, measures_of

#: Name: (good if, bad if), over RATES; neither: no vote.  Most look for one fault and say
#: nothing of documents without it, since those may have another.
LABELLERS = {
    "symbols": ("false", "symbols_per_word > 0.1"),
    "capitals": ("false", "capital_share > 0.3"),
    "repetition": ("false", "repeated_share > 0.3"),
    "lines": ("false", "duplicate_line_share > 0.4"),
    "unpunctuated": ("false", "stops_per_word < 0.01 OR stops_per_word > 0.5"),
    "prose": ("symbols_per_word < 0.02 AND capital_share < 0.1 AND repeated_share < 0.2", "false"),
    "sentences": ("stops_per_word > 0.03 AND stops_per_word < 0.3", "false"),
}
#: Trigrams are hashed into 2 to this power bins.
BITS = 15
_BUCKETS = 16


def votes() -> Column:
    """One digit per labeller: 2 good, 1 bad, 0 no vote."""
    digit = "CASE WHEN {} THEN '2' WHEN {} THEN '1' ELSE '0' END"
    return F.concat(*(F.expr(digit.format(good, bad)) for good, bad in LABELLERS.values()))


def fit_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of good for each row of ``patterns`` (votes by labeller: 2, 1 or 0).

    Each labeller has, for either class, a probability of every vote; rounds of expectation
    maximisation start from the belief that one bad vote makes a document bad.  Half a count is added everywhere, so no
    probability reaches zero.
    """
    good = np.where((patterns == 1).any(1), 0.1, 0.9)
    one_hot = np.stack([patterns == vote for vote in range(3)], axis=2).astype(float)
    for _ in range(rounds):
        log_odds = np.zeros(len(patterns))
        for sign, weight in ((1, good * counts), (-1, (1 - good) * counts)):
            tally = np.einsum("p,plv->lv", weight, one_hot) + 0.5
            chance = tally / tally.sum(1, keepdims=True)
            log_odds += sign * (np.einsum("plv,lv->p", one_hot, np.log(chance)) + np.log(weight.sum() + 0.5))
        good = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return good


def _text_bins(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigrams of the whole text and the square roots of their shares, times ten."""
    data = np.frombuffer((text or "").encode(), np.uint8).astype(np.uint32)
    trigrams = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS)
    counts = np.bincount(trigrams, minlength=1 << BITS)
    used = np.flatnonzero(counts)
    return used, 10 * np.sqrt(counts[used] / max(1, len(trigrams)))


def features(texts: pd.Series) -> pd.DataFrame:
    """``bins`` and ``weights`` of every text: its trigrams, and one bin for the bucket of each of RATES."""
    buckets = np.minimum(_BUCKETS - 1, 4 * np.log2(1 + 4 * measure(texts)[list(RATES)].to_numpy())).astype(int)
    buckets += (1 << BITS) + _BUCKETS * np.arange(len(RATES))
    rows = [(*map(np.concatenate, zip(_text_bins(t), (b, np.ones(len(b))))),) for t, b in zip(texts, buckets)]
    return pd.DataFrame(rows, columns=["bins", "weights"])


def train_scorer(bins: list[np.ndarray], weights: list[np.ndarray], good: np.ndarray, rounds: int = 150) -> np.ndarray:
    """Weights of a logistic scorer for the soft labels ``good``; the last one is the intercept."""
    rows = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
    columns, values = np.concatenate(bins), np.concatenate(weights)
    scorer = np.zeros((1 << BITS) + _BUCKETS * len(RATES) + 1)
    speed, squares = np.zeros_like(scorer), np.zeros_like(scorer)
    for _ in range(rounds):
        scores = np.bincount(rows, scorer[columns] * values, len(bins)) + scorer[-1]
        error = 1 / (1 + np.exp(-np.clip(scores, -30, 30))) - good
        slope = np.bincount(columns, error[rows] * values, len(scorer)) / len(bins)
        slope[-1] = error.mean()
        squares = 0.9 * squares + 0.1 * slope**2
        speed = 0.9 * speed + 0.1 * slope
        scorer -= 0.03 * speed / (np.sqrt(squares) + 1e-6)
    return scorer


def fit_scorer(docs: DataFrame, max_trained: int = 4_000) -> np.ndarray:
    """A scorer from documents (doc_id, text) alone.

    The accuracies are estimated from the votes on all documents, counted by pattern: at most
    3 to the number of labellers rows.  The scorer is trained on at most ``max_trained``
    documents, chosen by a hash of their id; rows without an id only vote.  With no document to
    train on every weight is zero, so every chance is one half.
    """
    counted = (
        docs.select(measures_of(F.col("text")).alias("measures"))
        .select("measures.*")
        .groupBy(votes().alias("votes"))
        .count()
        .toPandas()
        .sort_values("votes")
    )
    if counted.empty:
        return np.zeros((1 << BITS) + _BUCKETS * len(RATES) + 1)
    patterns = np.array([list(map(int, vote)) for vote in counted["votes"]])
    chance = dict(zip(counted["votes"], fit_accuracies(patterns, counted["count"].to_numpy(float))))
    chosen = docs.select("doc_id", "text").orderBy(F.xxhash64("doc_id"), "doc_id").select("doc_id").limit(max_trained)
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen.distinct()), "doc_id")  # at most max_trained ids
        .select(
            "doc_id",
            measures_of(F.col("text")).alias("measures"),
            F.pandas_udf(features, "bins array<int>, weights array<float>")("text").alias("features"),
        )
        .select("doc_id", "measures.*", "features.*")
        .select("doc_id", votes().alias("votes"), "bins", "weights")
        .toPandas()
        .sort_values("doc_id")
    )
    if sample.empty:
        return np.zeros((1 << BITS) + _BUCKETS * len(RATES) + 1)
    return train_scorer(list(sample["bins"]), list(sample["weights"]), sample["votes"].map(chance).to_numpy())


def good_chance(text: Column, scorer: np.ndarray) -> Column:
    """Probability, by ``scorer``, that a text is good; a null or empty text is scored as one without words."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        found = features(texts)
        scores = [scorer[b] @ w + scorer[-1] for b, w in zip(found["bins"], found["weights"])]
        return pd.Series(1 / (1 + np.exp(-np.clip(scores, -30, 30))), dtype="float64")

    return score(text)
