"""Quality rules learned as a decision list from labelled documents.

Sequential covering: grow a conjunction of thresholds that picks out low-quality documents,
prune it on rows it was not grown on, keep it if it is precise and no product of chance, set
aside what it covers, and repeat.  The rules read as plain Spark conditions and run in their learned order.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.llm.text_stats import RATES, STATS, measures_of


class Condition(NamedTuple):
    """``measure > threshold`` if ``above``, else ``measure <= threshold``."""

    measure: str
    above: bool
    threshold: float

    def holds(self, values: pd.DataFrame) -> np.ndarray:
        return (values[self.measure].to_numpy() > self.threshold) == self.above

    def sql(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def _covered(rule: Rule, values: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([np.ones(len(values), bool), *(c.holds(values) for c in rule)])


def _best_condition(values: pd.DataFrame, bad: np.ndarray, n_thresholds: int) -> Condition | None:
    """The condition with the largest information gain over the rows, if any gains."""
    before = np.log2(bad.mean())
    best, best_gain = None, 1e-9
    for measure in values:
        column = np.sort(values[measure].to_numpy())
        cuts = np.unique(column[np.linspace(0, len(column) - 1, n_thresholds).astype(int)])
        middles = (cuts[1:] + cuts[:-1]) / 2
        for threshold in middles:
            over = values[measure].to_numpy() > threshold
            for above in (True, False):
                chosen = over == above
                hits = (bad & chosen).sum()
                if hits and (gain := hits * (np.log2(hits / chosen.sum()) - before)) > best_gain:
                    best, best_gain = Condition(measure, above, float(threshold)), gain
    return best


def _precision(rule: Rule, values: pd.DataFrame, bad: np.ndarray) -> float:
    """Laplace-corrected share of bad rows among those that the rule covers."""
    covered = _covered(rule, values)
    return ((bad & covered).sum() + 1) / (covered.sum() + 2)


def _counts(rule: Rule, values: pd.DataFrame, bad: np.ndarray, min_precision: float, n_tried: int) -> bool:
    """Whether the rule is precise on the rows, and more so than the best of ``n_tried`` random rules.

    The chance that random rows are bad as often as those covered is bounded by Chernoff's
    inequality.  So a faultless rule needs few rows where bad ones are rare.
    """
    covered = _covered(rule, values)
    n, share = covered.sum(), bad.mean()
    precision = (bad & covered).sum() / max(n, 1)
    if precision < min_precision or precision <= share:
        return False
    surprise = precision * np.log(precision / share)
    if precision < 1:
        surprise += (1 - precision) * np.log((1 - precision) / (1 - share))
    return n * surprise > np.log(n_tried / 0.01)


def learn_rules(
    values: pd.DataFrame,
    bad: np.ndarray,
    min_precision: float = 0.97,
    max_conditions: int = 4,
    n_thresholds: int = 40,
) -> list[Rule]:
    """Ordered rules that single out ``bad`` rows by the columns of ``values``.

    A third of the rows is kept for pruning.  A rule has to count on all rows together; if
    it doesn't, the next one is grown without its first measure.  Learning ends when
    no bad row or no measure is left; with one class only there are no rules.
    """
    bad = np.asarray(bad, bool)
    held_out = np.random.default_rng(1).random(len(values)) < 1 / 3
    grow, grow_bad = values[~held_out], bad[~held_out]
    prune, prune_bad = values[held_out], bad[held_out]
    rules: list[Rule] = []
    usable = list(values)
    while usable and grow_bad.any() and not grow_bad.all():
        rule: Rule = ()
        covered = np.ones(len(grow), bool)
        while len(rule) < max_conditions and not grow_bad[covered].all():
            condition = _best_condition(grow.loc[covered, usable], grow_bad[covered], n_thresholds)
            if condition is None:
                break
            # A stricter threshold replaces an earlier one on the same side.
            rule = (*(c for c in rule if c[:2] != condition[:2]), condition)
            covered = _covered(rule, grow)
        if not rule:
            break
        left, left_bad = pd.concat([grow, prune]), np.append(grow_bad, prune_bad)
        shorter = sorted((rule[:n] for n in range(1, len(rule) + 1)), key=lambda r: -_precision(r, prune, prune_bad))
        n_tried = 2 * n_thresholds * values.shape[1]
        first = rule[0].measure
        rule = next((r for r in shorter if _counts(r, left, left_bad, min_precision, n_tried ** len(r))), ())
        if not rule:
            usable.remove(first)
            continue
        rules.append(rule)
        usable = list(values)
        grow_bad, grow = (x[~_covered(rule, grow)] for x in (grow_bad, grow))
        prune_bad, prune = (x[~_covered(rule, prune)] for x in (prune_bad, prune))
    return rules


def first_rule(rules: list[Rule]) -> Column:
    """Number (from 1) of the first rule that a row of RATES meets; null if none does."""
    verdict = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        verdict = F.when(F.expr(" AND ".join(c.sql() for c in rule)), number).otherwise(verdict)
    return verdict


def learn_from_labels(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> list[Rule]:
    """Rules from documents (doc_id, text) and labels (doc_id, quality: 0 is low).

    At most ``max_labelled`` labelled documents are learned from, chosen by a hash of their
    id; only their measures reach the driver.  Labels without an id or a quality don't count.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(max_labelled)
    )
    # At most max_labelled rows of two numbers are broadcast.
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = (
        labelled.select("doc_id", "quality", measures_of(F.col("text")).alias("measures"))
        .select("doc_id", "quality", *(f"measures.{name}" for name in RATES))
        .toPandas()
        .sort_values(["doc_id", "quality"], ignore_index=True)
    )
    return learn_rules(sample[list(RATES)], sample["quality"].to_numpy() == 0)


def judge(docs: DataFrame, rules: list[Rule], keep: str, min_words: int = 50) -> DataFrame:
    """Column ``keep`` of ``docs`` with the counts of STATS, ``base_failed``, ``rule`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or over half of them in repeated 3-word
    windows; so a null or empty text fails.  ``rule``: the first learned rule met, if any.
    A document is kept when it neither fails the base nor meets a rule.
    """
    base_failed = f"n_words < {min_words} OR 100 * n_repeat_words > 50 * n_words"
    return (
        docs.select(keep, measures_of(F.col("text")).alias("measures"))
        .select(keep, "measures.*")
        .select(keep, *STATS, F.expr(base_failed).alias("base_failed"), first_rule(rules).alias("rule"))
        .withColumn("kept", F.expr("NOT base_failed AND rule IS NULL"))
    )


def keep_good(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``docs``, with every column as it was, without the documents that :func:`judge` rejects."""
    rows = docs.select(F.struct("*").alias("document"), "text")
    return judge(rows, rules, "document").where("kept").select("document.*")
