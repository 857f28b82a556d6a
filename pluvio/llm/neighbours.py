"""Nearest vectors by cosine, through a hierarchical k-means tree.

The tree is fitted on a bounded sample; then every vector goes down to its leaf.  A query
walks the tree best bin first: a priority queue always opens the branch whose centre is
nearest, so leaves come in a promising order.  How many leaves a query visits is calibrated:
a set of trial queries is compared with all vectors, and visits widen until the leaves hold
the wanted share of their true neighbours.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.session import materialize

#: Vectors of a leaf that one task compares with the queries visiting it.
BLOCK = 4_096


class Tree(NamedTuple):
    """``children[i]``: the nodes under node i, none for a leaf; ``centres``: unit vectors."""

    children: list[list[int]]
    centres: np.ndarray

    def leaves(self, query: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves for a unit vector, best bin first."""
        nearness = -(self.centres @ query)
        queue, found = [(0.0, 0)], []
        while queue and len(found) < most:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                found.append(node)
            for child in self.children[node]:
                heapq.heappush(queue, (float(nearness[child]), child))
        return found


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; scaling by the largest component first keeps huge ones finite."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def fit_tree(vectors: np.ndarray, n_leaves: int, branches: int = 8, rounds: int = 8) -> Tree:
    """Splits unit vectors by k-means, largest node first, until there are ``n_leaves`` leaves."""
    random = np.random.default_rng(1)
    children, centres = [[]], [vectors.mean(axis=0) if len(vectors) else np.zeros(vectors.shape[1])]
    queue, n = [(-len(vectors), 0, vectors)], 1
    while queue and n < n_leaves:
        size, node, inside = heapq.heappop(queue)
        starts = np.unique(inside, axis=0)
        if len(starts) < 2:
            continue
        centre = starts[random.permutation(len(starts))[:branches]]
        for _ in range(rounds):
            nearest = (inside @ centre.T).argmax(axis=1)
            sums = np.stack([inside[nearest == k].sum(axis=0) for k in range(len(centre))])
            lengths = np.linalg.norm(sums, axis=1, keepdims=True)
            centre = np.where(lengths > 1e-12, sums / np.maximum(lengths, 1e-12), centre)
        nearest = (inside @ centre.T).argmax(axis=1)
        for k in np.unique(nearest):
            children[node].append(len(children))
            heapq.heappush(queue, (-int((nearest == k).sum()), len(children), inside[nearest == k]))
            children.append([])
            centres.append(centre[k])
        n += len(children[node]) - 1
    return Tree(children, np.array(centres))


def top(query_ids, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest of ``vectors`` for each query but itself: query_id, vec_id, score; ties to smaller ids."""
    found = []
    queries, vectors = unit(queries), unit(vectors)
    for query_id, query, row in zip(query_ids, queries, queries @ vectors.T):
        others = np.where(ids == query_id, -np.inf, row)
        least = np.partition(others, -k)[-k] if len(others) > k else -np.inf
        near = np.flatnonzero((others >= least - 1e-9) & (ids != query_id))
        # Products of matrices round by position; this sum gives equal vectors equal scores.
        scores = (vectors[near] * query).sum(axis=1)
        best = np.lexsort((ids[near], -scores))[:k]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": scores[best]}))
    return pd.concat(found) if found else pd.DataFrame(columns=["query_id", "vec_id", "score"])


_HIT = "query_id long, vec_id long, score double"


def _best(hits: DataFrame, k: int) -> DataFrame:
    """The ``k`` best hits of each query as ``hits``; at most k from each block come together."""
    ranked = F.sort_array(F.collect_set(F.struct((-F.col("score")).alias("far"), "vec_id")))
    return hits.groupBy("query_id").agg(F.slice(ranked, 1, k).alias("hits"))


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.97,
    leaf_size: int = 500,
    max_fitted: int = 20_000,
    n_trials: int = 200,
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (cosine) of about the ``k`` nearest vectors.

    Both inputs have vec_id and embedding.  A query does not find its own vec_id; ties go to
    smaller ids.  Vectors that are null, zero, or hold null or non-finite components take no
    part, nor do those of another length than most.  Different vectors under one id are neighbours
    of others each by its own score, and never of each other.

    The tree is fitted on at most ``max_fitted`` vectors and calibrated on ``n_trials`` queries
    compared with all vectors, both chosen by a hash; every vector is indexed.
    """
    usable = (
        "vec_id IS NOT NULL AND exists(embedding, x -> x <> 0) AND "
        "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"
    )
    as_doubles = F.col("embedding").cast("array<double>").alias("embedding")
    vectors, queries = (d.where(usable).select("vec_id", as_doubles) for d in (vectors, queries))
    lengths = vectors.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return queries.selectExpr("vec_id query_id", "1 rank", "vec_id", "0D score").limit(0)
    right_length = F.size("embedding") == lengths["length"]
    vectors, queries = vectors.where(right_length), queries.where(right_length)

    by_hash = lambda rows, n: rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n).toPandas()
    sample = by_hash(vectors, max_fitted)
    n_leaves = min(lengths["count"] // leaf_size, max_fitted // 20)  # so the tree that tasks get stays small
    tree = fit_tree(unit(np.stack(sample["embedding"])), max(1, n_leaves))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=[tree.leaves(v, 1)[0] for v in unit(np.stack(batch["embedding"]))])

    placed = materialize(vectors.mapInPandas(place, "vec_id long, embedding array<double>, leaf int"), "leaves")

    trials = by_hash(queries, n_trials)
    if trials.empty:
        return queries.selectExpr("vec_id query_id", "1 rank", "vec_id", "0D score").limit(0)
    trial_ids, trial_vectors = trials["vec_id"].to_numpy(), np.stack(trials["embedding"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                near = top(trial_ids, trial_vectors, batch["vec_id"].to_numpy(), np.stack(batch["embedding"]), k)
                yield near.merge(batch[["vec_id", "leaf"]].drop_duplicates(), on="vec_id")

    true = placed.mapInPandas(compare, f"{_HIT}, leaf int")
    true = true.groupBy("query_id").agg(
        F.slice(F.sort_array(F.collect_set(F.struct((-F.col("score")).alias("far"), "vec_id", "leaf"))), 1, k).alias("hits")
    )
    unit_trials = dict(zip(trial_ids, unit(trial_vectors)))
    visits = []  # for each true neighbour, how many leaves are visited until it is found
    for row in true.collect():
        order = {leaf: at for at, leaf in enumerate(tree.leaves(unit_trials[row["query_id"]], len(tree.children)), 1)}
        visits += [order[hit["leaf"]] for hit in row["hits"]]
    visited = int(np.quantile(visits, recall, method="higher")) if visits else 1

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=[tree.leaves(v, visited) for v in unit(np.stack(batch["embedding"]))])

    # Leaves are dealt into blocks, so many equal vectors do not meet in one task.
    blocks = placed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    dealt = placed.join(F.broadcast(blocks), "leaf").select(  # one row for each leaf: max_fitted / 20 and a few at most
        "leaf", F.pmod(F.xxhash64("vec_id"), "blocks").alias("block"), "vec_id", "embedding", F.lit(False).alias("asks")
    )
    asking = (
        queries.mapInPandas(visit, "vec_id long, embedding array<double>, leaf array<int>")
        .withColumn("leaf", F.explode("leaf"))
        .join(F.broadcast(blocks), "leaf")
        .select("leaf", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "vec_id", "embedding", F.lit(True))
    )

    def search(group: pd.DataFrame) -> pd.DataFrame:
        asks, there = group[group["asks"]], group[~group["asks"]]
        if asks.empty or there.empty:
            return pd.DataFrame(columns=["query_id", "vec_id", "score"])
        return top(asks["vec_id"].to_numpy(), np.stack(asks["embedding"]), there["vec_id"].to_numpy(), np.stack(there["embedding"]), k)

    hits = dealt.union(asking).groupBy("leaf", "block").applyInPandas(search, _HIT)
    return _best(hits, k).select("query_id", F.posexplode("hits").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"), (-F.col("hit.far")).alias("score")
    )
