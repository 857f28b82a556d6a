"""The Merkle manifest against a tree built node by node, on rows made up here."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from pluvio.llm import merkle, queries


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root and, for each leaf, the siblings before and after it on each level."""
    nodes, paths = [(leaf, [at]) for at, leaf in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [nodes[at : at + fanout] for at in range(0, len(nodes), fanout)]
        for run in runs:
            for slot, (_, under) in enumerate(run):
                for leaf in under:
                    paths[leaf].append(tuple("".join(node for node, _ in part) for part in (run[:slot], run[slot + 1 :])))
        nodes = [(digest(*(node for node, _ in run)), [leaf for _, under in run for leaf in under]) for run in runs]
    return nodes[0][0], paths


@pytest.mark.parametrize("fanout, block", [(2, merkle.BLOCK), (2, 4), (3, 9)])
def test_manifest_equals_a_tree_built_node_by_node(spark, monkeypatch, fanout, block):
    monkeypatch.setattr(merkle, "BLOCK", block)
    groups = ["a"] * 21 + ["é"] * 8 + [None] * 5 + ["", "b", "b", "b"]
    rows = [(at % 11, group, digest(f"{at}"), at, "x") for at, group in enumerate(groups)]
    rows += [(None, "a", digest("null"), 1, "x"), rows[3], rows[3]]
    names = "id long, kind string, seal string, place int, tree string"  # two named like internal columns
    found = merkle.manifest(spark.createDataFrame(rows, names), "seal", "kind", "id", fanout)

    expected, subroots = [], []
    for kind in sorted(set(groups), key=lambda k: (k is not None, (k or "").encode())):
        leaves = sorted(((row[0] is not None, row[0], row[2]), row) for row in rows if row[1] == kind)
        subroot, paths = tree([row[2] for _, row in leaves], fanout)
        subroots.append((subroot, [row for _, row in leaves], paths))
    root, above = tree([subroot for subroot, *_ in subroots], fanout)
    for (subroot, leaves, paths), onward in zip(subroots, above):
        expected += [(row, row[2], subroot, root, path + onward) for row, path in zip(leaves, paths)]
    got = [(tuple(r.row), r.leaf, r.subroot, r.root, [tuple(run) for run in r.path]) for r in found.collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert found.where(merkle.folded(F.col("leaf"), F.col("path")) != F.col("root")).isEmpty()


def test_no_rows_and_one_row(spark):
    one = spark.createDataFrame([(1, None, "d")], "id long, kind string, seal string")
    assert merkle.manifest(one.limit(0), "seal", "kind", "id").collect() == []
    (only,) = merkle.manifest(one, "seal", "kind", "id").collect()
    assert (only.leaf, only.subroot, only.root, only.path) == ("d", "d", "d", [])


def test_changed_documents_do_not_give_the_root(spark, scratch):
    rows = [(at, "text é", "en" if at % 3 else None, None, None if at == 4 else at) for at in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in queries.dataset_manifest(spark, scratch, lambda doc_id: doc_id.isin(2, 4)).collect()}
    assert [at for at, r in found.items() if not r.verified] == [2]  # a null n_chars cannot change
    assert found[1].leaf == digest("1:1", "-", "2:en", "1:1", "7:text é")
    assert len({r.root for r in found.values()}) == 1 and len({r.subroot for r in found.values()}) == 2
    of_null = tree([found[at].leaf for at in (0, 3, 6)], 2)[1][0]
    assert found[0].proof_sha256 == digest(*(part for run in of_null for part in run), found[1].subroot)
