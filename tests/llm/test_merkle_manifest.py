"""The manifest equals one built by hand, level by level, in one place."""

from __future__ import annotations

from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tillroll.llm import merkle_manifest as mm

SCHEMA = "doc_id bigint, lang string, text string, _node string"


def h(text):
    return sha256(text.encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def by_hand(leaves):
    """The root of the leaves, and for each the siblings of every level as text before and after it."""
    paths, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for path, n in zip(paths, at, strict=True):
            run = n - n % 8
            path.append(("".join(nodes[run:n]), "".join(nodes[n + 1 : run + 8])))
        at = [n // 8 for n in at]
        nodes = [h("".join(nodes[k : k + 8])) for k in range(0, len(nodes), 8)]
    return nodes[0], paths


def expected(rows):
    def order(row):
        return (row[1] is not None, (row[1] or "").encode(), row[0] is not None, row[0] or 0, leaf(row))

    def leaf(row):
        return h("".join(map(field, row[:3])))

    groups = [list(rows) for _, rows in groupby(sorted(rows, key=order), key=lambda row: row[1])]
    trees = [by_hand([leaf(row) for row in group]) for group in groups]
    root, tops = by_hand([subroot for subroot, _ in trees])
    out = []
    for group, (subroot, paths), top in zip(groups, trees, tops, strict=True):
        for row, path in zip(group, paths, strict=True):
            node = h("".join(map(field, (row[0], row[1], row[2] and row[2].lower()))))
            for before, after in path + top:
                node = h(before + node + after)
            proof = h("".join(before + after for before, after in path + top))
            out.append((row[0], leaf(row), subroot, root, proof, node, node == root))
    return out


def found(spark, rows):
    docs = spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA).repartition(3)
    docs = docs.withColumn("leaf", mm.row_digest("doc_id", "lang", "text"))
    docs = docs.withColumn("text", F.lower("text")).withColumn("changed", mm.row_digest("doc_id", "lang", "text"))
    return [tuple(r) for r in mm.manifest(docs, changed_col="changed").collect()]


def key(row):
    return tuple(str(value) for value in row)


@pytest.mark.parametrize("large", [0, 1, 8, 9, 65, 9000])
def test_equals_a_manifest_built_by_hand(spark, large):
    rows = [(n, "en", f"Text {n}" if n % 3 else f"text {n}") for n in range(large)]
    rows += [(n, lang, text) for n, (lang, text) in enumerate([(None, "A"), (None, None), ("", ""), ("é", "É"), ("z", "x" * 100_000)])]
    rows += [(None, "en", "No id"), (7, "fr", "Twice"), (7, "fr", "Twice"), (7, "fr", "other")]
    assert sorted(found(spark, rows), key=key) == sorted(expected(rows), key=key)


def test_one_row_and_none(spark):
    assert found(spark, [(1, None, "x")]) == expected([(1, None, "x")])
    assert found(spark, []) == []


def test_a_version_shares_all_but_the_ancestors():
    block = mm.Block([h(str(n)) for n in range(600)], whole=True)
    before = [list(level) for level in block.levels]
    copied = block.replace(77, h("new"))
    changed = mm.Block([*before[0][:77], h("new"), *before[0][78:]], whole=True)
    assert block.levels == before and copied[-1] == changed.root
    assert [len(set(a) - set(b)) for a, b in zip(changed.levels, before, strict=True)] == [1] * len(copied)
