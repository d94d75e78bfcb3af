"""The Merkle manifest against one built in plain Python, on made-up rows."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from merchlens.llm.manifest import folded, leaf_hash, manifest, proof_hash, proofs

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, tree string, hash string, place int"


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row.doc_id, row.source, row.lang, row.n_chars, row.text)))


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The last node, and for each node the hashes beside its way."""
    at, beside = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for k, found in enumerate(beside):
            first = at[k] - at[k] % 8
            found += nodes[first : at[k]] + nodes[at[k] + 1 : first + 8]
            at[k] //= 8
        nodes = [h(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], beside


def expected(rows: list) -> dict[tuple, tuple[str, str, str]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row.lang].append(row)
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    tops, found = [], []
    for lang in order:
        members = sorted(groups[lang], key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r)))
        top, beside = climb([leaf(r) for r in members])
        tops.append(top)
        found.append(list(zip(members, beside)))
    root, above = climb(tops)
    return sorted((r.doc_id is not None, r.doc_id or 0, leaf(r), top, root, h(*way, *up))
                  for top, up, members in zip(tops, above, found) for r, way in members)


def check(docs) -> None:
    built = manifest(docs)
    found = proofs(built).select("id", "leaf", "subroot", "root", proof_hash(F.col("proof")).alias("proof"),
                                 (folded(F.col("leaf"), F.col("proof")) == F.col("root")).alias("verified")).collect()
    assert all(r.verified for r in found)
    want = expected(docs.collect())
    assert sorted((r.id is not None, r.id or 0, *r[1:5]) for r in found) == want
    assert built.root() == want[0][4]


def test_groups_of_all_sizes(spark):
    """One group above a stored subtree, one of a single row, copies, and nulls."""
    rows = [(i, f"text {i} é", "en", None if i % 7 else "s", i, "t", "h", 1) for i in range(1100)]
    rows += [(i, None, lang, "s", None, "t", "h", 1) for lang, n in (("de", 1), ("fr", 8), ("Z", 9), ("", 3), ("é", 2), (None, 65)) for i in range(n)]
    rows += [(None, "", None, None, None, None, None, None)] + rows[:3] * 3 + [(5, "other text", "en", "s", 1, "t", "h", 1)]
    docs = spark.createDataFrame(rows, COLUMNS).repartition(5)
    check(docs)
    assert manifest(docs.repartition(3)).root() == manifest(docs).root()


def test_more_groups_than_one_run(spark):
    check(spark.createDataFrame([(i, "x", f"l{i % 20}", "s", 1, "t", "h", 1) for i in range(60)], COLUMNS))


def test_changed_rows_do_not_lead_to_the_root(spark):
    docs = spark.createDataFrame([(i, "Text" if i % 2 else "text", "en", "s", 4, "t", "h", 1) for i in range(30)], COLUMNS)
    copy = leaf_hash({c: F.lower("text") if c == "text" else F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")})
    found = proofs(manifest(docs, carried={"copy": copy})).select("id", (folded(F.col("carried.copy"), F.col("proof")) == F.col("root")).alias("same"))
    assert {r.id: r.same for r in found.collect()} == {i: i % 2 == 0 for i in range(30)}


def test_empty_table(spark):
    built = manifest(spark.createDataFrame([], COLUMNS))
    assert built.root() is None and proofs(built).collect() == []
