"""A Merkle manifest of a data set: one root hash, and a proof for every row.

Each row becomes a leaf, the hash of its fields. Within a group (such as a
language) leaves stand in the order of their ids, and every eight consecutive
nodes are hashed into one of the next level, until one is left. The groups'
last nodes lead to the root in the same way. Whoever knows the root can check
any row against its proof, the hashes beside its way up.

Of the levels, only every third is written to the shared folder. Proofs are
made per aligned subtree of up to 512 stored nodes: the levels between are
computed again from the stored ones, give their hashes to the proofs, and are
dropped. No task holds more than one such subtree at a time, however large a
group is.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from merchlens.llm.corpus import staged

#: Nodes hashed into one, and levels from one stored level to the next.
FANOUT, STRIDE = 8, 3
SUBTREE = FANOUT**STRIDE
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def leaf_hash(fields: dict[str, Column] | tuple[str, ...] = FIELDS) -> Column:
    """Hash of a row's fields, each as `-` if null, or else as the number of its
    bytes, a colon and its value, so that no two rows read alike."""
    def written(field: Column) -> Column:
        value = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    columns = fields.values() if isinstance(fields, dict) else map(F.col, fields)
    return digest(F.concat(*map(written, columns)))


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """`rows` with their number within `tree` (`place`, from 0) and the tree's
    number of rows (`total`). The sort is spread over ranges of all keys, and
    only the row counts of the ranges are added up."""
    in_ranges = staged(rows.orderBy("tree", *order).select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "in-order")
    ranges = in_ranges.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part")) - F.col("rows")
    ranges = ranges.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("total"))
    return in_ranges.join(ranges, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("part", "row", "shift")


@F.pandas_udf(ArrayType(ArrayType(StringType())))
def levels_between(hashes: pd.Series, total: pd.Series) -> pd.Series:
    """The levels of each subtree, from the stored one to the next stored one.
    Once the whole tree has come down to one node, that node stays."""
    def climb(level, nodes: int) -> list[list[str]]:
        levels = [list(level)]
        for _ in range(STRIDE):
            below = levels[-1]
            if nodes > 1:
                below = [sha256("".join(below[i : i + FANOUT]).encode()).hexdigest() for i in range(0, len(below), FANOUT)]
                nodes = -(-nodes // FANOUT)
            levels.append(below)
        return levels
    return pd.Series([climb(*one) for one in zip(hashes, total)], dtype=object)


def subtrees(nodes: DataFrame) -> DataFrame:
    """Stored nodes as aligned subtrees: (tree, block, total, nodes in order, levels)."""
    own = [c for c in nodes.columns if c not in ("tree", "total", "place")]
    blocks = nodes.groupBy("tree", F.floor(F.col("place") / SUBTREE).alias("block")).agg(
        F.first("total").alias("total"), F.array_sort(F.collect_list(F.struct("place", *own))).alias("nodes"))
    return blocks.withColumn("levels", levels_between("nodes.hash", "total"))


def tops(nodes: DataFrame) -> DataFrame:
    """The next stored level."""
    return subtrees(nodes).select("tree", F.col("block").alias("place"), F.ceil(F.col("total") / SUBTREE).alias("total"),
                                  F.col("levels")[STRIDE][0].alias("hash"))


def stored_levels(nodes: DataFrame) -> list[DataFrame]:
    """`nodes` and the stored levels above, up to one node per tree."""
    levels = [staged(nodes, "manifest-nodes")]
    left = levels[0].agg(F.max("total")).first()[0] or 0
    while left > 1:
        levels.append(staged(tops(levels[-1]), "manifest-nodes"))
        left = -(-left // SUBTREE)
    return levels


def siblings(place: Column) -> Column:
    """What stands before and after a node of a subtree and its parents in their runs."""
    def beside(level: int) -> Column:
        at = F.floor(place / FANOUT**level).cast("int")
        first = at - at % FANOUT
        nodes = F.col("levels")[level]
        return F.when(F.col("total") > FANOUT**level, F.struct(
            F.array_join(F.slice(nodes, first + 1, at - first), "").alias("before"),
            F.array_join(F.slice(nodes, at + 2, first + FANOUT - at - 1), "").alias("after")))
    return F.filter(F.array(*map(beside, range(STRIDE))), lambda s: s.isNotNull())


def proofs_below(nodes: DataFrame, above: DataFrame, given: list[str]) -> DataFrame:
    """Each stored node with its proof, from the proofs of the stored level above,
    which also hands down its columns `given`."""
    blocks = subtrees(nodes).join(above.select("tree", F.col("place").alias("block"), F.col("proof").alias("rest"), *given), ["tree", "block"])
    own = F.transform("nodes", lambda node, i: F.struct(node.alias("node"), siblings(i).alias("own")))
    return blocks.select("tree", "rest", *given, F.explode(own).alias("found")).select(
        "tree", "found.node.*", *given, F.concat("found.own", "rest").alias("proof"))


@dataclass
class Manifest:
    """Stored levels: of the rows in their groups, and of the groups."""

    rows: list[DataFrame]
    groups: list[DataFrame]

    def root(self) -> str | None:
        """The hash of everything; None if there are no rows."""
        top = self.groups[-1].select("hash").first()
        return top and top[0]


def manifest(docs: DataFrame, group: str = "lang", order: str = "doc_id", leaf: Column | None = None, carried: dict[str, Column] | None = None) -> Manifest:
    """The manifest of `docs`, with one leaf per row.

    Rows ascend by `order` within their `group`, nulls first; rows with the same
    id stand in the order of their hashes, so equal tables have equal roots.
    `carried` are further values to keep beside each leaf. A null group is a
    group of its own, before the others; an empty table has no root.
    """
    # The last column keeps equal rows apart, so that a sort can deal them to several tasks.
    leaves = staged(docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"), F.col(order).alias("id"),
        (leaf_hash() if leaf is None else leaf).alias("hash"),
        F.struct(F.lit(True).alias("kept"), *[c.alias(n) for n, c in (carried or {}).items()]).alias("carried"),
        F.monotonically_increasing_id().alias("copy")), "manifest-leaves")
    rows = stored_levels(numbered(leaves, ["id", "hash", "copy"]).drop("copy"))
    ends = rows[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "hash")
    return Manifest(rows, stored_levels(numbered(ends, ["group"])))


def proofs(of: Manifest) -> DataFrame:
    """Every row's proof: id, leaf, subroot (of its group), root, proof (a list of
    what stands before and after on each level, from the leaf up) and the carried
    values."""
    above = of.groups[-1].select("tree", "place", F.array().cast("array<struct<before: string, after: string>>").alias("proof"), F.col("hash").alias("root"))
    for nodes in reversed(of.groups):
        above = proofs_below(nodes, above, ["root"])
    above = above.select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", "root", F.col("hash").alias("subroot"))
    for nodes in reversed(of.rows):
        above = proofs_below(nodes, above, ["subroot", "root"])
    return above.select("id", F.col("hash").alias("leaf"), "subroot", "root", "proof", "carried")


def folded(leaf: Column, proof: Column) -> Column:
    """The root to which a leaf and a proof lead."""
    return F.aggregate(proof, leaf, lambda node, beside: digest(F.concat(beside.before, node, beside.after)))


def proof_hash(proof: Column) -> Column:
    """One hash of all hashes of a proof, level by level and left to right."""
    return digest(F.array_join(F.transform(proof, lambda beside: F.concat(beside.before, beside.after)), ""))
