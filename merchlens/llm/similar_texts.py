"""N-gram Jaccard join: documents whose sets of word n-grams are alike.

Two documents are linked if their sets of five-word shingles have a Jaccard
similarity of 0.8 or more. The result is one row per document with its
component, the documents reachable over links.

1. Each text is read once and leaves a digest of its shingle set, its size and
   40 keys of four minimum hashes each. Equal sets become one node, so a text
   copied a million times costs as much as one.
2. Nodes with a common key point to the smallest node of that key, and the
   connected parts of that graph are the groups within which links can lie.
   The keys only decide who is compared: a pair at the threshold has none in
   common with a probability of 1e-9, and more similar pairs with far less.
   Large groups, tied together by common passages, are split by longer keys.
3. Each group is cut into tiles, by set size, and each pair of tiles whose sizes
   allow a link is compared in one task. Hashed bitmaps of the sets bound the
   overlap from above by counting bits; what passes is decided exactly by
   intersecting the sorted arrays. Documents that are already connected need
   no further comparison, so near copies of one text take linear time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchlens.llm.corpus import read, staged
from merchlens.llm.words import Words, hash_words, mix, runs, windows
from merchlens.operators.identity import connected_components

SHINGLE = 5
BANDS, ROWS = 40, 4
#: Shingles in one tile: 32 MB of hashes.
TILE = 4_000_000
#: Texts in one tile, at most.
TEXTS = 10_000
#: How many of the following keys each key is paired with to split large groups.
NEXT = 3
#: Bits of one bitmap row, as Spark's bitmap functions have them, and rows: 16 MB for any number of texts.
BITMAP, BITMAPS = 32_768, 4096

_ODD = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFT = mix(np.arange(1001, 1001 + BANDS * ROWS, dtype=np.uint64))


def shingles(column: pa.Array | pa.ChunkedArray) -> Words:
    """Hashes of the shingles of each text, repeats included. A text of fewer
    words has one, its whole sequence; one without words has none."""
    words = hash_words(column)
    whole = windows(words, SHINGLE)
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))
    if not len(short):
        return whole
    one = np.zeros(len(short), np.uint64)
    for k, row in enumerate(short):
        for h in words.hashes[words.first[row] : words.first[row + 1]]:
            one[k : k + 1] = mix(one[k : k + 1] + h)
    counts = whole.counts
    counts[short] = 1
    return Words(np.insert(whole.hashes, whole.first[short], one), np.concatenate([[0], np.cumsum(counts)]))


def distinct(sets: Words) -> Words:
    """The sorted, distinct hashes of each text."""
    parts = [np.unique(sets.hashes[a:b]) for a, b in zip(sets.first[:-1], sets.first[1:])]
    return Words(np.concatenate(parts) if parts else sets.hashes, np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)]))


def signatures(sets: Words) -> tuple[np.ndarray, np.ndarray]:
    """Digest of each set, and its band keys. Sets must not be empty."""
    starts = sets.first[:-1]
    digest = mix(np.add.reduceat(mix(sets.hashes), starts) + sets.counts.astype(np.uint64))
    keys = np.zeros((len(starts), BANDS), np.uint64)
    for k in range(BANDS * ROWS):
        least = np.minimum.reduceat((sets.hashes ^ _SHIFT[k]) * _ODD[k], starts)
        keys[:, k // ROWS] = mix(keys[:, k // ROWS] + least + np.uint64(k))
    return digest, keys


def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in runs(batch, size=1 << 21):
            sets = distinct(shingles(part["text"]))
            counts = sets.counts
            full = np.flatnonzero(counts)
            node = np.zeros(len(counts), np.int64)
            sizes = np.zeros(len(counts), np.int64)
            keys = np.zeros((len(full), BANDS), np.uint64)
            if len(full):
                digest, keys = signatures(Words(sets.hashes, np.append(sets.first[:-1][full], len(sets.hashes))))
                node[full] = digest.view(np.int64)
            sizes[full] = BANDS
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["content"], pa.array(counts.astype(np.int64)), pa.array(node, mask=counts == 0),
                 pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)),
                                          pa.array(keys.reshape(-1).view(np.int64)))],
                names=["doc_id", "content", "n_shingles", "node", "keys"])


def bitmaps(sets: Words, bits: int) -> np.ndarray:
    """Each set as a bitmap of `bits` bits, one row of 64-bit words per set."""
    out = np.zeros((len(sets), bits // 64), np.uint64)
    bit = sets.hashes % np.uint64(bits)
    row = np.repeat(np.arange(len(sets)), sets.counts)
    np.bitwise_or.at(out, (row, (bit >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (bit & np.uint64(63)))
    return out


def connect(sets: Words, side: np.ndarray, percent: int) -> np.ndarray:
    """Component (a row number) of each set, by links between sets. With two
    tiles, `side` tells them apart and only pairs across them are compared."""
    n, size = len(sets), sets.counts
    order = np.argsort(size, kind="stable")
    group = np.arange(n)
    bits = 1 << int(np.clip(np.ceil(np.log2(max(np.median(size), 1) * 4)), 6, 12))
    maps = bitmaps(sets, bits)
    crossing = len(np.unique(side)) > 1
    size_in_order = size[order]
    for place, i in enumerate(order):
        end = np.searchsorted(size_in_order, size[i] * 100 // percent, side="right")
        others = order[place + 1 : end]
        others = others[group[others] != group[i]]
        if crossing:
            others = others[side[others] != side[i]]
        if not len(others):
            continue
        # 100 * both >= percent * (a + b - both)
        needed = -(-percent * (size[i] + size[others]) // (100 + percent))
        only_i = np.bitwise_count(maps[i] & ~maps[others]).sum(axis=1, dtype=np.int64)
        only_other = np.bitwise_count(maps[others] & ~maps[i]).sum(axis=1, dtype=np.int64)
        passed = np.minimum(size[i] - only_i, size[others] - only_other) >= needed
        others, needed = others[passed], needed[passed]
        own = sets.hashes[sets.first[i] : sets.first[i + 1]]
        joined = [group[i]]
        for j, least in zip(others, needed):
            if group[j] in joined:
                continue
            other = sets.hashes[sets.first[j] : sets.first[j + 1]]
            at = np.minimum(np.searchsorted(own, other), len(own) - 1)
            if np.count_nonzero(own[at] == other) >= least:
                joined.append(group[j])
        if len(joined) > 1:
            group[np.isin(group, joined)] = min(joined)
    return group


def compare(percent: int):
    def tiles(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node")
        sets = distinct(shingles(pa.array(rows["text"], pa.large_string())))
        group = connect(sets, rows["tile"].to_numpy(), percent)
        node = rows["node"].to_numpy()
        return pd.DataFrame({"node": node, "label": node[group]})
    return tiles


def candidate_groups(nodes: DataFrame) -> DataFrame:
    """(node, part): nodes that share a key with another one, and the
    connected part of the candidate graph in which they lie."""
    keyed = nodes.select("node", F.explode("keys").alias("key"))
    hubs = keyed.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last").select("key", "hub")
    # A node needs one edge, to its smallest hub, if its other hubs have one there as well.
    near = keyed.join(hubs, "key").select("node", "hub").distinct().select(
        "node", "hub", F.min("hub").over(Window.partitionBy("node")).alias("least"))
    edges = near.select(F.explode(F.array("node", "hub")).alias("src"), F.col("least").alias("dst")).where("src != dst").distinct()
    return connected_components(edges).withColumnRenamed("label", "part")


def weight(tile: int) -> Column:
    """What a text adds to a tile: its shingles, and as much again as keeps a
    tile from holding more than `TEXTS` texts."""
    return F.col("n_shingles") + tile // TEXTS


def split_crowds(nodes: DataFrame, members: DataFrame, tile: int) -> tuple[DataFrame, bool]:
    """`members` with smaller parts in place of those that exceed one tile, and
    whether there are any.

    Chains of shared keys can tie all texts with a common passage into one
    part. In such a part only texts that share two neighbouring keys, eight
    minimum hashes, need to be compared: a pair at the threshold shares none
    with a probability of 3e-5. Keys that the same texts share count once. A
    part that this would not make cheaper, as its texts are nearly all alike,
    stays whole.
    """
    large = members.groupBy("part").agg(F.sum(weight(tile)).alias("total")).where(F.col("total") > tile)
    if large.isEmpty():
        return members, False
    pairs = F.flatten(F.transform("keys", lambda key, i: F.array(*[
        F.xxhash64(key, F.get("keys", (i + step) % BANDS)) for step in range(1, NEXT + 1)])))
    keyed = nodes.select("node", "keys").join(members.join(large, "part"), "node").select(
        *members.columns, "total", F.explode(pairs).alias("key"))
    shared = (keyed.groupBy("part", "total", "key")
              .agg(F.count("*").alias("texts"), F.sum(weight(tile)).alias("moved"), F.bit_xor(F.xxhash64("node")).alias("who"))
              .where("texts > 1").groupBy("part", "total", "texts", "moved", "who").agg(F.min("key").alias("key")))
    shared = staged(shared, "shared-keys")
    tiles = F.greatest(F.lit(1.0), F.col("moved") / tile)
    by_key = shared.groupBy("part").agg(F.sum(F.col("moved") * tiles).alias("by_key"))
    cheaper = staged(large.join(by_key, "part", "left").where(
        F.coalesce("by_key", F.lit(0.0)) < F.col("total") * (F.col("total") / tile)).select("part"), "crowds")
    smaller = keyed.join(shared.join(cheaper, "part").select("part", "key"), ["part", "key"]).withColumn("part", F.xxhash64("part", "key"))
    return members.join(cheaper, "part", "left_anti").unionByName(smaller.select(*members.columns)), True


def numbered(members: DataFrame, tile: int) -> DataFrame:
    """`members` with their tile, by size. Slices of each part are summed first,
    so that no task numbers all texts of a part."""
    sliced = members.withColumns({"step": F.floor(F.log2("n_shingles") * 8), "slice": F.pmod("node", F.lit(4096))})
    in_order = Window.partitionBy("part").orderBy("step", "slice")
    tiles = sliced.groupBy("part", "step", "slice").agg(F.sum(weight(tile)).alias("total")).select(
        "part", "step", "slice", F.floor((F.sum("total").over(in_order) - 1) / tile).alias("tile"))
    return sliced.join(tiles, ["part", "step", "slice"]).drop("step", "slice")


def tile_pairs(members: DataFrame, tile: int, percent: int) -> DataFrame:
    """Members of the groups with the pairs of tiles that need them. Groups of
    up to `tile` shingles are one tile."""
    tiled = staged(numbered(members, tile), "tiles")
    tiles = tiled.groupBy("part", "tile").agg(F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high"))
    a, b = tiles.alias("a"), tiles.alias("b")
    # tiles overlap in size where a slice is cut, so either may hold the smaller set
    pairs = a.join(b, (F.col("a.part") == F.col("b.part")) & (F.col("a.tile") <= F.col("b.tile"))
                   & (F.col("a.high") * 100 >= F.col("b.low") * percent) & (F.col("b.high") * 100 >= F.col("a.low") * percent))
    pairs = pairs.select(F.col("a.part").alias("of"), F.col("a.tile").alias("first"), F.col("b.tile").alias("second"))
    needed = pairs.select("*", F.explode(F.array_distinct(F.array("first", "second"))).alias("at"))
    return tiled.join(needed, (F.col("part") == F.col("of")) & (F.col("tile") == F.col("at"))).drop("of", "at")


def possible(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """`rows` without most of those whose content is not among `of_content` of
    `wanted`, so that a join of the two moves few other texts. The bitmap that
    decides has a fixed size: the more contents are wanted, the more rows pass."""
    def place(content: Column) -> tuple[Column, Column]:
        slot = F.pmod(content, F.lit(BITMAP * BITMAPS))
        return F.floor(slot / BITMAP), slot % BITMAP

    row, bit = place(F.col("of_content"))
    marks = wanted.groupBy(row.alias("bitmap_row")).agg(F.bitmap_construct_agg(bit).alias("bitmap"))
    row, bit = place(F.col("content"))
    byte = F.conv(F.hex(F.substring("bitmap", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.join(F.broadcast(marks), row == F.col("bitmap_row"))
            .where(F.getbit(byte, (bit % 8).cast("int")) == 1).drop("bitmap_row", "bitmap"))


def signed_texts(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The signatures of (doc_id, text, content), one row per row, and the
    nodes: one row per different set, with one of the texts that have it."""
    signed = staged(rows.mapInArrow(sign, "doc_id long, content long, n_shingles long, node long, keys array<long>"), "shingles")
    return signed, (signed.where("node is not null").groupBy("node", "n_shingles")
                    .agg(F.min(F.struct("doc_id", "content", "keys")).alias("one")).select("node", "n_shingles", "one.*"))


def group_members(nodes: DataFrame) -> DataFrame:
    """The nodes that may have a link, with their part."""
    parts = staged(candidate_groups(nodes), "candidate-groups")
    return staged(nodes.join(parts, "node").select(
        "node", "n_shingles", "part", F.col("doc_id").alias("of_doc"), F.col("content").alias("of_content")), "members")


def components(docs: DataFrame, percent: int, tile: int) -> DataFrame:
    """(doc_id, content, n_shingles, component) of each row, with a hash of the
    text as content. Documents without shingles have no component."""
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("content"))
    signed, nodes = signed_texts(rows)
    members, split = split_crowds(nodes, group_members(nodes), tile)
    placed = staged(tile_pairs(members, tile, percent), "tile-pairs")
    texts = possible(rows, placed).join(placed, F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("content") == F.col("of_content")))
    linked = staged(texts.select("part", "first", "second", "tile", "node", "text").groupBy("part", "first", "second")
                    .applyInPandas(compare(percent), "node long, label long"), "linked").where("node != label")
    if split or placed.where("second > 0").limit(1).count():
        linked = connected_components(linked.select(F.col("node").alias("src"), F.col("label").alias("dst")))
    return signed.select("doc_id", "content", "n_shingles", F.col("node").alias("own")).join(
        linked, F.col("own") == F.col("node"), "left").select(
        "doc_id", "content", "n_shingles", F.coalesce("label", "own").alias("component"))


def similar_texts(docs: DataFrame, percent: int = 80, tile: int = TILE) -> DataFrame:
    """The component of each document of (doc_id, text), one row per row.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that can
    be reached over links, the own one included. A null or empty text has no
    shingle and is its own component. Repeated rows are linked like copies;
    null ids never become a component_id unless the component has no other.
    Other columns are ignored.
    """
    grouped = components(docs, percent, tile)
    smallest = (grouped.where("component is not null").groupBy(F.col("component").alias("of"))
                .agg(F.min("doc_id").alias("component_id")))
    return grouped.join(smallest, F.col("component") == F.col("of"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, percent: int = 80, tile: int = TILE) -> DataFrame:
    """`docs` with one document of each component, the one with the smallest id.
    Documents without words are in no component and stay. Of rows that repeat
    both id and text, one stays."""
    grouped = components(docs, percent, tile)
    first = (grouped.groupBy("component", F.when(F.col("component").isNull(), F.struct("doc_id", "content")).alias("alone"))
             .agg(F.min(F.struct("doc_id", "content")).alias("one"))
             .select(F.col("one.doc_id").alias("stays"), F.col("one.content").alias("text_stays")))
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("content"))
    kept = rows.join(first, F.col("id").eqNullSafe(F.col("stays")) & (F.col("content") == F.col("text_stays")), "left_semi")
    if grouped.groupBy("doc_id", "content").count().where("count > 1").limit(1).count():
        kept = kept.dropDuplicates(["id", "content"])
    return kept.select("doc.*")


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Components of near copies among all documents."""
    return similar_texts(read(spark, base, "documents"))
