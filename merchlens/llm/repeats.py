"""Periodic runs: stretches of a text that say the same words again and again.

A run is a stretch of consecutive words with smallest period q, at least twice
as long as q and at least `least` words long, that no neighbouring word extends.
Loops of generated text, repeated menus and pasted blocks show up as runs, and
a text can be collapsed to the first period of each.

1. Every word of a run lies in a window of `least` / 2 words that the text has
   twice. Windows are found for many texts at once, and what they leave
   uncovered cuts a text into pieces that no run crosses. Most texts end here.
2. The pieces get a suffix tree, and another one of the words reversed, both
   built by Ukkonen's method. A tour of a tree leaves the depths between
   neighbouring leaves; their minimum over a range, from a sparse table, is
   the common length of any two suffixes in constant time.
3. The longest Lyndon word from each place, under the order of the words and
   under the reverse one, holds the root of every run. Each is extended to both
   sides by common lengths; what reaches twice its length is a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchlens.llm.words import Words, hash_spans, mix, runs as parts_of, spans, text_bytes, windows

#: Words in a run, at least.
LEAST = 12
#: Words of short pieces that share a tree.
TOGETHER = 20_000

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


class SuffixTree:
    """The suffix tree of a sequence of symbols above 0, which 0 ends."""

    def __init__(self, symbols: list[int]):
        text = [*symbols, 0]
        self.size = size = len(text)
        self.width = width = max(text) + 1
        begin, stop, link, child = [0], [0], [0], {}
        suffixes = []  # leaves come into being in the order of their suffixes
        node = edge = length = waiting = 0
        for place, symbol in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = place
                key = node * width + text[edge]
                below = child.get(key)
                if below is None:
                    child[key] = len(begin)
                    suffixes.append(len(begin))
                    begin.append(place)
                    stop.append(size)
                    link.append(0)
                    if unlinked:
                        link[unlinked] = node
                        unlinked = 0
                else:
                    first = begin[below]
                    span = stop[below] - first
                    if length >= span:
                        node = below
                        edge += span
                        length -= span
                        continue
                    if text[first + length] == symbol:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    fork = len(begin)
                    child[key] = fork
                    child[fork * width + text[first + length]] = below
                    child[fork * width + symbol] = fork + 1
                    begin[below] = first + length
                    suffixes.append(fork + 1)
                    begin += (first, place)
                    stop += (first + length, size)
                    link += (0, 0)
                    if unlinked:
                        link[unlinked] = fork
                    unlinked = fork
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = place - waiting + 1
        self.child = child
        self.span = np.array(stop) - np.array(begin)
        self.suffix = np.full(len(begin), -1)
        self.suffix[suffixes] = np.arange(size)

    def tour(self) -> tuple[np.ndarray, np.ndarray]:
        """The rank of each suffix, and for each rank the depth of the lowest node
        passed on the way from the leaf before. All nodes with as many nodes
        above them take one step together."""
        keys = np.fromiter(self.child.keys(), np.int64, len(self.child))
        order = np.argsort(keys)
        below = np.fromiter(self.child.values(), np.int64, len(self.child))[order]
        above = keys[order] // self.width
        first = np.searchsorted(above, np.arange(len(self.span) + 1))
        children = np.diff(first)
        depth = np.zeros(len(self.span), np.int64)
        levels, nodes = [], np.zeros(1, np.int64)
        while len(nodes):
            count = children[nodes]
            edges = np.arange(count.sum()) + np.repeat(first[nodes] - np.cumsum(count) + count, count)
            levels.append(edges)
            to = below[edges]
            depth[to] = depth[above[edges]] + self.span[to]
            nodes = to[children[to] > 0]
        leaves = (self.suffix >= 0).astype(np.int64)
        for edges in reversed(levels):
            np.add.at(leaves, above[edges], leaves[below[edges]])
        before = np.concatenate([[0], np.cumsum(leaves[below])])[:-1]
        before -= before[first[above]]
        low, place = np.zeros_like(depth), np.zeros_like(depth)
        for edges in levels:
            up, to = above[edges], below[edges]
            place[to] = place[up] + before[edges]
            low[to] = np.where(before[edges] == 0, low[up], depth[up])
        leaf = np.flatnonzero(self.suffix >= 0)
        rank, lowest = np.empty(self.size, np.int64), np.empty(self.size, np.int32)
        rank[self.suffix[leaf]] = place[leaf]
        lowest[place[leaf]] = low[leaf]
        return rank, lowest


class CommonLengths:
    """Common length of any two suffixes of a tree, in constant time."""

    def __init__(self, rank: np.ndarray, lowest: np.ndarray):
        self.rank = rank
        self.least = [lowest]
        while 2 << (len(self.least) - 1) <= len(lowest):
            row, half = self.least[-1], 1 << (len(self.least) - 1)
            self.least.append(np.minimum(row[:-half], row[half:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For suffixes a and b, which differ in each pair."""
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << int(k))])
        return out


def lyndon_lengths(rank: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word from each place: up to the next smaller
    suffix, of which the empty one at the end is the smallest."""
    rank = [*rank[:-1].tolist(), -1]
    after = [0] * len(rank)
    for i in range(len(rank) - 2, -1, -1):
        j, own = i + 1, rank[i]
        while rank[j] > own:
            j = after[j]
        after[i] = j
    return np.array(after[:-1]) - np.arange(len(rank) - 1)


def periodic_runs(symbols: np.ndarray, least: int = LEAST) -> np.ndarray:
    """Rows (start, length, period) of all runs in a sequence, in their order."""
    n = len(symbols)
    if n < max(least, 2):
        return np.zeros((0, 3), np.int64)
    symbols = np.unique(symbols, return_inverse=True)[1] + 1
    ahead = CommonLengths(*SuffixTree(symbols.tolist()).tour())
    behind = CommonLengths(*SuffixTree(symbols[::-1].tolist()).tour())
    found = []
    for rank, last in ((ahead.rank, n), (n - ahead.rank, n - 1)):
        period = lyndon_lengths(rank)
        # In reverse order, a word up to the end of the text may repeat itself; the first order has those runs.
        start = np.flatnonzero(np.arange(n) + period <= last)
        period = period[start]
        end = start + period
        # suffix n - i of the reversed sequence goes back from the word before i
        left = behind(n - start, n - end)
        length = left + period + ahead(start, end)
        good = length >= np.maximum(least, 2 * period)
        found.append(np.stack([start - left, length, period], axis=1)[good])
    found = np.unique(np.concatenate(found), axis=0)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def covered_pieces(start: np.ndarray, size: int, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First and end word of the stretches that windows of `size` words cover; none crosses two texts."""
    edges = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(edges, start, 1)
    np.add.at(edges, start + size, -1)
    covered = np.concatenate([[False], np.cumsum(edges[:-1]) > 0, [False]])
    begins = covered[1:] & ~covered[:-1]
    begins[words.first] |= covered[1:][words.first]
    ends = ~covered[1:] & covered[:-1]
    ends[words.first] |= covered[:-1][words.first]
    return np.flatnonzero(begins), np.flatnonzero(ends)


def pieces(words: Words, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First and end word of stretches, each within one text, that hold all runs."""
    size = max(least // 2, 1)
    found = windows(words, size)
    text = np.repeat(np.arange(len(words)), found.counts)
    key = mix(found.hashes + text.astype(np.uint64))
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    # windows of a text start at its first word
    start = np.arange(len(key)) + (words.first[:-1] - found.first[:-1])[text]
    one, next_one = start[order[:-1][same]], start[order[1:][same]]
    first, end = covered_pieces(np.union1d(one, next_one), size, words)
    # A run has both windows of a pair, so pairs across two pieces, such as a line that comes back later, hold none.
    near = np.searchsorted(first, one, side="right") == np.searchsorted(first, next_one, side="right")
    first, end = covered_pieces(np.union1d(one[near], next_one[near]), size, words)
    long = end - first >= least
    return first[long], end[long]


def runs_in_pieces(words: Words, least: int) -> np.ndarray:
    """Rows (start, length, period) of all runs, with starts counted over all texts."""
    first, end = pieces(words, least)
    found = [np.zeros((0, 3), np.int64)]
    group = np.cumsum(end - first) // TOGETHER
    for k in np.unique(group):
        a, b = first[group == k], end[group == k]
        # One sequence for many short pieces: each ends with a symbol of its own, which no run crosses.
        size = b - a + 1
        at = np.concatenate([[0], np.cumsum(size)])
        place = np.arange(at[-1]) + np.repeat(a - at[:-1], size)
        symbols = np.unique(words.hashes[np.minimum(place, len(words.hashes) - 1)], return_inverse=True)[1] + len(a)
        symbols[at[1:] - 1] = np.arange(len(a))
        rows = periodic_runs(symbols, least)
        rows[:, 0] = place[rows[:, 0]]
        found.append(rows)
    return np.concatenate(found)


def joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> pa.Array:
    """Texts of the given words with one space between two; text i has words
    first[i]:first[i + 1]."""
    length = ends - starts + 1
    filled = np.flatnonzero(np.diff(first))
    length[first[filled + 1] - 1] -= 1
    at = np.concatenate([[0], np.cumsum(length)])
    place = np.repeat(starts - at[:-1], length) + np.arange(at[-1])
    out = np.append(data, np.uint8(32))[place]
    space = np.ones(len(starts), bool)
    space[first[filled + 1] - 1] = False
    out[at[1:][space] - 1] = 32
    return pa.Array.from_buffers(pa.large_string(), len(first) - 1, [None, pa.py_buffer(at[first].astype(np.int64)), pa.py_buffer(out)])


def search(least: int):
    as_it_is = np.arange(256, dtype=np.uint8)

    def batches(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for part in parts_of(batch, size=1 << 21):
                data, offsets = text_bytes(part["text"])
                starts, ends = spans(data, offsets)
                words = Words(hash_spans(data, starts, ends, fold=as_it_is), np.searchsorted(starts, offsets))
                kept = np.ones(len(starts), bool)
                rows = runs_in_pieces(words, least)
                for start, length, period in rows.tolist():
                    kept[start + period : start + length] = False
                owner = np.searchsorted(words.first, rows[:, 0], side="right") - 1
                rows[:, 0] -= words.first[owner]
                lists = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(owner, np.arange(len(words) + 1)).astype(np.int32)),
                    pa.StructArray.from_arrays([pa.array(c) for c in rows.T], fields=list(RUN)))
                left = np.concatenate([[0], np.cumsum(kept)])[words.first]
                text = joined(data, starts[kept], ends[kept], left).cast(pa.string())
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(words.counts.astype(np.int64)), lists, text],
                                                 names=["doc_id", "n_words", "runs", "collapsed"])
    return batches


def collapse_runs(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """The runs of each text of (doc_id, text), one row per row.

    Returns doc_id, n_words, runs (start and length in words, and period, by
    start and then period) and collapsed: the words joined by one space,
    without those that come after the first period of a run. Words are compared
    as written. A null or empty text has no words and collapses to an empty
    text; repeated rows each get their result. Other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(search(least), FOUND)


def run_summary(found: DataFrame) -> DataFrame:
    """What collapse_runs returns, as numbers and checksums per document: the
    longest run (the first of equally long ones), and sha256 of the list of
    runs and of the collapsed text."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r.length).alias("shorter"), r.start.alias("start"), r.period.alias("period"))))
    length: Column = -F.col("longest.shorter")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"), length.alias("length"),
        F.col("longest.period").alias("period"), F.floor(length * 1000 / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
