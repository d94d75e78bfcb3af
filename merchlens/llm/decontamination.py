"""Benchmark decontamination by template.

Texts are reduced to templates: punctuation goes, letters are lower-cased, and
numbers, units behind a number and names become typed placeholders. Windows of
eight template words are joined with those of the benchmark by hash. A
question that was copied with other numbers or names still has the same
windows; whether it is the same question shows in the slots: along one
alignment of document and item, windows count if each value stands for the
value that it stands for most often, or if nothing in them was changed. Equal
numbers before different words (5 apples, 5 dollars) are different values.

Items without such a window, as they are short or mostly numbers and names, are
looked for word by word, as a whole.

A bitmap of fixed size, made from the benchmark's windows, is sent to the
tasks, so that only windows that can match leave them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlens.llm.corpus import read, staged
from merchlens.llm.words import Words, hash_spans, hash_words, mix, runs, spans, text_bytes, windows

WINDOW = 8
#: Words of an item that is looked for within texts; a shorter one must be the whole text.
LEAST_WORDS = 3
#: Bits of the filter; Spark builds bitmaps in pieces of 32,768.
BITS, PIECE = 1 << 23, 1 << 15
#: Words that are units when they follow a number.
UNITS = """mm cm m km in inch inches ft foot feet yd yard yards mile miles g kg mg lb lbs pound pounds oz ounce
ounces ton tons l ml liter liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours day
days week weeks month months year years dollar dollars cent cents euro euros usd eur percent degrees watt watts volt
volts mph kmh hz khz mhz ghz kb mb gb tb""".split()

_UNIT = np.sort(hash_words(pa.array([" ".join(UNITS)])).hashes)
NUMBER, UNIT_SLOT, NAME = hash_words(pa.array(["<number> <unit> <name>"])).hashes
_BYTE = np.arange(256)
_DIGIT = (_BYTE >= 48) & (_BYTE <= 57)
_UPPER = (_BYTE >= 65) & (_BYTE <= 90)
_LOWER = (_BYTE >= 97) & (_BYTE <= 122)
_LETTER = _UPPER | _LOWER | (_BYTE >= 128)
#: Signs that tell one sum from another; other punctuation may differ.
_LITERAL = _LETTER | _DIGIT | np.isin(_BYTE, np.frombuffer(b"+-*/=<>^%$", np.uint8))
_STOP = np.isin(_BYTE, np.frombuffer(b".!?:", np.uint8))


def folded_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """`text_bytes` with the capitals of the Latin-1 letters lower-cased."""
    data, offsets = text_bytes(column)
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1
    data = data.copy()
    data[accented] += 0x20
    return data, offsets


def literal_words(column: pa.Array | pa.ChunkedArray) -> Words:
    """The words of each text as they stand, without case and punctuation."""
    data, offsets = folded_bytes(column)
    starts, ends = spans(data, offsets)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    valid = np.add.reduceat(_LITERAL[data], starts, dtype=np.int32) > 0
    left = np.concatenate([[0], np.cumsum(valid)])
    return Words(hash_spans(data, starts, ends, _LITERAL)[valid], left[np.searchsorted(starts, offsets)])


def sequences(words: Words, sizes: Sequence[int]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(row, at, hash) of all runs of words of each size, from prefix sums."""
    n = len(words.hashes)
    base = 0x9E3779B97F4A7C15
    powers, back = np.full(n + 1, base, np.uint64), np.full(n + 1, pow(base, -1, 1 << 64), np.uint64)
    powers[0] = back[0] = 1
    powers, back = np.multiply.accumulate(powers), np.multiply.accumulate(back)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes * powers[:n], dtype=np.uint64)])
    row = np.repeat(np.arange(len(words)), words.counts)
    for size in sizes:
        fits = np.arange(n) + size <= words.first[row + 1]
        if size < LEAST_WORDS:
            fits &= words.counts[row] == size
        start = np.flatnonzero(fits)
        yield row[start], start - words.first[row[start]], mix((total[start + size] - total[start]) * back[start] + np.uint64(size))


def in_bitmap(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    bit = (hashes % np.uint64(BITS)).astype(np.int64)
    return (bitmap[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1


def templates(column: pa.Array | pa.ChunkedArray) -> tuple[Words, np.ndarray]:
    """Template words of each text, and the word that stood in each place.

    A name is a capitalised word within a sentence; several in a row are one.
    Words in capitals throughout are none, so that shouted text still matches.
    """
    data, offsets = folded_bytes(column)
    starts, ends = spans(data, offsets)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)), np.zeros(0, np.uint64)
    value = hash_spans(data, starts, ends, _DIGIT | _LETTER)
    count = lambda table: np.add.reduceat(table[data], starts, dtype=np.int32)
    letters, digits = count(_LETTER), count(_DIGIT)
    word = value.copy()
    number = (digits > 0) & (letters == 0)
    word[number] = NUMBER
    after = np.zeros(len(starts), bool)
    after[1:] = number[:-1]
    word[after & np.isin(value, _UNIT)] = UNIT_SLOT
    within = np.zeros(len(starts), bool)  # not at the start of a text, line or sentence
    within[1:] = ~_STOP[data[ends[:-1] - 1]] & (data[starts[1:] - 1] != 10)
    first = np.searchsorted(starts, offsets)
    within[first[:-1][np.diff(first) > 0]] = False
    word[within & _UPPER[data[starts]] & (count(_LOWER) > 0)] = NAME
    valid = (letters > 0) | (digits > 0)
    again = np.zeros(len(starts), bool)
    again[1:] = (word[1:] == NAME) & (word[:-1] == NAME)
    valid &= ~again
    head = np.flatnonzero(~again)
    length = np.diff(np.append(head, len(again)))
    place = (np.arange(len(again)) - np.repeat(head, length)).astype(np.uint64)
    value[head] = np.where(length > 1, np.add.reduceat(mix(value + place), head), value[head])  # the whole name
    left = np.concatenate([[0], np.cumsum(valid)])
    return Words(word[valid], left[first]), value[valid]


def template_windows(column: pa.Array | pa.ChunkedArray, bitmap: np.ndarray | None = None) -> dict[str, np.ndarray | pa.Array]:
    """Windows with literal words in half their places at least: `row` in the
    column, place `at`, `window` hash, the values in its `slots` and their
    `keys`, in which a number is told apart by the word behind it."""
    words, value = templates(column)
    joined = windows(words, WINDOW)
    row = np.repeat(np.arange(len(words)), joined.counts)
    at = np.arange(len(row)) - joined.first[row]
    start = words.first[row] + at
    slot = np.isin(words.hashes, [NUMBER, UNIT_SLOT, NAME])
    before = np.concatenate([[0], np.cumsum(slot)])
    chosen = before[np.minimum(start + WINDOW, len(slot))] - before[start] <= WINDOW // 2 if len(start) else np.zeros(0, bool)
    if bitmap is not None:
        chosen &= in_bitmap(joined.hashes, bitmap)
    places = start[chosen][:, None] + np.arange(WINDOW)
    typed = slot[places] if len(places) else np.zeros((0, WINDOW), bool)
    behind = np.append(value[1:], np.zeros(min(len(value), 1), np.uint64))
    behind[words.first[1:][words.counts > 0] - 1] = 0
    key = np.where(words.hashes == NUMBER, mix(value + mix(behind)), value)
    first = pa.array(np.concatenate([[0], np.cumsum(typed.sum(axis=1))]).astype(np.int32))
    listed = lambda values: pa.ListArray.from_arrays(first, pa.array(values[places[typed]].view(np.int64)))
    return {"row": row[chosen], "at": at[chosen], "window": joined.hashes[chosen].view(np.int64), "slots": listed(value), "keys": listed(key)}


def find_windows(bitmap: np.ndarray | None, sizes: Sequence[int]):
    """Template windows, with `size` 0, and runs of words of the `sizes`.
    Without a bitmap, texts that have no template window are one run."""
    def rows(part: pa.RecordBatch, row: np.ndarray, at: np.ndarray, window: np.ndarray, size: int, slots: pa.Array, keys: pa.Array) -> pa.RecordBatch:
        taken = pa.array(row)
        return pa.RecordBatch.from_arrays(
            [part["id"].take(taken), part["content"].take(taken), pa.array(at), pa.array(window), pa.array(np.full(len(row), size)), slots, keys],
            names=["id", "content", "at", "window", "size", "slots", "keys"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in runs(batch, size=1 << 21):
                found = template_windows(part["text"], bitmap)
                yield rows(part, found["row"], found["at"], found["window"], 0, found["slots"], found["keys"])
                if bitmap is not None and not sizes:
                    continue
                words = literal_words(part["text"])
                whole = np.setdiff1d(np.flatnonzero(words.counts), found["row"])
                wanted = sizes if bitmap is not None else np.unique(words.counts[whole]).tolist()
                for size, (row, at, window) in zip(wanted, sequences(words, wanted)):
                    chosen = in_bitmap(window, bitmap) if bitmap is not None else np.isin(row, whole) & (words.counts[row] == size)
                    none = pa.array([[]] * int(chosen.sum()), pa.list_(pa.int64()))
                    yield rows(part, row[chosen], at[chosen], window[chosen].view(np.int64), size, none, none)
    return find


def windowed(texts: DataFrame, bitmap: np.ndarray | None = None, sizes: Sequence[int] = ()) -> DataFrame:
    return texts.mapInArrow(find_windows(bitmap, sizes),
                            "id long, content long, at long, window long, size long, slots array<long>, keys array<long>")


def window_filter(known: DataFrame) -> np.ndarray:
    """A bitmap of `BITS` bits with one set for every known window."""
    bit = F.pmod(F.conv(F.hex("window"), 16, 10).cast("decimal(20,0)"), F.lit(BITS)).cast("long")
    pieces = (known.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / PIECE).alias("piece"))
              .agg(F.bitmap_construct_agg(F.col("bit") % PIECE).alias("bits")).collect())  # 256 pieces of 4 KB
    out = np.zeros(BITS // 8, np.uint8)
    for piece, bits in pieces:
        out[piece * PIECE // 8 : piece * PIECE // 8 + len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def consistent(windows: Column) -> Column:
    """The windows of an alignment in which every value stands for the one that
    it stands for most often, or for itself throughout."""
    pairs = F.flatten(windows["slots"])
    same = lambda s: s["item_slots"] == s["slots"]
    counted = F.transform(F.array_distinct(pairs), lambda p: F.struct(
        p["keys"].alias("key"), F.struct(F.size(F.filter(pairs, lambda q: q == p)).alias("n"), same(p).alias("same"), p["slots"].alias("to")).alias("rank")))
    usual = F.map_from_entries(F.transform(F.array_distinct(counted["key"]), lambda key: F.struct(
        key, F.array_max(F.filter(counted, lambda c: c["key"] == key)["rank"])["to"])))
    return F.transform(F.array(usual), lambda to: F.filter(windows, lambda w: F.forall(w["slots"], same) | F.forall(
        w["slots"], lambda s: F.element_at(to, s["keys"]) == s["slots"])))[0]


def leaked_items(docs: DataFrame, items: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Documents of (doc_id, text) that hold items of (item_id, text).

    Returns doc_id, content (a hash of the text), item_id, share (of the item's
    windows, in consistent alignments) and changed (whether a number, unit or
    name differs), one row per document text and item from `min_share` on.
    Null and empty texts match nothing. Items without a template window match
    their exact words, and those of one or two words only a text that has no
    others. Repeated rows count once. Other columns are ignored.
    """
    known = staged(windowed(items.select(F.col("item_id").alias("id"), "text", F.xxhash64("text").alias("content"))), "benchmark-windows")
    sizes = sorted(r["size"] for r in known.where("size > 0").select("size").distinct().collect())
    found = windowed(docs.select(F.col("doc_id").alias("id"), "text", F.xxhash64("text").alias("content")), window_filter(known), sizes)
    item = known.select(F.col("id").alias("item_id"), F.col("at").alias("item_at"), F.col("window").alias("item_window"),
                        F.col("slots").alias("item_slots"), "keys")
    matched = found.drop("size", "keys").join(item, F.col("window") == F.col("item_window")).select(
        F.col("id").alias("doc_id"), "content", "item_id", (F.col("at") - F.col("item_at")).alias("shift"),
        F.struct("item_at", F.arrays_zip("keys", "item_slots", "slots").alias("slots")).alias("window"))
    aligned = matched.groupBy("doc_id", "content", "item_id", "shift").agg(F.collect_set("window").alias("windows"))
    pairs = F.array_distinct(F.flatten("windows.slots"))
    one_to_one = F.size(pairs) == F.size(F.array_distinct(F.transform(pairs, lambda s: s["keys"])))
    counted = aligned.select("doc_id", "content", "item_id", F.when(one_to_one, F.col("windows")).otherwise(
        consistent(F.col("windows"))).alias("windows"))
    total = known.groupBy(F.col("id").alias("of")).agg(F.count_distinct("at").alias("total"))
    return (counted.where(F.size("windows") > 0).groupBy("doc_id", "content", "item_id").agg(
                F.size(F.array_distinct(F.flatten(F.collect_list("windows.item_at")))).alias("places"),
                F.max(F.exists(F.flatten("windows.slots"), lambda s: s["item_slots"] != s["slots"])).alias("changed"))
            .join(total, F.col("item_id").eqNullSafe(F.col("of")))
            .select("doc_id", "content", "item_id", (F.col("places") / F.col("total")).alias("share"), "changed")
            .where(F.col("share") >= min_share))


def without_leaks(docs: DataFrame, items: DataFrame, min_share: float = 0.5) -> DataFrame:
    """`docs` without the documents that hold a benchmark item."""
    leaks = staged(leaked_items(docs, items, min_share).select(
        F.col("doc_id").alias("leaked"), F.col("content").alias("leaked_text")).distinct(), "leaks")
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("content"))
    return rows.join(leaks, F.col("id").eqNullSafe(F.col("leaked")) & (F.col("content") == F.col("leaked_text")), "left_anti").select("doc.*")


def document_leaks(spark: SparkSession, base: str) -> DataFrame:
    """All documents that hold benchmark items, with the items."""
    return leaked_items(read(spark, base, "documents"), read(spark, base, "benchmark")).drop("content")
