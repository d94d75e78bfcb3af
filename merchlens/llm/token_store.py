"""Token ids of a corpus in compressed, independently readable blocks.

Documents are put in the order of their ids by a range partitioning. Each task
encodes its texts, adds an end id to each, and packs whole documents into
blocks of about `BLOCK` ids with an entropy coder. Blocks of one segment share a
frequency table; a segment ends at `SEGMENT` ids, which bounds what a task
holds. The store is a Parquet table with one block a row, so it is committed as
a whole, and a lost task is run again.

Encoding a word costs far more than finding it again. Texts are cut where the
byte-level pattern always begins a new piece: before the last space ahead of a
visible character, before a single line break between visible characters, and
between a letter and a punctuation mark. Each worker encodes every different
piece once.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchlens.llm import rans
from merchlens.llm.corpus import read
from merchlens.llm.words import hash_spans, runs, text_bytes
from merchlens.sources.tables import fresh_dir

BLOCK = 1 << 18
SEGMENT = 1 << 23
#: Different pieces that a worker remembers, some 30 bytes each.
REMEMBERED = 2_000_000

BLOCKS = ("part long, block long, doc_ids array<long>, lengths array<long>, n_tokens long, frequencies binary, data binary")

_BYTE = np.arange(256)
_ALL = np.ones(256, bool)
_SAME = _BYTE.astype(np.uint8)
# first bytes of characters that can follow a space and are not white space themselves
_VISIBLE = (_BYTE > 32) & ~np.isin(_BYTE, [0x7F, 0xC2, 0xE1, 0xE2, 0xE3])
_PLAIN = (_BYTE > 32) & (_BYTE < 127)
_LETTER = ((_BYTE >= 65) & (_BYTE <= 90)) | ((_BYTE >= 97) & (_BYTE <= 122))
# special tokens, such as <|endoftext|>, have a bar or a bracket behind a letter
_MARK = np.isin(_BYTE, np.frombuffer(b".,;:!?'\"()-", np.uint8))


def cuts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the pieces of all texts."""
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        cut[:-2] = (data[:-1] == 32) & _VISIBLE[data[1:]]
        cut[1:-1] |= _MARK[data[1:]] & _LETTER[data[:-1]]
        cut[1:-2] |= (data[1:-1] == 10) & _PLAIN[data[:-2]] & _PLAIN[data[2:]]
    cut[offsets] = True
    cut[-1] = False
    starts = np.flatnonzero(cut)
    return starts, np.append(starts[1:], len(data))[: len(starts)]


class Encoder:
    """Encodes texts with a byte-level tokenizer, each different piece once."""

    made: dict[int, Encoder] = {}

    @classmethod
    def of(cls, definition: str) -> Encoder:
        """The encoder of this worker, kept from task to task."""
        key = zlib.crc32(definition.encode())
        if key not in cls.made:
            cls.made = {key: cls(definition)}
        return cls.made[key]

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        # tokens that begin with a space, and with a line break, as byte-level vocabularies write them
        self.led = {}
        for lead, written in ((32, "Ġ"), (10, "Ċ")):
            self.led[lead] = np.zeros(max(vocabulary.values()) + 1, bool)
            self.led[lead][[i for token, i in vocabulary.items() if token.startswith(written)]] = True
        self.forget()

    def forget(self) -> None:
        self.keys, self.start, self.length = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def plain(self, pieces: list[bytes]) -> list[np.ndarray]:
        texts = [p.decode("utf-8", "replace") for p in pieces]
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def together(self, pieces: list[bytes], lead: int, size: int = 256) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids, and their number per piece, of pieces with the byte `lead` at
        their start only: many are encoded as one text and told apart by it."""
        groups = [pieces[k : k + size] for k in range(0, len(pieces), size)]
        found, lengths = [], []
        for group, ids in zip(groups, self.plain([b"".join(g) for g in groups])):
            first = np.flatnonzero(self.led[lead][ids])
            if len(first) == len(group) and first[0] == 0:
                found.append(ids)
                lengths.append(np.diff(np.append(first, len(ids))))
            else:
                each = self.plain(group)
                found += each
                lengths.append(np.array([len(e) for e in each]))
        return found, lengths

    def learn(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        text = data.tobytes()
        blanks = np.cumsum((data == 32) | (data == 10), dtype=np.int32)
        lone = (blanks[ends - 1] == blanks[starts]) & (ends - starts > 1)
        kind = np.where(lone & np.isin(data[starts], [32, 10]), data[starts], 0)
        order, found, lengths = [], [], []
        for lead in (32, 10, 0):
            own = np.flatnonzero(kind == lead)
            pieces = [text[a:b] for a, b in zip(starts[own].tolist(), ends[own].tolist())]
            ids, counts = self.together(pieces, lead) if lead else ((each := self.plain(pieces)), [np.array([len(e) for e in each], np.int64)])
            order.append(own)
            found += ids
            lengths += counts
        length = np.concatenate(lengths).astype(np.int64)
        start = len(self.ids) + np.cumsum(length) - length
        self.ids = np.concatenate([self.ids, *found])
        keys = np.concatenate([self.keys, keys[np.concatenate(order)]])
        sort = np.argsort(keys, kind="stable")
        self.keys, self.start, self.length = keys[sort], np.concatenate([self.start, start])[sort], np.concatenate([self.length, length])[sort]

    def encode(self, column: pa.Array | pa.ChunkedArray, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, each with the id `end` behind
        it, and the number of ids of each text."""
        data, offsets = text_bytes(column)
        starts, ends = cuts(data, offsets)
        keys = hash_spans(data, starts, ends, _ALL, _SAME) + (ends - starts).astype(np.uint64)
        different, one, piece = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED:
            self.forget()
        at = np.minimum(np.searchsorted(self.keys, different), max(len(self.keys) - 1, 0))
        new = np.flatnonzero(self.keys[at] != different) if len(self.keys) else np.arange(len(different))
        if len(new):
            self.learn(different[new], data, starts[one[new]], ends[one[new]])
        at = np.searchsorted(self.keys, different)[piece]
        length = self.length[at]
        first = np.searchsorted(starts, offsets)
        before = np.concatenate([[0], np.cumsum(length)])
        counts = np.diff(before[first])
        # the ids of piece k stand at before[k], and behind one end id per finished text
        ids = self.ids[np.repeat(self.start[at] - before[:-1], length) + np.arange(before[-1])]
        return np.insert(ids, before[first[1:]], end), counts + 1


def pack(definition: str, end: int):
    """Encode the texts of a partition, which come in order, into blocks."""
    def segment(part: int, block: int, rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        ids = np.concatenate([r[1] for r in rows])
        lengths = np.concatenate([r[2] for r in rows])
        doc_ids = pa.concat_arrays([r[0] for r in rows])
        table = rans.Table.of(ids)
        ends, at, token = np.cumsum(lengths), 0, 0
        while at < len(lengths):
            to = min(int(np.searchsorted(ends, token + BLOCK)) + 1, len(lengths))
            data = rans.encode(ids[token : ends[to - 1]], table)
            yield pa.RecordBatch.from_pylist(
                [{"part": part, "block": block, "doc_ids": doc_ids[at:to].to_pylist(), "lengths": lengths[at:to].tolist(),
                  "n_tokens": int(ends[to - 1] - token), "frequencies": table.dump(), "data": data}], schema=STORED)
            block, at, token = block + 1, to, int(ends[to - 1])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = Encoder.of(definition), TaskContext.get().partitionId()
        rows, size, block = [], 0, 0
        for batch in batches:
            for run in runs(batch, size=1 << 22):
                rows.append((run["doc_id"], *encoder.encode(run["text"], end)))
                size += len(rows[-1][1])
                if size >= SEGMENT:
                    for out in segment(part, block, rows):
                        yield out
                        block += 1
                    rows, size = [], 0
        if rows:
            yield from segment(part, block, rows)
    return blocks


STORED = pa.schema([("part", pa.int64()), ("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                    ("n_tokens", pa.int64()), ("frequencies", pa.binary()), ("data", pa.binary())])


def write_tokens(docs: DataFrame, path: str, tokenizer: str | Path, end: int = 0) -> None:
    """Write the ids of (doc_id, text) to a new store at `path`, in ascending
    order of doc_id, null first, and of a hash of the text where ids repeat.

    `tokenizer` is the file of a byte-level tokenizer. A null text is an empty
    one, which has the end id only. Other columns are ignored.
    """
    content = F.xxhash64("text")
    (docs.select("doc_id", "text", content.alias("content")).repartitionByRange("doc_id", "content")
     .sortWithinPartitions("doc_id", "content").select("doc_id", "text")
     .mapInArrow(pack(Path(tokenizer).read_text(encoding="utf-8"), end), BLOCKS).write.parquet(path))


def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shared = table = lookup = None
    for batch in batches:
        for k in range(batch.num_rows):
            if (frequencies := batch["frequencies"][k].as_py()) != shared:
                shared, table = frequencies, rans.Table.load(frequencies)
                lookup = rans.symbols(table)
            ids = rans.decode(batch["data"][k].as_py(), table, lookup)
            lengths = batch["lengths"][k].values.to_numpy()
            ends = np.cumsum(lengths)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_ids"][k].values, pa.array(batch["start"][k].as_py() + ends - lengths), pa.array(lengths),
                 pa.array([p.astype("<u4").tobytes() for p in np.split(ids, ends[:-1])], pa.binary())],
                names=["doc_id", "start", "n_tokens", "ids"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of each document in a store. `start`
    counts the ids of all documents before it; `ids` are little-endian unsigned
    32-bit integers. A damaged block fails the read."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    parts = blocks.groupBy(F.col("part").alias("of")).agg(F.sum("n_tokens").alias("tokens"))  # a row per task that wrote
    parts = parts.select("of", (F.sum("tokens").over(Window.orderBy("of")) - F.col("tokens")).alias("part_start"))
    sizes = blocks.select("part", "block", "n_tokens").join(parts, F.col("part") == F.col("of"))
    before = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("block")) - F.col("n_tokens")
    starts = sizes.select(F.col("part").alias("in_part"), F.col("block").alias("in_block"), (F.col("part_start") + before).alias("start"))
    placed = blocks.join(starts, (F.col("part") == F.col("in_part")) & (F.col("block") == F.col("in_block")))
    return placed.select("doc_ids", "lengths", "frequencies", "data", "start").mapInArrow(
        unpack, "doc_id long, start long, n_tokens long, ids binary")


def token_checksums(docs: DataFrame, tokenizer: str | Path) -> DataFrame:
    """Write a store for `docs`, read it back, and return doc_id, start,
    n_tokens and ids_crc32 of each document."""
    path = fresh_dir(docs.sparkSession, "tokens")
    write_tokens(docs, path, tokenizer)
    return read_tokens(docs.sparkSession, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, base: str, tokenizer: str | Path | None = None) -> DataFrame:
    """Token ids of all documents, by default with the byte-level tokenizer in
    the folder that TOKENIZER_DIR names."""
    tokenizer = tokenizer or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_checksums(read(spark, base, "documents"), tokenizer)
