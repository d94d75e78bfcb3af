"""Quality rules for documents: shape of the text, and lines that a host
repeats across its documents.

The rules use DataFrame functions only. Each text is read once: its counts
and the hashes of its lines are written to the shared folder, and everything
that compares documents works on those small rows.

Cross-document lines: a line is normalised (white space squeezed, lower
case) and hashed. A host's boilerplate are the lines found in more than
`max_share` of its different documents and in more than `max_docs` of them.
Boilerplate is removed; a document left with under `min_words` words, or
under `min_left` of its own words, is depleted and rejected.

Copies are no boilerplate. Exact copies count once. A text that was copied a
thousand times, with a few words changed here and there, makes its own lines
frequent, but its copies have nothing else to say: their other lines are edited
versions of frequent ones, which share a quarter of their words in a row. So a
line is boilerplate only if enough of the documents that have it also have text
of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlens.llm.corpus import SPACE, read, staged

WINDOW = 8
SYMBOLS = "#*$%&|<>"
#: Share of a document's words that makes it more than a copy.
OWN_TEXT = 0.05


def repeated_words(windows: Column, ordered: Column, places: Column) -> Column:
    """Words covered by the windows that start at `places` (ascending)."""
    step = F.transform(places, lambda p, i: F.least(F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
    return F.aggregate(step, F.lit(0).cast("long"), lambda total, n: total + n)


def normalised(line: Column) -> Column:
    return F.lower(F.trim(F.regexp_replace(line, SPACE + "+", " ")))


def described(words: Column, line: Column) -> Column:
    """(line, words, pieces): hash, number of words, and hashes of the first two
    and the last two quarters of a line, of three words at least."""
    n = F.size(words)
    size = F.greatest(F.ceil(n / 4).cast("int"), F.lit(3))
    last = F.greatest(n - size + 1, F.lit(1))
    starts = [F.lit(1), F.least(size + 1, last), F.greatest(last - size, F.lit(1)), last]
    return F.struct(F.xxhash64(line).alias("line"), n.cast("long").alias("words"),
                    F.array(*[F.hash(F.slice(words, start, size)) for start in starts]).alias("pieces"))


def measure(docs: DataFrame) -> DataFrame:
    """Counts of each text, and its lines as (line, words, pieces).

    A null text counts as an empty one: all counts 0 and no line.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", F.col("source").alias("host"), text.alias("text"), F.xxhash64("text").alias("content")).select(
        "doc_id", "host", "text", "content",
        F.filter(F.split("text", SPACE + "+"), lambda w: w != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("raw_lines"))
    hashed = split.select(
        "*", F.transform("words", lambda w: F.xxhash64(w)).alias("h"),
        F.transform("raw_lines", normalised).alias("lines"))
    h = F.col("h")
    window = lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)])
    many = F.size("h") > WINDOW
    windowed = hashed.select(
        "*", F.when(many, F.transform(F.sequence(F.lit(0), F.size("h") - WINDOW), window)).alias("windows"))
    # most texts repeat no window, and are spared the sort
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = windowed.select(
        "*", F.when(repeats, F.sort_array(F.transform(
            "windows", lambda x, i: F.struct(x.alias("x"), i.alias("i"))))).alias("ordered"))
    o = F.col("ordered")
    twice = lambda w, k: (w["x"].eqNullSafe(F.get(o, k - 1)["x"])) | (w["x"].eqNullSafe(F.get(o, k + 1)["x"]))
    placed = ordered.select(
        "*", F.sort_array(F.transform(F.filter(o, twice), lambda w: w["i"])).alias("places"))
    blanks = F.translate("text", " \t\n\x0b\f\r", "")
    return placed.select(
        "doc_id", "host", "content",
        F.size("words").cast("long").alias("n_words"),
        F.length(blanks).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("raw_lines") - F.size(F.array_distinct("raw_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(repeated_words(F.col("windows"), o, F.col("places")), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.zip_with(F.transform("lines", lambda line: F.split(line, " ")), "lines", described).alias("lines"))


def words_in(lines: Column) -> Column:
    return F.aggregate(lines, F.lit(0).cast("long"), lambda total, x: total + x["words"])


def boilerplate(measured: DataFrame, max_docs: int, max_share: float) -> DataFrame:
    """(of_host, common): hashes of the lines above both limits, one row per
    host that has any. A host has few: each is in `max_share` of its documents."""
    # exact copies, and repeated rows, count once
    different = staged(measured.select("host", F.sort_array(F.array_distinct("lines")).alias("lines")).distinct(), "different-documents")
    hosts = different.groupBy(F.col("host").alias("of_host")).agg(F.count("*").alias("host_docs"))
    above = (F.col("docs") > max_docs) & (F.col("docs") > F.col("host_docs") * max_share)
    # the tasks count first, so that a line in most documents makes one row each
    frequent = (different.select("host", F.inline("lines")).groupBy("host", "line", "pieces").agg(F.count("*").alias("docs"))
                .where(F.col("docs") > max_docs)
                .join(hosts, F.col("host").eqNullSafe(F.col("of_host"))).where(above)
                .groupBy("of_host", "host_docs").agg(F.collect_list("line").alias("frequent"),
                                                     F.flatten(F.collect_list("pieces")).alias("known")))
    met = different.join(staged(frequent, "frequent-lines"), F.col("host").eqNullSafe(F.col("of_host"))).select(
        "of_host", "host_docs", "lines", F.array_intersect(F.col("lines.line"), "frequent").alias("frequent"),
        F.array_intersect(F.flatten("lines.pieces"), "known").alias("known"))
    own = F.filter("lines", lambda x: ~F.arrays_overlap(x["pieces"], F.col("known")))
    return (met.where((F.size("frequent") > 0) & (words_in(own) >= words_in(F.col("lines")) * OWN_TEXT))
            .select("of_host", "host_docs", F.explode("frequent").alias("line"))
            .groupBy("of_host", "host_docs", "line").agg(F.count("*").alias("docs")).where(above)
            .groupBy("of_host").agg(F.collect_list("line").alias("common")))


def judged(docs: DataFrame, max_docs: int = 10, max_share: float = 0.05, min_words: int = 20, min_left: float = 0.3,
           max_repeat: float = 0.3) -> tuple[DataFrame, DataFrame]:
    """What `line_quality` returns, with the host and a hash of the text, and
    the boilerplate of the hosts."""
    measured = staged(measure(docs), "line-rules")
    common = staged(boilerplate(measured, max_docs, max_share), "boilerplate")
    found = measured.join(common, F.col("host").eqNullSafe(F.col("of_host")), "left").select(
        *measured.columns, F.array_intersect(F.col("lines.line"), "common").alias("common"))
    removed = words_in(F.filter("lines", lambda x: F.array_contains(F.col("common"), x["line"])))
    left = F.col("n_words") - F.col("removed_words")
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > F.col("n_words") * F.lit(max_repeat).cast("decimal(9,6)"))
    return found.withColumn("removed_words", F.when(F.size("common") > 0, removed).otherwise(0)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (left >= min_words) & (left >= F.col("n_words") * min_left)).alias("kept"),
        "removed_words", "host", "content"), common


def line_quality(docs: DataFrame, **limits: float) -> DataFrame:
    """The verdict on each document of (doc_id, text, source), one row per row.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept and removed_words. A null or empty text
    has no words and fails. Rows with a null source form one host. Repeated
    rows all get the same verdict; other columns are ignored.
    """
    return judged(docs, **limits)[0].drop("host", "content")


def good_documents(docs: DataFrame, **limits: float) -> DataFrame:
    """`docs` without those that the rules reject, and their texts without the
    boilerplate of their host. The other lines stay as they are, in order."""
    verdicts, common = judged(docs, **limits)
    bad = verdicts.where(~F.col("kept")).select(
        F.col("doc_id").alias("of_doc"), F.col("host").alias("bad_host"), F.col("content").alias("of_content")).distinct()
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), F.col("source").alias("host"), F.xxhash64("text").alias("content"))
    good = rows.join(bad, (F.col("content") == F.col("of_content")) & F.col("id").eqNullSafe(F.col("of_doc"))
                     & F.col("host").eqNullSafe(F.col("bad_host")), "left_anti")
    own = F.filter(F.split("doc.text", "\n"), lambda line: ~F.array_contains("common", F.xxhash64(normalised(line))))
    text = F.when(F.col("common").isNull(), F.col("doc.text")).otherwise(F.array_join(own, "\n"))
    return good.join(common, F.col("host").eqNullSafe(F.col("of_host")), "left").select(
        *[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def document_line_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality verdicts for all documents, with sources as hosts."""
    return line_quality(read(spark, base, "documents"))
