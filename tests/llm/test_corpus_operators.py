"""Corpus operators against brute-force versions on small made-up rows, with
nulls, empty and long texts, repeated rows, empty tables and extra columns."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from merchlens.llm import (boilerplate, decontamination, language, language_model, line_rules, mixing, preference, rans,
                           sharding, similar_texts, token_store)
from merchlens.llm.words import Words, hash_words, windows

SPACE = r"[\x20\x09-\x0D]+"
EN = "the cat and the dog walk with their friends through the green garden of the old town".split()
DE = "der hund und die katze gehen mit ihren freunden durch den garten der alten stadt nicht".split()
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size long, host string, shard string"


def words_of(text: str | None) -> list[str]:
    return [w for w in re.split(SPACE, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]


def made_up(seed: int = 1, n: int = 120) -> list[tuple]:
    """Made-up documents: random sentences, near and exact copies, odd rows."""
    pick = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        vocabulary = EN if i % 2 else DE
        lines = [" ".join(pick.choice(vocabulary, pick.integers(4, 30))) + "." for _ in range(pick.integers(1, 6))]
        text = "\n".join(lines)
        if i % 6 == 5:
            text = rows[i - 4][1] + " once more"
        if i % 10 == 9:
            text = " ".join(w + "###" for w in text.split())
        rows.append((i, text, "en" if i % 2 else "de", f"s{i % 4}", len(text), 7, "h", "x"))
    odd = [(n, None), (n + 1, ""), (n + 2, " \n\t "), (n + 3, "Word"), (None, rows[3][1]), (n + 4, "x" * 70_000), (n + 5, "12 34 !!"),
           (n + 6, "naïve Ünïcode 漢字  and  two  spaces\n\nend "), (n + 7, " ".join(pick.choice(EN, 6000)))]
    rows += [(i, t, None, None, None, None, None, None) for i, t in odd]
    return rows + rows[:3] + rows[-1:]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), COLUMNS).repartition(5).cache()


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, int(i % 10 != 9)) for i in range(120)] + [(None, 1), (3, None)], "doc_id long, quality int")


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(1, "A train leaves Paris with 40 people and arrives after 3 hours with 25 people on board"), (2, None), (3, "short")],
                                 "item_id long, text string")


def operators(labels, items, tokenizer):
    return {
        "perplexities": language_model.perplexities, "quality": lambda d: preference.quality_scores(d, labels),
        "mix": lambda d: mixing.mix(d, [1, 2]), "similar": similar_texts.similar_texts,
        "tokens": lambda d: token_store.token_checksums(d, tokenizer), "lines": line_rules.line_quality, "language": language.identify,
        "shards": lambda d: sharding.shard_by_slots(d, 3, 64), "good": line_rules.good_documents,
        "unleaked": lambda d: decontamination.without_leaks(d, items), "one of each": similar_texts.one_of_each,
        "mixed": lambda d: mixing.mixed_documents(d, [1, 2]), "with shards": lambda d: sharding.with_shards(d, 3, 64)}


@pytest.fixture(scope="module")
def tokenizer():
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_empty_tables(spark, labels, items, tokenizer):
    empty = spark.createDataFrame([], COLUMNS)
    for name, operator in operators(labels, items, tokenizer).items():
        assert operator(empty).collect() == [], name


def test_a_row_for_every_row(docs, labels, items, tokenizer):
    ids = Counter(r[0] for r in docs.select("doc_id").collect())
    found = operators(labels, items, tokenizer)
    for name in ("perplexities", "quality", "mix", "similar", "tokens", "lines", "language", "shards", "with shards"):
        assert Counter(r["doc_id"] for r in found[name](docs).collect()) == ids, name


def test_words_and_windows():
    texts = ["", "  ", "A b\tC", None, "ä", "b", "one two three four"]
    found = hash_words(pa.array(texts))
    assert found.counts.tolist() == [len(words_of(t)) for t in texts]
    assert found.hashes[1] == found.hashes[4]
    assert windows(found, 3).counts.tolist() == [0, 0, 1, 0, 0, 0, 2]


def test_line_rules_match_brute_force(docs):
    text = {r["doc_id"]: r["text"] for r in docs.collect()}
    for r in line_rules.line_quality(docs).collect():
        t = text[r["doc_id"]] or ""
        w = [x for x in re.split(SPACE, t) if x]
        seen = Counter(tuple(w[k : k + 8]) for k in range(len(w) - 7))
        repeated = {j for k in range(len(w) - 7) if seen[tuple(w[k : k + 8])] > 1 for j in range(k, k + 8)}
        lines = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in t), len(lines) - len(set(lines)), len(repeated)), r["doc_id"]
        assert r["base_failed"] == (len(w) < 20 or 100 * len(repeated) > 30 * len(w))
        assert not (r["base_failed"] and r["kept"])


def test_documents_of_boilerplate_are_rejected_and_copies_stay(spark):
    pick = np.random.default_rng(4)
    notice = "\n".join("our site uses cookies " + " ".join(pick.choice(EN, 12)) for _ in range(4))
    body = lambda: "\n".join(" ".join(f"w{x}" for x in pick.integers(0, 10**6, 15)) for _ in range(4))
    copied = body()
    texts = [notice + "\n" + body() for _ in range(40)] + [notice + f"\npage {k}" for k in range(5)] + [copied] * 60
    rows = [(i, t, "s") for i, t in enumerate(texts)]
    kept = {r["doc_id"]: r["kept"] for r in line_rules.line_quality(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert {i for i, k in kept.items() if not k} == set(range(40, 45))


@pytest.mark.parametrize("own, share", [(5, 0.1), (1, 0.2)])
def test_lines_that_come_together_are_all_boilerplate(spark, own, share):
    """Ten lines on some of a host's pages, and near copies of one long text."""
    pick = np.random.default_rng(6)
    line = lambda: " ".join(f"w{x}" for x in pick.integers(0, 10**6, 12))
    shared, copied = [line() for _ in range(10)], [line() for _ in range(12)]
    pages = [[*shared, *(line() for _ in range(own))] if k < 400 * share else [line() for _ in range(5)] for k in range(400)]
    for k in range(100):
        words = [x.split() for x in copied]
        for _ in range(3):
            words[pick.integers(0, 12)][pick.integers(0, 12)] = f"v{pick.integers(0, 10**6)}"
        pages.append([" ".join(x) for x in words])
    rows = [(i, "\n".join(lines), "s") for i, lines in enumerate(pages)]
    found = line_rules.line_quality(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert all(r["removed_words"] == (120 if r["doc_id"] < 400 * share else 0) for r in found)


def test_good_documents_come_without_boilerplate(spark):
    body = lambda k: [" ".join(f"w{k}x{i}x{j}" for j in range(15)) for i in range(2)]
    rows = [(k, "\n".join([body(k)[0], "Our  site uses cookies", "", body(k)[1] + " "]), "s") for k in range(30)]
    rows += [(99, "\n".join(["our site uses cookies", *body(99)]), None)]
    found = line_rules.good_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r["doc_id"]: r["text"] for r in found} == {
        i: t if i == 99 else "\n".join([body(i)[0], "", body(i)[1] + " "]) for i, t, _ in rows}


def test_site_lines(spark):
    page = lambda k: f"<html><head><title>x</title></head><nav><ul><li>Home</li></ul></nav><p>Text <b>number</b> {k} &amp; more</p></html>"
    rows = [(k, "https://A.example.com:80/x", page(k)) for k in range(20)] + [(50, None, None), (51, "http://b.example.com", page(1)), (51, "http://b.example.com", page(1))]
    found = {r["page_id"]: r for r in boilerplate.drop_site_lines(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3]["text"] == "Text number 3 & more" and found[3]["n_dropped"] == 1 and found[3]["host_pages"] == 20
    assert found[51]["text"] == "Home\nText number 1 & more" and found[50]["text"] == ""
    assert boilerplate.drop_site_lines(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_menus_of_small_hosts_go_and_copied_articles_stay(spark):
    """Made-up hosts of one to nine pages: all pages have a menu, two have the same article."""
    rows = [(10 * n + k, f"http://h{n}.example/{k}", f"<p>Menu<p>Own text {n} {k}" + ("<p>Copied article" if k < 2 else ""))
            for n in range(1, 10) for k in range(n)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    text = {r["page_id"]: r["text"].split("\n") for r in boilerplate.drop_site_lines(pages).collect()}
    assert all(("Menu" in lines) == (i // 10 < 3) for i, lines in text.items())
    assert all(f"Own text {i // 10} {i % 10}" in lines for i, lines in text.items())
    assert all("Copied article" in text[10 * n + k] for n in range(2, 10) for k in (0, 1))


def jaccard_components(rows: dict[int, str]) -> dict[int, int]:
    sets = {}
    for i, text in rows.items():
        w = words_of(text)
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    label = {i: i for i in rows}
    for a in sorted(rows):
        for b in sorted(rows):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((label[a], label[b]))
                label = {i: low if x == high else x for i, x in label.items()}
    return label


@pytest.mark.parametrize("tile", [similar_texts.TILE, 60])
def test_similar_texts_match_brute_force(spark, tile):
    """Chains of edited copies, so that groups hold linked and unlinked pairs;
    small tiles cut every group."""
    pick = np.random.default_rng(8)
    texts = ["", "one two", "ONE two", "one two three"]
    for _ in range(12):
        words = [f"w{x}" for x in pick.integers(0, 500, pick.integers(30, 90))]
        for _ in range(8):
            texts.append(" ".join(words))
            words[pick.integers(0, len(words))] = f"v{pick.integers(0, 10**6)}"
    rows = dict(enumerate(texts))
    found = similar_texts.similar_texts(spark.createDataFrame(list(rows.items()), "doc_id long, text string"), tile=tile).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == jaccard_components(rows)


def test_texts_with_a_common_passage_are_not_all_compared(spark):
    """600 texts share a passage but little else; twenty have a near copy."""
    pick = np.random.default_rng(3)
    passage = " ".join(f"p{k}" for k in range(60))
    texts = [passage + " " + " ".join(f"w{x}" for x in pick.integers(0, 10**6, 50)) for _ in range(600)]
    texts += [text + " one more" for text in texts[:20]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    _, nodes = similar_texts.signed_texts(docs.withColumn("content", F.xxhash64("text")))
    members, tile = similar_texts.group_members(nodes).cache(), 10_000
    largest = members.groupBy("part").count().agg(F.max("count")).first()[0]
    smaller, split = similar_texts.split_crowds(nodes, members, tile)
    compared = smaller.groupBy("part").count().agg(F.sum(F.col("count") * F.col("count"))).first()[0]
    assert largest > 300 and split and compared < largest * largest / 10
    found = similar_texts.similar_texts(docs, tile=tile).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i - 600 if i >= 600 else i for i in range(620)}


def test_one_document_of_each_group_stays(spark):
    rows = [(5, "a b c d e f"), (2, "a b c d e f"), (2, "a b c d e f"), (7, None), (8, ""), (None, "q r s t u v w")]
    found = similar_texts.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(r["doc_id"] for r in found) == Counter([2, 7, 8, None])


def test_leaks(spark, items):
    text = {r["item_id"]: r["text"] for r in items.collect()}[1]
    other = text.replace("40", "70").replace("25", "31").replace("Paris", "Rome").replace("3 hours", "9 hours")
    mixed = text.replace("40", "70") + " " + "the people walk home " * 9
    rows = [(1, "Some words first. " + text + " and more"), (2, "Question: " + other), (3, text.upper()), (4, " ".join(EN * 9)), (5, None), (6, mixed)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.leaked_items(docs, items).collect()}
    assert set(found) == {1, 2, 3, 6}
    assert not found[1]["changed"] and found[2]["changed"]
    assert {r["doc_id"] for r in decontamination.without_leaks(docs, items).collect()} == {4, 5}


def test_leaks_with_equal_values_and_shared_first_names(spark):
    """Made-up questions in which a value stands for two others."""
    items = ["Yesterday my sister bought 5 apples at the market and paid 5 dollars for all of them together",
             "The fast train from New York to the old harbour of New Jersey needs more than one hour every day"]
    texts = [items[0].replace("5 apples", "3 apples").replace("5 dollars", "4 dollars"), items[0].replace("5 dollars", "4 dollars"),
             items[1].replace("New York", "Boston").replace("New Jersey", "Salem")]
    frame = lambda rows, name: spark.createDataFrame(list(enumerate(rows)), f"{name} long, text string")
    found = decontamination.leaked_items(frame(texts, "doc_id"), frame(items, "item_id")).collect()
    assert {(r["doc_id"], r["item_id"], r["changed"]) for r in found} == {(0, 0, True), (1, 0, True), (2, 1, True)}


def test_leaks_of_items_without_template_windows(spark):
    items = ["What is the capital of France?", "12 + 30 = 42 and 7 + 8 = 15 or 9 + 9 = 18", "The Old Man And The Sea By Ernest Hemingway In Paris", "Why?"]
    texts = [f"Some words first. {items[0]} And more", f"x {items[1]} y", items[2].upper(), "why", "Why not? What is the capital of Spain? 12 - 30 = 42"]
    frame = lambda rows, name: spark.createDataFrame(list(enumerate(rows)), f"{name} long, text string")
    found = decontamination.leaked_items(frame(texts, "doc_id"), frame(items, "item_id")).collect()
    assert {(r["doc_id"], r["item_id"], r["changed"]) for r in found} == {(k, k, False) for k in range(4)}


def test_mix_takes_each_source_to_its_target(docs):
    found = mixing.mix(docs, [1, 2, 3]).collect()
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    taken, target, size = Counter(), {}, Counter()
    for r in found:
        s = source[r["doc_id"]]
        taken[s] += r["taken"]
        size[s] += r["size"]
        target[s] = r["target"]
        assert r["taken"] <= 3 * r["size"]
    repeated = 3
    assert all(abs(taken[s] - target[s]) <= 1 + repeated and target[s] <= 3 * size[s] + 1e-6 for s in target)
    assert abs(sum(target.values()) - sum(size.values())) < 1e-6 * sum(size.values())
    rows = mixing.mixed_documents(docs, [1, 2, 3]).collect()
    assert sum(len(words_of(r["text"])) for r in rows) == sum(taken.values()) and len(rows[0]) == len(docs.columns)


def test_whole_documents_in_the_mix(docs):
    known = {r["text"] for r in docs.collect()}
    single = docs.dropDuplicates(["doc_id", "text"])
    target = {r["source_size"]: r["target"] for r in mixing.mix(single, [1, 2, 3]).collect()}
    sizes = {s: [len(words_of(r["text"])) for r in single.collect() if r["source"] == s] for s in (None, "s0", "s1", "s2", "s3")}
    taken = Counter()
    for r in mixing.mixed_documents(single, [1, 2, 3], whole=True).collect():
        assert r["text"] in known
        taken[r["source"]] += len(words_of(r["text"]))
    assert all(abs(taken[s] - target[sum(n)]) <= max(n) for s, n in sizes.items())


def test_shards_are_even_and_moves_are_few():
    size = np.random.default_rng(2).integers(1, 1000, 4096).tolist()
    load = lambda m, n: np.bincount(m, weights=size, minlength=n)
    first = sharding.rebalanced(sharding.first_map(8, 4096), size, 8)
    assert load(first, 8).max() <= 1.005 * sum(size) / 8
    grown = sharding.rebalanced(first, size, 9)
    assert load(grown, 9).max() <= 1.005 * sum(size) / 9
    assert sum(a != b for a, b in zip(first, grown)) < 4096 / 8


def test_shards_of_repeated_rows(spark, scratch_dir):
    """Half of the rows are one row; a second run edits the stored map."""
    rows = [(1, "the same again")] * 4000 + [(k, f"text {k}") for k in range(2, 4002)] + [(None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sharding.shard_by_slots(docs, 4, 256, scratch_dir + "/maps").collect()
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in found) == Counter(
        (i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in rows)
    held = Counter()
    for r in found:
        held[r["shard"]] += r["size"]
    assert len(held) == 4 and max(held.values()) < 1.02 * min(held.values())
    for shard in held:
        assert sorted(r["slot"] for r in found if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in found)))
    before, first = sharding.stored_map(spark, scratch_dir + "/maps")
    grown = sharding.shard_by_slots(docs, 5, 256, scratch_dir + "/maps")
    assert {r["map_version"] for r in grown.select("map_version").distinct().collect()} == {before + 1}
    _, second = sharding.stored_map(spark, scratch_dir + "/maps")
    assert set(second) == set(range(5)) and sum(a != b for a, b in zip(first, second)) < 256 / 2
    whole = sharding.with_shards(docs, 4, 256)
    assert whole.count() == len(rows) and whole.groupBy("shard").count().agg(F.max("count")).first()[0] < 2500


@pytest.mark.parametrize("n", [0, 1, 1023, 1024, 1025, 400_000])
def test_entropy_coder_round_trip(n):
    values = np.random.default_rng(n).zipf(1.3, n).clip(0, 50_000).astype(np.uint32)
    table = rans.Table.of(values)
    block = rans.encode(values, table)
    assert (rans.decode(block, rans.Table.load(table.dump())) == values).all()
    pieces = -(-n // (rans.LANES * rans.STEPS))
    assert np.array_equal(np.concatenate([rans.decode(block, table, first=k, last=k + 1) for k in range(pieces)] or [values]), values)
    if n:
        with pytest.raises(ValueError):
            rans.decode(block[:-1] + bytes([block[-1] ^ 1]), table)


def test_token_store_matches_the_tokenizer(docs, tokenizer):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer)
    text = {r["doc_id"]: r["text"] for r in docs.collect()}
    start = 0
    for r in token_store.token_checksums(docs, tokenizer).orderBy("start").collect():
        ids = np.array(plain.encode(text[r["doc_id"]] or "", add_special_tokens=False).ids + [0], "<u4")
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes())), r["doc_id"]
        start += len(ids)


def test_pieces_are_encoded_like_whole_texts(tokenizer):
    texts = ["don't a  b\n\nC.\nD 　x   y's 'll <|endoftext|> z", "a<|endoftext|>b c", "x\n y", "\n", " ", "A\nb\n c\td", "é.\nÉ, f'é", "a.b,c;;d 1,000.5"]
    encoder = token_store.Encoder(open(tokenizer, encoding="utf-8").read())
    ids, counts = encoder.encode(pa.array(texts), 0)
    for text, own in zip(texts, np.split(ids, np.cumsum(counts)[:-1])):
        assert own.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids + [0], text


def test_probabilities_sum_to_one(docs):
    """Over all words of the training texts and one for the unseen."""
    model = language_model.fit(docs)
    different = np.unique(np.concatenate([language_model.tokens(pa.array([r["text"]])).hashes for r in docs.collect()]))
    unseen = np.append(different, np.uint64(12345))
    for before in ("the", "hund", "neverseen", None):
        context = hash_words(pa.array([before or ""])).hashes
        tokens = np.concatenate([np.append(context, w) for w in unseen]).astype(np.uint64)
        size = len(context) + 1
        chance, _ = language_model.log_probabilities(model, Words(tokens, np.arange(len(unseen) + 1) * size))
        assert abs((10 ** chance[size - 1 :: size]).sum() - 1) < 1e-9, before


def test_base_scores(docs):
    rows = docs.collect()
    held_out = lambda i: zlib.crc32(b"" if i is None else str(i).encode()) % 5 == 1
    count = Counter(w for r in rows if not held_out(r["doc_id"]) for w in [*words_of(r["text"]), None])
    n, v = sum(count.values()), len(count)
    text = {r["doc_id"]: r["text"] for r in rows}
    for r in language_model.perplexities(docs).collect():
        own = [*words_of(text[r["doc_id"]]), None]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            held_out(r["doc_id"]), len(own), sum(w in count for w in own), n)
        assert np.isclose(r["base_score"], sum(np.log10((count[w] + 0.5) / (n + 0.5 * (v + 1))) for w in own))


def test_held_out_quality_and_language(docs, labels):
    known = {r["doc_id"]: r["quality"] for r in labels.collect() if r["quality"] is not None}
    found = [r for r in preference.quality_scores(docs, labels).collect() if r["held_out"] and r["doc_id"] in known]
    assert found and all(r["predicted"] == known[r["doc_id"]] for r in found)
    lang = {r["doc_id"]: r["lang"] for r in docs.collect()}
    found = {r["doc_id"]: r for r in language.identify(docs).collect()}
    assert all(r["lang_pred"] == lang[i] for i, r in found.items() if r["held_out"] and lang[i])
    assert found[120]["lang_pred"] == found[125]["lang_pred"] == "und"


def test_quality_is_learned_from_every_label(spark):
    """Made-up texts of random letters: as many learned ones lie below the cut as are labelled bad."""
    text = "concat(repeat('#', int(id % 7 = 0)), substring(concat(sha2(string(id), 512), sha2(string(-id), 512)), 1, int(50 + pmod(hash(id), 200))))"
    docs = spark.range(26_000).selectExpr("id doc_id", f"{text} text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 7 > 0 and doc_id % 11 > 0) quality")
    found = preference.quality_scores(docs, labels).join(labels, "doc_id").where("not held_out")
    below, upto, bad = found.selectExpr("count_if(score < 0.3 - 1e-9)", "count_if(score < 0.3 + 1e-9)", "sum(1 - quality)").first()
    assert below <= bad <= upto <= below + 5


def test_rare_languages_are_learned(spark):
    pick = np.random.default_rng(2)
    fr = "le chat et le chien marchent avec leurs amis dans le jardin vert de la vieille ville".split()
    rows = [(i, " ".join(pick.choice(fr if i % 100 == 0 else EN if i % 2 else DE, 40)), "fr" if i % 100 == 0 else "en" if i % 2 else "de")
            for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify(docs, 60).collect()}
    assert all(found[i] == lang for i, _, lang in rows)
    assert language.sample(docs, 60).groupBy("lang").count().where("count = 20").count() == 3


def test_codewords_differ_widely():
    for n in (2, 3, 4, 7, 12, 40):
        code = language.codewords(n)
        assert len(np.unique(code, axis=0)) == n
        assert (code.shape[1] - code @ code.T + 2 * code.shape[1] * np.eye(n)).min() / 2 >= min(code.shape[1] / 4, 1)
