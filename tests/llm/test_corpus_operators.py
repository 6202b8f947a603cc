"""Each corpus operator on small made-up rows: plain results against brute force, odd rows, empty tables."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from binsift.llm import decontamination, mixing, near_duplicates, neighbour_quality, quality_rules, repeated_passages, sharding, toxicity, url_rules, warc
from binsift.llm.components import components
from binsift.llm.hot_keys import join_by_key, sift
from binsift.llm.storage import stored

SCHEMA = "doc_id long, text string, lang string, source string, score double, shard string, size long, node string"


def prose(seed: int, n: int) -> str:
    """Made-up words."""
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghij") for _ in range(r.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    base = prose(1, 120)
    near = base.split()
    near[60] = "changed"
    texts = [base, base, " ".join(near), prose(2, 200), prose(3, 80) + " " + " ".join(base.split()[:60]), None, "", " \n ", "word", prose(4, 5000)]
    out = [(i, t, "en", "ab"[i % 2], 0.5, "x", 7, "n") for i, t in enumerate(texts)]
    return [*out, out[3], (None, prose(5, 90), None, None, None, None, None, None), (None, None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, int(i % 3 == 0)) for i in range(9)] + [(None, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int")


def every_operator(docs, labels, benchmark):
    yes = F.lit(True)
    return {
        "rules": quality_rules.quality_verdicts(docs), "toxic": toxicity.score_toxicity(docs, labels, yes), "near": near_duplicates.duplicate_classes(docs),
        "quality": neighbour_quality.score_quality(docs, labels, yes), "mix": mixing.mix_sources(docs),
        "overlap": decontamination.contamination_report(docs, benchmark), "shards": sharding.shard_rows(docs, 3),
    }


def test_odd_rows_keep_one_result_each_and_empty_tables_give_none(spark, docs, rows, labels):
    benchmark = spark.createDataFrame([("q", prose(2, 200)), (None, None), ("short", "word")], "item_id string, text string")
    for name, result in every_operator(docs, labels, benchmark).items():
        assert len(result.collect()) == len(rows), name
    for name, result in every_operator(docs.limit(0), labels.limit(0), benchmark.limit(0)).items():
        assert result.count() == 0, name
    assert repeated_passages.repeated_passages(docs.limit(0)).count() == 0


def test_near_duplicates_and_passages(docs):
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.duplicate_classes(docs).filter("doc_id is not null").collect()}
    assert classes[0] == classes[1] == classes[2] == 0 and classes[4] == 4
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.filter("doc_id < 5").collect()) == [0, 3, 4]
    passages = {r["doc_id"]: r["passages"] for r in repeated_passages.repeated_passages(docs).filter("doc_id is not null").collect()}
    assert {0, 1, 2, 4} <= set(passages) and not {5, 6, 7, 8, 9} & set(passages)
    assert any(p["start"] == 80 and p["end"] == 140 for p in passages[4])


def passages_of(spark, texts):
    found = repeated_passages.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return {r["doc_id"]: [(p["start"], p["end"], p["other_doc_id"]) for p in r["passages"]] for r in found}


def test_passages_are_found_beside_texts_that_share_only_a_phrase(spark):
    line, rest = prose(20, 40), prose(21, 12)
    alone = [f"{prose(100 + i, 40)} {line} {prose(200 + i, 40)}" for i in range(40)]
    both = [f"{prose(300 + i, 40)} {line} {rest} {prose(400 + i, 40)}" for i in range(2)]
    got = passages_of(spark, alone + both)
    assert set(got) == {40, 41} and all(any(s <= 40 and e >= 92 for s, e, _ in p) for p in got.values())


def test_passages_with_an_edited_word_are_found_beside_texts_that_share_only_a_phrase(spark):
    line, rest = prose(22, 30), prose(23, 27)
    alone = [f"{prose(1100 + i, 40)} {line} {prose(1200 + i, 40)} {rest}" for i in range(40)]
    for one, other in (("this", "that"), ("", "more")):
        both = [f"{prose(1300 + i, 40)} {line} {word} {rest} {prose(1400 + i, 40)}" for i, word in enumerate((one, other))]
        got = passages_of(spark, alone + both)
        assert set(got) == {40, 41} and all(any(s <= 40 and e >= 97 for s, e, _ in p) for p in got.values())


def test_edited_passages_meet_by_few_keys_wherever_the_edit_is():
    size = repeated_passages.PASSAGE_WORDS
    short, passage = size - repeated_passages.STEP + 1, np.arange(1000, 1050)

    def keyed(words, runs, n):
        return {key: run for key, *run in zip(*repeated_passages._keyed(words, runs, n), strict=True)}

    def text(i, edit, word, skip):
        return np.concatenate([np.arange(60) + 100 * i, passage[:edit], np.array(word, dtype=int), passage[edit + skip :], np.arange(60) + 100 * i + 5000])

    equal = repeated_passages._equal(np.arange(170))
    for edit in range(1, size - 1):
        ends, none = np.array([60 + edit]), np.array([], dtype=int)
        edited = repeated_passages.edited_runs(*((ends, none) if edit < size // 2 else (none, ends)))
        assert len(edited) <= 10
        changed, added = (text(1, edit, [7], 1), text(2, edit, [8], 1)), (text(3, edit, [9], 0), text(4, edit, [], 0))
        for (one, other), runs in ((changed, edited), (added, equal)):
            a, b = keyed(one, edited, short), keyed(other, runs, short)
            common = a.keys() & b.keys()
            assert common
            whole = (keyed(words, repeated_passages.whole_runs(np.array([side[k] for k in common])), size) for words, side in ((one, a), (other, b)))
            assert set(next(whole)) & set(next(whole))


def test_passages_with_changed_words_are_found():
    for n, changes in ((60, [30]), (97, [48]), (400, range(49, 390, 50))):
        one = np.arange(1000, 1000 + n)
        other = one.copy()
        other[list(changes)] = 7
        a, b = np.r_[np.arange(100), one, np.arange(200, 300)], np.r_[np.arange(300, 400), other, np.arange(400, 500)]
        assert repeated_passages.shared_passages(a, b, [105]) == [(100, 100 + n, 100, 100 + n)]
        assert set(repeated_passages.window_minima(a)[0]) & set(repeated_passages.window_minima(b)[0])


def test_stored_tables_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    shuffled = lambda: {f for f in disk.getAllFiles().mkString("|").split("|") if "shuffle_" in f}
    before = shuffled()
    table = stored(spark.range(1000).groupBy((F.col("id") % 10).alias("key")).count(), "counts")
    assert not shuffled() - before
    assert table.count() == 10


def test_windows_of_texts_hashed_together_are_the_minima_of_all_long_runs():
    rng = np.random.default_rng(5)
    texts = [rng.integers(0, 2**62, n) for n in (70, 0, 49, 50, 120)] + [np.tile(np.arange(9), 12)]
    keys, places, counts = repeated_passages.window_minima(np.concatenate(texts), [len(t) for t in texts])
    cuts = np.cumsum(counts)[:-1]
    least = repeated_passages.PASSAGE_WORDS - repeated_passages.GRAM + 1
    for text, key, at in zip(texts, np.split(keys, cuts), np.split(places, cuts), strict=True):
        grams, expected = repeated_passages.shingles(text, repeated_passages.GRAM), set()
        for function in range(repeated_passages.FUNCTIONS):
            values = near_duplicates.mixed(grams, 100 + function)
            minima = {a + int(values[a:b].argmin()) for a in range(len(values)) for b in range(a + least, len(values) + 1)}
            expected |= {(int(values[p : p + 1].view(np.int64)[0]), p) for p in minima}
        assert set(zip(key.tolist(), at.tolist(), strict=True)) == expected


def test_a_passage_is_found_behind_a_fragment_of_it():
    passage = np.arange(1000, 1055)
    one, other = np.r_[np.arange(50), passage], np.r_[passage[:40], np.arange(200, 300), passage]
    assert repeated_passages.shared_passages(one, other, [60]) == [(50, 105, 140, 195)]


def test_passages_made_of_common_phrases_are_found(spark):
    passage = prose(30, 56).split()
    parts = [f"{prose(500 + i, 30)} {' '.join(passage[k : k + 36])} {prose(600 + i, 30)}" for i in range(20) for k in (0, 10, 20)]
    both = [f"{prose(700 + i, 40)} {' '.join(passage)} {prose(800 + i, 40)}" for i in range(2)]
    got = passages_of(spark, parts + both)
    assert set(got) == {60, 61}


def test_near_copies_meet_in_a_family_of_half_similar_texts(spark):
    base = prose(40, 200).split()
    texts = []
    for i in range(60):  # a family of texts of similarity 0.6 to 0.7, with a near copy of each
        words = base.copy()
        for k in range(4):
            words[10 + 50 * k + i % 30] = f"own{i}x{k}"
        texts += [" ".join(words), " ".join([*words[:-1], f"last{i}"])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.duplicate_classes(docs).collect()}
    assert all(classes[i] == classes[i + 1] for i in range(0, 120, 2))


def test_no_near_copy_is_lost_in_a_large_bucket(spark):
    """Made-up texts that all meet in one bucket, each with one near copy."""
    texts = []
    for i in range(60):
        words = prose(900 + i, 60)
        texts += [words, f"{words} last"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    signed = docs.select("doc_id", near_duplicates.text_node().alias("node"), near_duplicates._signed(near_duplicates.word_hashes("text")).alias("s"))
    signed = signed.select("doc_id", "node", F.array(F.lit(1).cast("long")).alias("bands"), "s.sketch")
    links = near_duplicates.near_duplicate_links(signed, docs)
    assert links.select(F.least("node", "leader"), F.greatest("node", "leader")).distinct().count() == 60


def test_only_similar_texts_of_a_large_bucket_are_paired(spark):
    """Made-up texts of one bucket: a family of similarity 0.7, and a near copy of each text of similarity 0.9."""
    base, texts = prose(41, 200).split(), []
    for i in range(40):
        words = base.copy()
        for k in range(4):
            words[10 + 50 * k + i] = f"own{i}x{k}"
        copy = words.copy()
        copy[5], copy[195] = f"a{i}", f"b{i}"
        texts += [" ".join(words), " ".join(copy)]
    signed = spark.createDataFrame(list(enumerate(texts)), "node long, text string").select("node", F.lit(1).alias("key"), F.col("node").alias("root"), near_duplicates._signed(near_duplicates.word_hashes("text"))["sketch"].alias("sketch"))
    met = {(r["node"], r["leader"]) for r in near_duplicates._met(signed, signed).collect() if r["node"] < r["leader"]}
    words = [np.array([hash(w) for w in t.split()]) for t in texts]
    pairs = [(i, j) for i in range(80) for j in range(i + 1, 80)]
    scores = near_duplicates.similarities([words[i] for i, _ in pairs], [words[j] for _, j in pairs])
    similar = {p for p, s in zip(pairs, scores, strict=True) if s >= near_duplicates.SIMILARITY}
    assert len(similar) >= 40 and similar <= met and len(met) < 2 * len(similar)


def test_parity_sketches_differ_in_no_more_bits_than_texts_in_shingles():
    r = np.random.default_rng(1)
    for n, changed in ((3, 1), (200, 20), (3000, 400)):
        a = r.integers(0, 2**63, n).astype(np.uint64)
        b = np.r_[a[changed:], r.integers(0, 2**63, changed).astype(np.uint64)]
        one, other = near_duplicates.parity_sketches(np.repeat([0, 1], n), np.r_[a, b], 2)
        assert one[-1] == other[-1] == n
        assert 0 < np.bitwise_count(one[:-1] ^ other[:-1]).sum() <= 2 * changed


def test_sifted_rows_hold_every_partner(spark):
    rows, wanted = spark.range(50_000).withColumnRenamed("id", "key"), spark.range(0, 50_000, 10).withColumnRenamed("id", "key")
    found = sift(rows, wanted, "key")
    assert found.join(wanted, "key").count() == 5_000 and found.count() < 9_000
    assert sift(rows, wanted.limit(0), "key").count() == 0


def test_documents_without_words_all_stay(spark):
    docs = spark.createDataFrame([(0, None), (1, None), (2, ""), (3, ""), (4, " \n"), (5, " \n"), (6, "a b"), (7, "a b")], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in near_duplicates.drop_near_duplicates(docs).collect()) == [0, 1, 2, 3, 4, 5, 6]


def test_signature_agreement_estimates_weighted_similarity():
    r = np.random.default_rng(0)
    a = r.integers(0, 2**62, 400)
    b = np.r_[a[:300], r.integers(0, 2**62, 100)]
    exact = near_duplicates.similarities([a], [b])[0]
    signs = near_duplicates.dart_signatures([a, b, a[:0], a[:2]])
    assert abs((signs[0] == signs[1]).mean() - exact) < 0.2 and abs(exact - 296 / 496) < 1e-9
    assert np.isinf(signs[2]).all() and np.isfinite(signs[3]).all()


def test_contamination_by_brute_force(spark):
    item = prose(7, 30)
    texts = [prose(8, 50) + " " + " ".join(item.split()[5:25]) + " " + prose(9, 40), prose(8, 60), item.upper(), "Word, word!"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([("a", item), ("b", "word")], "item_id string, text string")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in decontamination.contamination_report(docs, benchmark).collect()}
    assert got == {0: (110, 20, ["a"], True), 1: (60, 0, [], False), 2: (30, 30, ["a"], True), 3: (2, 2, ["b"], True)}
    assert [r["doc_id"] for r in decontamination.drop_contaminated(docs, benchmark).collect()] == [1]
    cut = {r["doc_id"]: r["text"] for r in decontamination.cut_passages(docs, benchmark).collect()}
    assert cut[0] == prose(8, 50) + " " + prose(9, 40) and cut[1] == texts[1] and cut[2] == ""


def test_a_text_shorter_than_a_window_counts_its_own_words_only(spark):
    docs = spark.createDataFrame([(0, "Word")], "doc_id long, text string")
    benchmark = spark.createDataFrame([("a", prose(7, 30)), ("b", "word")], "item_id string, text string")
    assert [(r["n_words"], r["n_hit"]) for r in decontamination.contamination_report(docs, benchmark).collect()] == [(1, 1)]


def test_permutation_and_shards(docs, rows):
    for n in (1, 2, 97, 1000):
        assert sorted(sharding.permute(np.arange(n), n, 5)) == list(range(n))
    placed = sharding.shard_rows(docs, 4).collect()
    by_shard = [sorted(r["slot"] for r in placed if r["shard"] == s) for s in range(4)]
    assert all(slots == list(range(len(slots))) for slots in by_shard)
    assert max(map(len, by_shard)) - min(map(len, by_shard)) <= 1


def test_budget_is_met_and_targets_share_the_excess(spark):
    lengths, counts = np.array([3, 10, 250, 9000]), np.array([40, 300, 200, 20])
    for budget in (0, 1, 31, 20_011, 150_000, 10**9):
        taken = mixing.fit_counts(lengths, counts, budget)
        assert (taken <= counts).all() and 0 <= min(budget, (lengths * counts).sum()) - (taken * lengths).sum() <= 2
    sources = spark.createDataFrame([("a", 10), ("b", 100), (None, 100)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sources).collect()}
    assert got["a"] == 20 and abs(got["b"] - 590 / 3) < 1e-6 and abs(got[None] - 295 / 3) < 1e-6
    assert mixing.mixed(sources.selectExpr("source", "source_size as size", "1L as doc_id", "'x y' as text")).columns == ["source", "size", "doc_id", "text"]


def test_components_of_a_path_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(100, 120)] + [(1, i) for i in range(2, 30)] + [(50, 50), (None, 3)]
    roots = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert roots == {i: 100 for i in range(100, 121)} | {i: 1 for i in range(1, 30)}


def test_hot_and_rare_keys_join_alike(spark):
    rows = [(0, i) for i in range(3000)] + [(k, k) for k in range(1, 1500)] + [(None, 1), (9999, 1)]
    table = spark.createDataFrame(rows, "key long, node long")
    per_key = table.filter("key < 9999").groupBy("key").agg(F.count(F.lit(1)).alias("members"), F.min("node").alias("leader"))
    got = sorted((r["key"], r["node"], r["members"], r["leader"]) for r in join_by_key(table, per_key, "test").collect())
    assert got == sorted([(0, i, 3000, 0) for i in range(3000)] + [(k, k, 1, k) for k in range(1, 1500)])


def test_blocks_reach_aliases_and_explicit_allows_stay(spark):
    pages = spark.createDataFrame([
        (1, "https://a.Bad.net/x?utm_source=1#top", None), (2, "http://good.org/1", '<link href="http://a.bad.net/x" rel="canonical">'),
        (3, "http://good.org/2", '<META http-equiv=refresh content="0; url=/1">'), (4, "http://ok.bad.net/fine/", '<link rel=canonical href="http://a.bad.net/x">'),
        (5, "http://good.org/5", "<p>"), (6, None, '<link rel=canonical href="http://a.bad.net/x">'), (7, "no address", ""),
    ], "page_id long, url string, html string")
    rules = url_rules.rule_table(spark, (("block", "bad.net/"), ("allow", "ok.bad.net/fine/")))
    got = {r["page_id"]: (r["host"], r["rule"], r["verdict"]) for r in url_rules.judge_pages(pages, rules).collect()}
    assert got == {
        1: ("a.bad.net", "bad.net/", "block"), 2: ("good.org", None, "block"), 3: ("good.org", None, "block"),
        4: ("ok.bad.net", "ok.bad.net/fine/", "allow"), 5: ("good.org", None, "allow"), 6: ("", None, "allow"), 7: ("", None, "allow"),
    }


def test_toxic_words_are_learned_from_labels(spark):
    texts = [(i, prose(i, 60) + (f" {'mean' if i % 4 else 'nasty'} grumpox{i % 7}" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(240)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"), F.col("doc_id") % 2 == 0).join(docs.select("doc_id", "toxic"), "doc_id")
    held_out = scored.filter("doc_id % 2 = 1").collect()
    assert sum((r["score"] >= 0.3) == (r["toxic"] == 1) for r in held_out) >= 0.97 * len(held_out)


def test_warc_records_are_linked():
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<title>A</title><script>x</script><p>b &amp; c</p>"
    record = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x>\r\nWARC-Target-URI: http://a/\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(block), block)
    about, text = warc.derivatives(record)
    assert about[1:4] == ("metadata", "<urn:x>", "http://a/") and b"Content-Type: text/html" in about[5]
    _, fields, body = warc.headers_and_block(text[5])
    assert dict(fields)["WARC-Refers-To"] == "<urn:x>" and body == b"A\nb & c\r\n\r\n"
    assert warc.derivatives(None) == [] == warc.derivatives(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n\r\n")
