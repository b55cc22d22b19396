"""Corpus operators against brute force and exact round trips, on small rows that the tests make up.

All texts, addresses and labels here are made up for the tests.
"""

import hashlib
import math
import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.pandas.group_ops import PandasCogroupedOps, PandasGroupedOpsMixin

from eventide.llm import (benchmark_leaks, near_duplicates, packing, page_language, quality_model,
                          quality_votes, substring_dedup, url_filters, wavelet)
from eventide.llm.encoding import TextEncoder, tokenizer_file
from eventide.session import checkpoint_root

SYLLABLES = ["ka", "to", "mi", "ren", "sol", "du", "pek", "la", "vor", "hin"]


def made_up_words(rng, n):
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Plain, copied, nearly copied, overlapping, tiny, empty and null texts, and a very long one."""
    rng = random.Random(3)
    out = [" ".join(made_up_words(rng, rng.randint(60, 200))) + "." for _ in range(40)]
    passage = " ".join(made_up_words(rng, 40))
    out += [out[0], out[0], out[1].replace(" ", "\n", 3), " ".join([*out[2].split()[:-2], "other", "end"])]
    out += [f"{a} {passage} {b}" for a, b in zip(out[5:9], out[10:14])]
    out += [None, "", " \n ", "one", "two words", "É té, ÉTÉ.  x  y\n\nz", "a" * 5000, " ".join(made_up_words(rng, 30000))]
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # A column whose name some operators add themselves must not get in the way.
    return spark.createDataFrame([(i, t, "en", 7) for i, t in texts.items()], "doc_id long, text string, lang string, n_words int")


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("doc_id < 0")


def words(text):
    return (text or "").encode().split()


def test_url_rules_follow_the_longest_fit(spark):
    urls = ["http://a.com/x", "https://WWW.Example.com/en/p?q=1", "http://example.com/en/", "http://b.net/fr/1", "no address",
            "http://x.org/a.com/en/", "http://my-casino.org/", "http://a.com", None, "", "http://notexample.com/en/x",
            "http://example.com/en/" + "long" * 3000]
    got = url_filters.judge_urls(spark.createDataFrame([(u, "old") for u in urls], "url string, rule string")).collect()
    fits = lambda r, h, p: (h == r.host or h.endswith("." + r.host)) and p.startswith(r.path)
    for row in got:
        fitting = [r for r in url_filters.CRAWL_RULES if fits(r, row.host, row.path)]
        best = max(fitting, key=lambda r: len(r.text), default=None)
        assert row.rule == (best and best.text)
        assert row.verdict == (best.verdict if best else "block" if "casino" in row.host else "allow")


def test_many_globs_share_words_of_bits():
    globs = [f"*word{i}**" for i in range(40)] + ["**/x*y", "abc"]
    found = url_filters.GlobAutomaton(globs).matches([b"a.word7", b"a/word7", b"q/x/xzy", b"q/xz/y", b"abc", b""])
    assert [np.flatnonzero(r).tolist() for r in found] == [[7], [], [40], [], [41], []]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_by_parts_equals_encoding_whole_texts(texts, name):
    from tokenizers import Tokenizer

    plain, encoder = Tokenizer.from_file(tokenizer_file(name)), TextEncoder(tokenizer_file(name))
    odd = ["a  b", "a \nb", "..", "a..b,", "it's 's .", "x  　y", "<|endoftext|> a", "1.5, 2,3", "\0 a", "İ Σας. ß", "日本。 語."]
    for text in [*odd, *texts.values()]:
        assert np.frombuffer(encoder.ids([text])[0], "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_a_text_of_many_lines_without_spaces_is_encoded(name):
    from tokenizers import Tokenizer

    plain, encoder = Tokenizer.from_file(tokenizer_file(name)), TextEncoder(tokenizer_file(name))
    lines = made_up_words(random.Random(5), 5000)
    for text in ["\n".join(lines), "\n".join(f"{i}.{w}," for i, w in enumerate(lines)), "a\n\nb\nc.\n'd\n", "x \ny\nz"]:
        assert np.frombuffer(encoder.ids([text])[0], "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_wavelet_matrix_finds_what_a_list_does():
    ids = np.random.default_rng(1).integers(0, 90, 3000)
    matrix = wavelet.open_shard(wavelet.pack_shard([1], [3000], ids))[2]
    assert matrix.ids().tolist() == ids.tolist()
    assert [matrix.access(i) for i in range(0, 3000, 97)] == ids[::97].tolist()
    assert matrix.count(5, 11, 2049) == (ids[11:2049] == 5).sum()
    assert matrix.positions(5) == np.flatnonzero(ids == 5).tolist()


def test_token_shards_round_trip(spark, docs, no_docs, texts, tmp_path, monkeypatch):
    monkeypatch.setattr(wavelet, "SHARD_BYTES", 20_000)
    path, encoder = tokenizer_file("word_bpe_49k.json"), TextEncoder(tokenizer_file("word_bpe_49k.json"))
    spark.sparkContext.setCheckpointDir(str(tmp_path / "c"))
    wavelet.write_token_shards(docs, str(tmp_path / "a"), path)
    start = 0
    for row in sorted(wavelet.read_token_shards(spark, str(tmp_path / "a")).collect()):
        ids = encoder.ids([texts[row.doc_id]])[0] + np.array([2], "<u4").tobytes()
        assert row[1:] == (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    wavelet.write_token_shards(no_docs, str(tmp_path / "b"), path)
    assert wavelet.read_token_shards(spark, str(tmp_path / "b")).count() == 0


def test_packing_fills_sequences_without_gaps(docs, no_docs, texts):
    path = tokenizer_file("byte_bpe_50k.json")
    rows = packing.pack_documents(docs, path).collect()
    encoder, by_doc, by_sequence = TextEncoder(path), {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(by_doc.get(r.doc_id, b"")) // 4 and r.ids_crc32 == zlib.crc32(r.ids)
        assert r.piece == 0 or r.length == packing.CAPACITY
        by_doc[r.doc_id] = by_doc.get(r.doc_id, b"") + r.ids
    assert by_doc == {i: encoder.ids([t])[0] + bytes(4) for i, t in texts.items()}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == by_sequence.get(r.sequence_id, 0)
        by_sequence[r.sequence_id] = r.offset + r.length
    assert max(by_sequence.values()) <= packing.CAPACITY
    assert len(by_sequence) <= 1 + -(-sum(by_sequence.values()) // packing.CAPACITY)
    assert packing.pack_documents(no_docs, path).count() == 0


def test_two_pieces_replace_one_where_they_fit_more_tightly():
    # 6 + 3 leaves a gap of one; 2 + 2 in place of the 3 fills it.
    assert packing.plan_sequences({6: 1, 3: 1, 2: 2}, 10)[0] == (1, [6, 2, 2])


def test_quality_votes(docs, no_docs, texts, spark):
    junk = {100 + i: " ".join(w + "###" for w in words_) for i, words_ in enumerate([made_up_words(random.Random(i), 80) for i in range(8)])}
    more = spark.createDataFrame([(i, t, "en", 7) for i, t in junk.items()], docs.schema)
    got = {r.doc_id: r for r in quality_votes.judged_documents(docs.union(more)).collect()}
    for i, text in {**texts, **junk}.items():
        w = [x.decode() for x in words(text)]
        lines = [x for x in (text or "").split("\n") if words(x)]
        seen, covered = Counter(zip(w, w[1:], w[2:])), set()
        for at, window in enumerate(zip(w, w[1:], w[2:])):
            covered |= {at, at + 1, at + 2} if seen[window] > 1 else set()
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(w), sum(map(len, w)), sum((text or "").count(c) for c in "#*$%&|<>"))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(w) < 50 or 100 * len(covered) > 50 * len(w))
        assert r.kept == (i < 100 and not r.base_failed)
    assert quality_votes.judged_documents(no_docs).count() == 0


def shingles(text):
    w = words((text or "").lower())
    return Counter(tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))) if w else Counter()


def similarity(a, b):
    """Probability Jaccard, term by term."""
    return sum(1 / sum(max(a[y] / a[x], b[y] / b[x]) for y in a | b) for x in a & b)


def exact_classes(texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = sum((sets[a] & sets[b]).values())
            if a < b and both and (sets[a] == sets[b] or similarity(sets[a], sets[b]) >= 0.8):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {i: new if r == old else r for i, r in root.items()}
    return root


def test_duplicate_classes_equal_exact_similarity(docs, no_docs, texts):
    assert dict(map(tuple, near_duplicates.duplicate_classes(docs).collect())) == exact_classes(texts)
    assert near_duplicates.duplicate_classes(no_docs).count() == 0


def test_repeated_sentences_and_rows(spark):
    rng = random.Random(21)
    sentence, rest = " ".join(made_up_words(rng, 12)), " ".join(made_up_words(rng, 90))
    texts = {1: f"{rest} {sentence}", 2: " ".join([rest, *[sentence] * 2]), 3: " ".join([rest, *[sentence] * 40]),
             4: " ".join([rest, *[sentence] * 44]), 5: " ".join([*made_up_words(rng, 30), *[sentence] * 44]), 6: "one"}
    rows = [(i, t) for i, t in texts.items() for _ in range(3)]
    got = near_duplicates.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 18 and dict(map(tuple, got)) == exact_classes(texts)
    assert len(set(exact_classes(texts).values())) == 3


def test_similarity_is_summed_in_order():
    rng = np.random.default_rng(3)
    for _ in range(50):
        a, b = ({int(k): int(rng.integers(1, 9)) for k in rng.choice(12, rng.integers(1, 12), replace=False)} for _ in "ab")
        packed = [(np.array(sorted(s)), np.array([s[k] for k in sorted(s)])) for s in (a, b)]
        assert near_duplicates.probability_jaccard(*packed) == pytest.approx(similarity(Counter(a), Counter(b)))


@pytest.mark.parametrize("part", [1000, 15])
def test_copies_linked_only_by_their_original_share_its_class(spark, monkeypatch, part):
    monkeypatch.setattr(near_duplicates, "COMPARED_PART", part)
    rng = random.Random(11)
    original = [f"w{i}" for i in range(304)]
    texts = []
    for copy in range(100):
        text = list(original)
        for place in rng.sample(range(5, 299, 6), 5):  # 275 of 325 shingles shared with the original, fewer with copies
            text[place] = f"c{copy}"
        texts.append(" ".join(text))
    docs = spark.createDataFrame(list(enumerate([*texts, " ".join(original), "one more text"])), "doc_id long, text string")
    got = dict(near_duplicates.duplicate_classes(docs).collect())
    assert got == dict.fromkeys(range(101), 0) | {101: 101}


def test_few_documents_are_picked_without_a_shuffle_of_all_shingles(spark, docs):
    checkpoint_root(spark)
    classes = spark.createDataFrame([], "doc_id long, class_id long")
    links = near_duplicates.class_links(near_duplicates.sketch(docs), classes, 0.8)
    assert "LeftSemi, BuildRight" in links._jdf.queryExecution().executedPlan().toString()


def test_large_buckets_are_split_and_meet_again(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET_PART", 5)
    base = made_up_words(random.Random(9), 300)
    rows = [(i, " ".join([*base[:i], "changed", *base[i + 1 :]])) for i in range(40)]
    got = near_duplicates.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.class_id for r in got} == {0} and len(got) == 40


def test_repeated_passages_go_from_later_documents(docs, no_docs, texts, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 30_000)
    seen = {}
    got = {r.doc_id: r for r in substring_dedup.drop_repeated_passages(docs).collect()}
    for i, text in texts.items():
        w = words(text)
        covered = [False] * len(w)
        for at in range(len(w) - 12):
            if seen.setdefault(tuple(w[at : at + 13]), i) < i:
                covered[at : at + 13] = [True] * 13
        assert (got[i].n_words, got[i].n_removed) == (len(w), sum(covered))
        assert words(got[i].text) == [x for x, c in zip(w, covered) if not c]
        assert any(covered) or got[i].text == text
    assert substring_dedup.drop_repeated_passages(no_docs).count() == 0


@pytest.fixture
def block_steps(monkeypatch):
    """The groups and functions that are given to Spark, in order."""
    steps = []
    for kind in (PandasGroupedOpsMixin, PandasCogroupedOps):
        def applied(self, func, schema, apply=kind.applyInArrow):
            steps.append((self, func))
            return apply(self, func, schema)

        monkeypatch.setattr(kind, "applyInArrow", applied)
    return steps


def test_long_texts_do_not_meet_in_one_block(spark, monkeypatch, block_steps):
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 10_000)
    rows = [(i, "word " * (2 if i < 900 else 200)) for i in range(1000)]
    substring_dedup.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    held = Counter()
    for r in block_steps[0][0]._df.select("_block", "text").collect():
        held[r._block] += len(r.text)
    assert max(held.values()) < 25_000, held


def test_a_block_of_texts_takes_little_memory(spark, monkeypatch, block_steps):
    """The steps on one block, called here as tasks call them, hold few numbers for each word at a time."""
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 1)
    substring_dedup.drop_repeated_passages(spark.createDataFrame([(1, "one"), (2, "three")], "doc_id long, text string"))
    send, compare, clean = (func for _, func in block_steps)
    rng = random.Random(8)
    some = made_up_words(rng, 5000)
    block = pa.table({"doc_id": range(500), "text": [" ".join(rng.choices(some, k=4000)) for _ in range(500)],
                      "_block": pa.array([0] * 500, pa.int32())})

    def peak(step, *tables):
        tracemalloc.start()
        try:
            out = step(*tables)
            return out, tracemalloc.get_traced_memory()[1] / 2_000_000  # bytes a word
        finally:
            tracemalloc.stop()

    sent, of_send = peak(send, block)
    later = sent.set_column(1, "_block", pa.array([1] * len(sent), pa.int32()))
    shared, of_compare = peak(compare, pa.concat_tables([sent.slice(0, 4), later.slice(0, 4)]).sort_by("_group"))
    cleaned, of_clean = peak(clean, block, sent)
    assert sum(cleaned["n_removed"].to_pylist()) == 2_000_000
    assert max(of_send, of_compare, of_clean) < 50, (of_send, of_compare, of_clean)


def test_leaks_are_found_with_other_values_but_not_with_inconsistent_ones(spark, no_docs):
    question = "yesterday Tom bought 5 apples and Mary bought 7 apples so together they have 12 apples in the basket"
    rows = [(1, "well then. " + question), (2, question.replace("Tom", "Ann").replace("5", "6").replace("12", "13")),
            (3, question.replace("Tom", "Ann").replace("Mary", "Ann")), (4, None), (5, ""), (6, "bought 5 apples")]
    asked = spark.createDataFrame([(9, question), (8, None), (7, "too short")], "item_id long, text string")
    found = benchmark_leaks.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), asked).collect()
    assert {(r.doc_id, r.item_id, r.same_values) for r in found} == {(1, 9, True), (2, 9, False)}
    assert benchmark_leaks.find_leaks(no_docs, asked).count() == 0


def test_leaks_are_found_whatever_the_place_and_case_of_names(spark):
    question = "Tom has 5 apples in his basket. Mary has 3 pears in her bag. Peter has 9 plums in his box."
    renamed = question.replace("Tom", "Ann").replace("Mary", "Carl").replace("Peter", "Olga")
    docs = [(1, renamed), (2, question.lower()), (3, question.lower().replace("5", "6")), (4, "Tom has a basket. " * 9)]
    found = benchmark_leaks.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame([(9, question)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.same_values) for r in found} == {(1, False), (2, True), (3, False)}


def test_leaks_are_found_when_numbers_coincide(spark):
    question = "yesterday Tom bought {} apples and Mary bought {} apples so who of them has more apples in the basket"
    asked = [(1, question.format(5, 3)), (2, question.format(3, 3).replace("apples", "plums"))]
    docs = [(1, question.format(4, 4)), (2, question.format(4, 6).replace("apples", "plums"))]
    found = benchmark_leaks.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame(asked, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.share) for r in found} == {(1, 1, 1), (2, 2, 1)}


def test_copied_questions_are_found_without_usable_templates(spark):
    asked = [(1, "Who wrote the blue book?"), (2, "1 2 3 4 5 6 7 8 9 10"), (3, "Ann Bob Carl Dora Emil Fay Gus Hal Ida"), (4, "blue book")]
    docs = [(i, f"some words before {text} and some after") for i, text in asked[:3]] + [(5, "who wrote the red book")]
    found = benchmark_leaks.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame(asked, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 2), (3, 3), (1, 4)}


def test_quality_model_separates_held_out_texts(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(w + ("" if i % 3 else "%%") for w in made_up_words(rng, 80)), int(i % 3 > 0)) for i in range(300)]
    rows += [(300, None, None), (301, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scores = dict(map(tuple, quality_model.score_quality(table, table.where("doc_id < 200").drop("text")).collect()))
    assert len(scores) == 302 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.3) == (i % 3 > 0) for i in range(200, 300))
    assert quality_model.score_quality(table.where("doc_id < 0"), table).count() == 0


def test_interactions_equal_the_sum_over_all_pairs():
    rng = np.random.default_rng(1)
    n = quality_model.BUCKETS + quality_model.STATISTICS
    machine = quality_model.FactorisationMachine(0.3, rng.normal(0, 0.1, n), rng.normal(0, 0.1, (n, quality_model.FACTORS)),
                                                 np.zeros(quality_model.STATISTICS), np.ones(quality_model.STATISTICS))
    texts = [b"one two two three", b"", b"  ", b"A longer line, 4 you!\nand # one more"]
    of, bucket, value, stats = quality_model.text_features(texts)
    for i, got in enumerate(machine.score(texts)):
        x = np.zeros(n)
        x[bucket[of == i]] = value[of == i]
        x[quality_model.BUCKETS:] = np.clip(stats[i], -5, 5)
        has = np.flatnonzero(x)
        pairs = sum(x[a] * x[b] * (machine.factors[a] @ machine.factors[b]) for a in has for b in has if a < b)
        assert got == pytest.approx(1 / (1 + np.exp(-(0.3 + x @ machine.weights + pairs))))


def test_page_language_weighs_text_markup_and_host(spark):
    known = spark.createDataFrame([("en", "the house and the river with them " * 30), ("de", "der und die nicht auch schön ist " * 30),
                                   (None, "x"), ("en", None)], "lang string, text string")
    page = '<html lang="{}"><head><title>t</title></head><body><p>{}</p></body></html>'
    rows = [(1, "http://a.org/1", page.format("de", "und die nicht auch der " * 9), "old"), (2, "http://a.org/2", page.format("en", "the river and them " * 9), "old"),
            (3, "http://b.de/1", page.format("de", ""), "old"), (4, None, None, None), (5, "", "", "")]
    rows += [(10 + i, f"http://b.de/{i}", page.format("de", "nicht auch schön und der " * 9), "") for i in range(9)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, lang string")
    got = {r.page_id: r.lang for r in page_language.identify_languages(pages, known).collect()}
    assert len(got) == 14 and (got[1], got[2], got[3]) == ("de", "en", "de")
    assert page_language.identify_languages(pages, known.where("lang = 'xx'")).where("lang is null").count() == 14
