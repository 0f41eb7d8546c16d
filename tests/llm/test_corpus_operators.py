"""Operators across documents, against brute-force versions on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from mercator.llm import components, decontamination, minhash, revisits, simhash, substring_dedup

SCHEMA = "doc_id long, text string, n_hit string, starts string"


def documents(spark, texts):
    """Texts by id, with two more columns whose names operators also use."""
    return spark.createDataFrame([(i, t, "own", "own") for i, t in texts], SCHEMA).repartition(3)


def corpus(seed=3):
    """Made-up texts: random words, shared passages, copies, near copies and odd ones."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)]
    passage = " ".join(rng.choices(words, k=25))
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 80))) for _ in range(30)]
    texts += [f"{t}\n{passage}  {t}" for t in texts[:8]] + texts[:5] + [passage, None, "", " \t\n", "w1 " * 200]
    texts += [texts[2] + " w5", "one", "ONE"]
    return list(enumerate(texts))


def test_documents_without_labels_keep_their_language_and_stay(spark):
    texts = ["the old house", "12 !?", "", None, "das Haus"]
    for label in (None, "", "und"):
        docs = spark.createDataFrame([(i, t, label) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
        kept = corpus_pipeline.identify_languages(spark, docs, "")
        assert kept.columns == docs.columns
        assert sorted(map(tuple, kept.collect())) == [(0, texts[0], label), (4, texts[4], label)]


def test_labelled_documents_get_a_language_and_those_without_letters_go(spark):
    rows = [(1, "the old house the house", "en"), (2, "the house", None), (3, "12", "en"), (4, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_languages(spark, docs, "").collect()
    assert {r.doc_id: r.lang for r in kept} == {1: "en", 2: "en"}


def test_repeated_passages_go_from_later_documents(spark):
    texts = corpus()
    got = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(documents(spark, texts), window=6).collect()}
    first = {}
    for i, text in texts:
        words = (text or "").split()
        for at in range(len(words) - 5):
            first.setdefault(tuple(words[at : at + 6]), i)
    for i, text in texts:
        words = (text or "").split()
        gone = {at + k for at in range(len(words) - 5) if first[tuple(words[at : at + 6])] < i for k in range(6)}
        assert (got[i].n_words, got[i].n_removed) == (len(words), len(gone))
        assert (got[i].clean_text or "").split() == [w for k, w in enumerate(words) if k not in gone]
        assert gone or got[i].clean_text == text
    assert got[0].starts == "own"
    assert substring_dedup.remove_repeated_passages(documents(spark, [])).count() == 0


def test_passages_without_an_id_stay(spark):
    text = " ".join(map(str, range(20)))
    rows = substring_dedup.remove_repeated_passages(documents(spark, [(None, text), (1, text), (2, text)])).collect()
    assert {r.doc_id: r.n_removed for r in rows} == {None: 0, 1: 0, 2: 20}


def test_matches_are_the_longest_and_cover_the_right_words(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    items = spark.createDataFrame([(1, item), (2, "short item"), (3, None), (None, "x"), (2, "short item"), (4, "")], "item_id long, text string")
    texts = [(1, f"so {item.upper()}, then"), (2, "a Short-Item!"), (3, item[:40]), (4, None), (5, ""), (6, f"{item} {item}")]
    rows = {r.doc_id: r for r in decontamination.find_matches(documents(spark, texts), items).collect()}
    assert [tuple(m) for m in rows[1].matches] == [("1", 0, 1, 12)]
    assert [(rows[i].n_words, rows[i].n_hit) for i in range(1, 7)] == [(14, 12), (3, 2), (7, 0), (0, 0), (0, 0), (24, 24)]
    clean = decontamination.decontaminate(documents(spark, texts), items)
    assert clean.columns == ["doc_id", "text", "n_hit", "starts"]
    assert sorted(r.doc_id for r in clean.collect()) == [3, 4, 5]
    assert decontamination.decontaminate(documents(spark, texts), items.limit(0)).count() == len(texts)


def test_benchmark_items_without_an_id_are_searched(spark):
    items = spark.createDataFrame([(None, "alpha beta gamma"), (None, "delta"), (1, "zeta eta")], "item_id long, text string")
    docs = documents(spark, [(1, "so alpha beta gamma delta"), (2, "zeta eta delta"), (3, "alpha beta")])
    rows = {r.doc_id: r for r in decontamination.find_matches(docs, items).collect()}
    assert {i: r.n_hit for i, r in rows.items()} == {1: 4, 2: 3, 3: 0}
    assert sorted(map(tuple, rows[1].matches), key=str) == [(None, 0, 1, 3), (None, 0, 4, 1)]
    assert [r.doc_id for r in decontamination.decontaminate(docs, items).collect()] == [3]


def test_a_large_benchmark_is_searched_in_several_passes(spark, monkeypatch):
    items = spark.createDataFrame([(i, f"item number n{i}") for i in range(9)], "item_id long, text string")
    docs = documents(spark, [(1, " ".join(f"item number n{i}" for i in range(9))), (2, "item number")])
    monkeypatch.setattr(decontamination, "MAX_BENCHMARK_BYTES", 60)
    rows = {r.doc_id: r for r in decontamination.find_matches(docs, items).collect()}
    assert (rows[1].n_hit, len(rows[1].matches), rows[2].n_hit) == (27, 9, 0)


def test_simhash_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TREE_SIZE", 3)
    texts = corpus()
    prints = {i: simhash.fingerprint_of(t) for i, t in texts}
    assert prints[len(texts) - 1] == prints[len(texts) - 2]  # differ in case only
    one = xxhash.xxh64_intdigest("one", 42)
    assert prints[len(texts) - 1] % (1 << 64) == one
    for bits in (2, 20):
        group = {i: i for i, _ in texts}
        for i in group:
            for j in group:
                if ((prints[i] ^ prints[j]) % (1 << 64)).bit_count() <= bits and group[i] != group[j]:
                    low, high = sorted((group[i], group[j]))
                    group = {k: low if g == high else g for k, g in group.items()}
        got = simhash.group_documents(documents(spark, texts), max_bits=bits).collect()
        assert {r.doc_id: r.component_id for r in got} == group
    kept = simhash.drop_near_duplicates(documents(spark, [*texts, (None, "one")]))
    assert kept.columns == ["doc_id", "text", "n_hit", "starts"]
    assert simhash.group_documents(documents(spark, [])).count() == 0


def test_fingerprints_that_differ_in_the_sign_bit_are_linked(spark):
    rows = [(5, 1), (5 - (1 << 63), 2), (4 - (1 << 63), 3), (-1, 4), ((1 << 63) - 1, 5), (-8, 6)]
    links = simhash.similar_links(spark.createDataFrame(rows, "fingerprint long, node long")).collect()
    assert {r.node: r.component for r in components.connected_components(spark.createDataFrame(links)).collect()} == {
        2: 1,
        3: 1,
        5: 4,
    }


def test_components_of_chains_and_odd_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(90, 91), (91, 90), (7, 7), (None, 3), (95, None)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**{i: 0 for i in range(1, 41)}, 91: 90}


def test_signatures_estimate_similarity_and_pairs_are_exact(spark):
    rng = random.Random(5)
    words = [f"w{rng.randrange(10**6)}" for _ in range(600)]
    text, half = " ".join(words), " ".join(words[:400] + [f"x{i}" for i in range(200)])
    assert minhash.signature(text) == minhash.signature(text)
    assert abs(minhash.likeness(minhash.signature(text), minhash.signature(half)) - 0.5) < 0.15
    assert minhash.likeness(minhash.signature(None), minhash.signature("")) == 1
    near = " ".join(words[:-10])
    docs = documents(spark, [(1, text), (2, text), (3, near), (4, half), (5, None), (6, ""), (7, "a b")])
    pairs, members = minhash.similar_documents(docs)
    assert [(r.a, r.b, round(r.jaccard, 3)) for r in pairs.collect()] == [(1, 3, round(586 / 596, 3))]
    assert {r.doc_id: r.text_id for r in members.collect()} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 5, 7: 7}


def test_revisits_take_the_latest_earlier_response_with_their_validator(spark):
    def at(hour):
        return dt.datetime(2024, 1, 1 + hour // 24, hour % 24, tzinfo=dt.timezone.utc)

    rows = [
        (1, "http://A.example:80/x?b=2&a=1#top", at(1), "response", {"ETag": "v1", "Server": "s", "Date": "old"}, "first"),
        (2, "https://a.example/x?a=1&b=2", at(30), "revisit", {"etag": "v1", "date": "new", "server": "other"}, None),
        (3, "http://a.example/x?a=1&b=2", at(40), "response", {"ETag": "v2"}, "second"),
        (4, "http://a.example/x?a=1&b=2", at(40), "revisit", {"etag": "v1"}, None),
        (5, "http://a.example/x?a=1&b=2", at(0), "revisit", {"etag": "v1"}, None),
        (6, "http://a.example/x?a=1&b=2", at(50), "revisit", None, None),
        (7, None, at(50), "revisit", {"etag": "v1"}, None),
    ]
    schema = "record_id long, url string, captured_at timestamp, record_type string, headers map<string,string>, body string"
    captures = spark.createDataFrame(rows, schema)
    got = {r.record_id: r for r in revisits.resolve_revisits(captures).collect()}
    outcomes = {1: "full", 2: "resolved", 3: "full", 4: "changed", 5: "orphan", 6: "unverified", 7: "orphan"}
    assert {i: r.outcome for i, r in got.items()} == outcomes
    assert (got[2].source_id, got[2].body) == (1, "first")
    assert got[2].headers == {"etag": "v1", "server": "s", "date": "new"}
    assert got[4].body is None
    assert revisits.resolve_revisits(captures.where(F.lit(False))).count() == 0
