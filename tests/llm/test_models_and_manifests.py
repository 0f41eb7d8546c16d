"""Scores, vector codes, manifests, packing and quality rules, against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercator.llm import language_id, merkle, ngram_scores, packing, quality_rules, revisits, vector_codes
from mercator.llm.elias_fano import EliasFano, Trie


@pytest.mark.parametrize("n, top", [(0, 9), (1, 1), (50, 60), (3000, 1 << 40), (9, 1 << 63)])
def test_ascending_numbers_are_kept_and_found(n, top):
    rng = np.random.default_rng(n)
    numbers = np.unique(rng.integers(0, top, n).astype(np.uint64))
    kept = EliasFano.from_bytes(EliasFano(numbers).to_bytes())
    assert kept.values().tolist() == numbers.tolist()
    asked = np.concatenate([numbers, numbers + np.uint64(1), np.array([0, top], np.uint64)])
    places = {x: i for i, x in enumerate(numbers.tolist())}
    assert kept.index().find(asked).tolist() == [places.get(x, -1) for x in asked.tolist()]
    assert kept.at(np.arange(len(numbers))).tolist() == numbers.tolist()


def test_trie_knows_its_nodes_only():
    nodes = np.array([3, 5, 17, 18, 19, 200, 4000], np.uint64)
    trie = Trie(nodes, np.arange(1, 8, dtype=np.uint8), 4)
    asked = np.arange(5000, dtype=np.uint64)
    known = dict(zip(nodes.tolist(), range(1, 8)))
    assert trie.look_up(asked).tolist() == [known.get(x, 0) for x in range(5000)]


def test_text_scores_equal_a_model_of_plain_counters(spark, monkeypatch):
    monkeypatch.setattr(ngram_scores, "BATCH_BYTES", 3_000)
    rng = random.Random(5)
    words = [f"W{i}" for i in range(40)]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 90))) for _ in range(60)]
    texts += [None, "", " \t\n", "new words only", texts[3], texts[3], "W1 w2\x0bw3 " * 3000]
    rows = [(i, t, i % 5 != 1, "own") for i, t in enumerate(texts)] + [(7, texts[7], True, "own"), (None, "w1", None, "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, score string").repartition(4)
    tokens = [[*(t or "").lower().split(), "\n"] for _, t, *_ in rows]
    one, two, three = Counter(), Counter(), Counter()
    for (_, _, learn, _), own in zip(rows, tokens):
        if learn:
            one.update(own)
            two.update(zip(["\n", *own], own))
            three.update(zip(["\n", *own], own, own[1:]))
    total, expected = sum(one.values()), []
    for (i, _, learn, _), own in zip(rows, tokens):
        base = [(one[w] + 1) / (total + len(one) + 1) for w in own]
        score = 0.0
        for k, w in enumerate(own):
            last, before = (["\n", "\n", *own][k + 1 - j] for j in (0, 1))
            likely = (two[last, w] + 1000 * base[k]) / (one[last] + 1000)
            score += math.log10((three[before, last, w] + 50 * likely) / (two[before, last] + 50) if k else likely)
        expected.append((i, bool(learn), len(own), sum(one[w] > 0 for w in own), total, sum(map(math.log10, base)), score))
    got = [tuple(r) for r in ngram_scores.score_texts(docs, F.col("learn")).collect()]
    order = lambda r: (r[0] is None, r[0], r[1])
    assert len(got) == len(expected)
    for a, b in zip(sorted(got, key=order), sorted(expected, key=order)):
        assert a[:5] == b[:5] and a[5] == pytest.approx(b[5])
        assert a[6] == pytest.approx(b[6], rel=0.05)  # counts above 16 are kept within a twelfth
    assert ngram_scores.score_texts(docs.limit(0), F.col("learn")).count() == 0
    assert {r.score for r in ngram_scores.score_texts(docs, F.lit(False)).collect()} == {0.0}


def test_vector_codes_equal_plain_k_means(spark):
    rng = np.random.default_rng(3)
    vectors = [[float(np.float32(x)) for x in rng.normal(size=8)] for _ in range(400)]
    odd = [None, [], [0.5] * 7, [1.0] * 7 + [None], [1.0] * 7 + [float("nan")], [float("-inf")] * 8]
    rows = [(i, v, "own") for i, v in enumerate(vectors + odd + vectors[:5] + [vectors[0]] * 9)] + [(0, vectors[1], "own")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, code string").repartition(3)
    coded, books = vector_codes.compress(df)
    kept = sorted((i, v) for i, v, _ in rows if v and len(v) == 8 and all(x is not None and math.isfinite(x) for x in v))
    whole = np.floor(np.array([v for _, v in kept]) * 1024).astype(int)
    codes, errors = [""] * len(kept), np.zeros(len(kept), int)
    for part, book in zip(np.split(whole, 4, axis=1), books):
        entries = part[:256].copy()
        for turn in range(5):
            apart = ((part[:, None] - entries[None]) ** 2).sum(axis=2)
            nearest = apart.argmin(axis=1)
            if turn < 4:
                for k in np.unique(nearest):
                    entries[k] = part[nearest == k].sum(axis=0) // (nearest == k).sum()
        assert (book.entries == entries).all()
        codes = [c + f"{k:02x}" for c, k in zip(codes, nearest)]
        errors += apart.min(axis=1)
    got = sorted((r.vec_id, r.code, r.error) for r in coded.collect())
    assert got == sorted(zip([i for i, _ in kept], codes, errors.tolist()))
    assert vector_codes.compress(df.limit(0))[0].count() == 0


def _joined(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _way(level, place):
    """Siblings of a node up to the root, and the root."""
    beside = []
    while len(level) > 1:
        pair = range(place // 2 * 2, min(place // 2 * 2 + 2, len(level)))
        beside += [level[i] for i in pair if i != place]
        level = [_joined(*level[i : i + 2]) for i in range(0, len(level), 2)]
        place //= 2
    return beside, level[0]


@pytest.mark.parametrize("sizes", [{"b": 1}, {None: 3, "": 1, "a": 600, "z": 257, "é": 2}])
def test_proofs_equal_a_tree_built_level_by_level(spark, tmp_path, sizes):
    rows = [(g, 7 * i, _joined(f"{g}-{i}"), "own") for g, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame(rows, "kind string, key long, digest string, place string").repartition(5)
    manifest = merkle.build_manifest(leaves.drop("place"), "kind", str(tmp_path / "whole"))
    groups = {g: [d for kind, _, d, _ in rows if kind == g] for g in sizes}
    subroots = [_way(level, 0)[1] for level in groups.values()]
    got = manifest.proofs().withColumn("folded", merkle.fold(F.col("digest"), F.col("siblings"))).collect()
    found = {r.digest: ([s.left or s.right for s in r.siblings if s.left or s.right], r.subroot, r.folded) for r in got}
    assert len(got) == len(rows)
    for k, (g, level) in enumerate(groups.items()):
        above, root = _way(subroots, k)
        assert manifest.root == root
        for i, digest in enumerate(level):
            assert found[digest] == (_way(level, i)[0] + above, subroots[k], root)


def test_a_manifest_of_nothing_and_of_repeated_rows(spark, tmp_path):
    rows = spark.createDataFrame([("a", None, "1"), ("a", 5, "2"), ("a", 5, "2")], "kind string, key long, digest string")
    empty = merkle.build_manifest(rows.limit(0), "kind", str(tmp_path / "empty"))
    assert empty.root is None and empty.proofs().count() == 0
    same = merkle.build_manifest(rows, "kind", str(tmp_path / "same"))
    assert same.root == _way(["1", "2", "2"], 0)[1] and same.proofs().count() == 3


def test_leaves_tell_null_from_text(spark):
    found = spark.sql("SELECT 12 AS n, CAST(NULL AS string) AS a, '-' AS b, 'é' AS c").select(merkle.leaf(*map(F.col, "nabc")))
    assert found.first()[0] == _joined("2:12", "-", "1:-", "2:é")


def _ids(n, start=0):
    return np.arange(start, start + n, dtype="<u4").tobytes()


def test_packing_keeps_every_token_and_allows_empty_partitions(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_TOKENS", 20)  # the second document ends exactly at a block
    docs = [(1, _ids(12)), (2, _ids(8, 50)), (3, None), (4, b""), (5, _ids(35, 90)), (5, _ids(3, 7))]
    df = spark.createDataFrame(docs, "doc_id long, token_ids binary")
    for parts in (1, 2, 9):
        pieces = {}
        for row in packing.pack(df.coalesce(1).repartition(parts), row_tokens=10, padding=999).collect():
            ids, places = np.frombuffer(row.ids, "<u4"), np.frombuffer(row.position_ids, "<u4")
            assert len(ids) == 10 and (ids[row.cu_seqlens[-1] :] == 999).all()
            for start, end, s in zip(row.cu_seqlens, row.cu_seqlens[1:], row.segments):
                assert places[start:end].tolist() == list(range(s.n_tokens))
                pieces.setdefault((s.doc_id, s.piece, int(ids[start])), ids[start:end].tolist())
        assert sorted(sum(pieces.values(), [])) == sorted(np.frombuffer(b"".join(d or b"" for _, d in docs), "<u4").tolist())
    assert packing.pack(df.limit(0)).count() == 0


def test_best_fit_takes_the_fullest_row_with_room():
    rng = random.Random(2)
    sizes = [rng.randrange(1, 60) for _ in range(500)]
    rows, free = [], []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        room = [(space, k) for k, space in enumerate(free) if space >= sizes[i]]
        if not room:
            free.append(60 - sizes[i])
        else:
            free[min(room)[1]] -= sizes[i]
    rows = packing.best_fit_decreasing(sizes, 60)
    assert sorted(60 - sum(sizes[i] for i in row) for row in rows) == sorted(free)


@pytest.mark.parametrize("n", [0, 1, 10, 60])
def test_quality_is_scored_with_few_labels(spark, n):
    docs = spark.createDataFrame([(i, "good words here " * 9 if i % 2 else "@@ 12 !!") for i in range(60)] + [(99, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(n)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality_rules.score_documents(docs, quality_rules.train(docs, labels)).collect()}
    assert len(scores) == 61 and all(0 < s < 1 for s in scores.values())
    if n == 60:
        assert scores[1] > 0.8 > 0.2 > scores[0]
    else:
        assert list(scores.values()) == [pytest.approx((n // 2 + 1) / (n + 2))] * 61
    assert quality_rules.score_documents(docs.limit(0), quality_rules.RuleEnsemble()).count() == 0


def test_weak_tags_name_the_same_page(spark):
    rows = [(1, "response", {"ETag": '"v1"'}, "page"), (2, "revisit", {"etag": 'W/"v1"'}, None), (3, "revisit", {"etag": 'W/"v2"'}, None)]
    captures = spark.createDataFrame(rows, "record_id long, record_type string, headers map<string,string>, body string")
    captures = captures.select("*", F.lit("http://a.example/").alias("url"), F.timestamp_seconds("record_id").alias("captured_at"))
    assert {r.record_id: (r.outcome, r.body) for r in revisits.resolve_revisits(captures).collect()} == {
        1: ("full", "page"), 2: ("resolved", "page"), 3: ("changed", None),
    }


def test_fractions_and_superscripts_are_no_letters():
    model = language_id.LanguageModel({0: {"house": {"en": 3}}}, ["en"])
    assert model.predict("½ ² ① 12 _")[0] == language_id.UNDETERMINED
    assert model.predict("house²")[0] == "en"
