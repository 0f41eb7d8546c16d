"""Operators on single texts: language ID, BPE, chat formatting, quality rules, packing."""

from __future__ import annotations

import os

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from mercator.llm import bpe, chat_format, language_id, packing, quality_rules

SCHEMA = "doc_id long, text string, lang string, score string, result string"
ENGLISH = "the house stands on the hill and the river runs below the old bridge"
GERMAN = "das haus steht auf dem berg und der fluss fliesst unter der alten bruecke"


def documents(spark, rows):
    """Rows of (id, text, lang), with two more columns whose names operators also use."""
    return spark.createDataFrame([(*row, "own", "own") for row in rows], SCHEMA)


def test_language_is_found_for_seen_and_unseen_words_and_for_odd_texts(spark):
    docs = documents(spark, [(1, ENGLISH, "en"), (2, ENGLISH, "en"), (3, GERMAN, "de"), (4, GERMAN, "de"), (5, None, "en")])
    model = language_id.train(docs)
    texts = [(1, "the old house", None), (2, "Hausberg fliessend", None), (3, None, None), (4, "", None), (5, "12 !?", None)]
    texts += [(None, "the river " * 50_000, None), (1, "the old house", None)]
    found = language_id.identify(documents(spark, texts), model)
    assert found.columns == ["doc_id", "text", "lang", "result", "lang_pred", "score"]
    rows = found.collect()
    assert [r.lang_pred for r in rows] == ["en", "de", "und", "und", "und", "en", "en"]
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_without_training_rows_is_undetermined(spark):
    model = language_id.train(documents(spark, []))
    assert language_id.identify(documents(spark, [(1, ENGLISH, None)]), model).first().lang_pred == "und"
    assert language_id.identify(documents(spark, []), model).count() == 0


def test_rare_languages_are_learned_and_copies_count_once(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_TRAINING_DOCS", 100)
    rows = [(i, f"{ENGLISH} {i}", "en") for i in range(4_000)] + [(i, GERMAN, "de") for i in range(2_000)]
    docs = documents(spark, [*rows, (1, "la vieja casa", "es")])
    learned = {r.lang: r["count"] for r in language_id.training_texts(docs).groupBy("lang").count().collect()}
    assert 50 < learned.pop("en") < 150
    assert learned == {"de": 1, "es": 1}
    assert language_id.train(docs).predict("la vieja casa")[0] == "es"


def test_entries_of_one_language_keep_their_counts_in_the_others(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_ENTRIES", 1)
    rows = [(1, "die " * 3 + "the " * 9, "en"), (2, "die " * 2 + "der", "de"), (3, "der " + "le " * 5, "fr")]
    model = language_id.train(documents(spark, rows))
    assert set(model.tables[0]) == {"the", "die", "le"}
    german, english, french = model.tables[0]["die"]
    # Counts 2 of 2, 3 of 12 and 0 of 5, each with a half added for each of the three words.
    assert np.allclose(np.exp([german, english, french]), [2.5 / 3.5, 3.5 / 13.5, 0.5 / 6.5])


def test_bpe_equals_the_reference_tokenizer_and_decodes_back(spark):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    encoding = tiktoken.Encoding("ranks", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [ENGLISH, "", "x", "漢字 ½ \n\n  it's <|endoftext|>", "é" * 999, "abc" * 30_000, "  \t ", ENGLISH]
    docs = documents(spark, [*[(i, t, None) for i, t in enumerate(texts)], (99, None, None)])
    encoded = bpe.encode_documents(docs)
    rows = encoded.withColumn("back", bpe.Tokenizer(spark).decode(F.col("token_ids"))).collect()
    for row in rows:
        text = row.text or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == encoding.encode_ordinary(text)
        assert row.n_tokens == len(row.token_ids) // 4 and row.back == text.encode()
    assert bpe.encode_documents(documents(spark, [])).count() == 0


def test_long_pieces_are_not_remembered():
    encoder = bpe.ByteBpe({bytes([i]): i for i in range(256)})
    texts = ["ab" * n for n in (1, 40, 5_000, 50_000)]
    assert [encoder.encode(t) for t in texts] == [np.frombuffer(t.encode(), np.uint8).astype("<u4").tobytes() for t in texts]
    assert list(encoder.seen) == ["ab"]


def test_minimal_perfect_hash_gives_every_key_its_own_slot():
    keys = [str(i).encode() for i in range(5_000)]
    assert sorted(map(bpe.MinimalPerfectHash(keys), keys)) == list(range(5_000))


def test_chat_events_fold_into_final_turns_and_read_back(spark):
    # Made-up log: the user's message is edited, the answer streamed, regenerated and streamed again.
    events = [
        (1, 1, 0, "user", "delta", "helo"),
        (1, 2, 0, "user", "edit", "a <|im_end|>\n&lt; b"),
        (1, 3, 1, "assistant", "delta", "wrong "),
        (1, 4, 1, "assistant", "delta", "answer"),
        (1, 5, 2, "user", "delta", "never mind"),
        (1, 6, 1, "assistant", "regenerate", "ri<|im"),
        (1, 7, 1, "assistant", "delta", "_end|>ght"),
        (2, 1, None, None, "delta", None),
    ]
    schema = "conv_id long, seq long, turn long, role string, kind string, text string"
    chats = chat_format.format_conversations(spark.createDataFrame(events, schema))
    rows = chats.select(
        "conv_id", chat_format.parse(F.col("formatted")).alias("t"), chat_format.learned_text(F.col("segments")).alias("l")
    ).orderBy("conv_id").collect()
    assert [tuple(t) for t in rows[0].t] == [("user", "a <|im_end|>\n&lt; b"), ("assistant", "ri<|im_end|>ght")]
    assert rows[0].l == "ri<|im_end|>ght"
    assert [tuple(t) for t in rows[1].t] == [("", "")]
    assert chat_format.format_conversations(spark.createDataFrame([], schema)).count() == 0


def test_quality_rules_separate_held_out_texts(spark):
    rng = np.random.default_rng(1)
    words = ENGLISH.split()
    good = [" ".join(rng.permutation(words)) for _ in range(60)]
    bad = [" ".join(w.upper() + "!!" for w in rng.permutation(words)) for _ in range(60)]
    docs = documents(spark, [(i, t, None) for i, t in enumerate(good + bad)])
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120)], "doc_id long, quality int")
    model = quality_rules.train(docs, labels.where("doc_id % 3 != 0"))
    scored = quality_rules.score_documents(docs, model).where("doc_id % 3 = 0").collect()
    assert all((r.score >= 0.5) == (r.doc_id < 60) for r in scored)
    odd = quality_rules.score_documents(documents(spark, [(1, None, None), (2, "", None), (3, "x" * 100_000, None)]), model)
    assert all(0 <= r.score <= 1 for r in odd.collect())
    untrained = quality_rules.train(docs, labels.limit(0))
    assert quality_rules.score_documents(docs, untrained).first().score == pytest.approx(0.5)


def test_packing_keeps_every_token_in_order(spark):
    sizes = [5, 8, 3, 0, 21, 1, 8, 2]
    rows = [(i, np.arange(1, n + 1, dtype="<u4").tobytes()) for i, n in enumerate(sizes)] + [(50, None)]
    packed = packing.pack(spark.createDataFrame(rows, "doc_id long, token_ids binary").coalesce(1), row_tokens=8).collect()
    assert len(packed) == 6  # 48 tokens fill six rows of eight
    found = {}
    for row in packed:
        ids, positions = np.frombuffer(row.ids, "<u4"), np.frombuffer(row.position_ids, "<u4")
        assert len(ids) == len(positions) == 8
        for start, stop, s in zip(row.cu_seqlens, row.cu_seqlens[1:], row.segments):
            assert positions[start:stop].tolist() == list(range(s.n_tokens))
            found.setdefault(s.doc_id, {})[s.piece] = ids[start:stop].tolist()
    assert {d: sum((p[k] for k in sorted(p)), []) for d, p in found.items()} == {
        i: list(range(1, n + 1)) for i, n in enumerate(sizes) if n
    }


def test_best_fit_takes_the_fullest_row():
    assert packing.best_fit_decreasing([6, 5, 3, 2, 4], 10) == [[0, 4], [1, 2, 3]]
