"""Language identification by word frequency with back-off to character n-grams.

A known word scores its log frequency in each language. A word that was never
seen scores the mean log frequency of its longest known character n-grams,
trying shorter ones in turn.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercator.llm.frames import column, read_table, text_function, with_fields

UNDETERMINED = "und"
#: Lengths of the character n-grams, longest first.
GRAM_SIZES = (5, 4, 3, 2, 1)
#: At most about so many texts of each language are learned from, chosen by their hash.
MAX_TRAINING_DOCS = 5_000
#: The most frequent words and n-grams of each length that each language adds to the model.
MAX_ENTRIES = 10_000
#: Weight of each step from whole words down to shorter n-grams.
BACKOFF = 0.5

_WORDS = regex.compile(r"\p{L}+")


def _words(text: str) -> list[str]:
    return _WORDS.findall(text.lower())


def _grams(word: str, size: int) -> list[str]:
    padded = f"<{word}>" if size > 1 else word
    return [padded[i : i + size] for i in range(len(padded) - size + 1)]


class LanguageModel:
    """Log frequencies per language of words (size 0) and of n-grams (by size)."""

    #: Scores of words remembered between texts; the memory is emptied when full.
    REMEMBERED = 400_000

    def __init__(self, counts: dict[int, dict[str, dict[str, int]]], languages: list[str]):
        """``counts``: by size, then entry, the count in each language."""
        self.languages = languages
        self.tables: dict[int, dict[str, tuple[float, ...]]] = {}
        for size, entries in counts.items():
            table = np.array([[c.get(lang, 0) for lang in languages] for c in entries.values()], float)
            smoothed = np.log((table + 0.5) / (table.sum(axis=0) + 0.5 * len(table)))
            self.tables[size] = dict(zip(entries, map(tuple, smoothed.tolist())))
        self._forget()

    def __getstate__(self) -> tuple:
        return self.languages, self.tables

    def __setstate__(self, state: tuple) -> None:
        self.languages, self.tables = state
        self._forget()

    def _forget(self) -> None:
        self._row_of: dict[str, int] = {}
        self._rows = np.zeros((self.REMEMBERED, len(self.languages)))

    def word_score(self, word: str) -> Sequence[float]:
        """Evidence of one word for each language."""
        known = self.tables.get(0, {}).get(word)
        if known is not None:
            return known
        weight = 1.0
        for size in GRAM_SIZES:
            weight *= BACKOFF
            table = self.tables.get(size, {})
            found = [table[g] for g in _grams(word, size) if g in table]
            if found:
                return [weight * sum(scores) / len(found) for scores in zip(*found)]
        return [0.0] * len(self.languages)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and its probability; ``und`` and 0 without letters or without a trained language."""
        words = _words(text) if text else []
        if not words or not self.languages:
            return UNDETERMINED, 0.0
        total = np.zeros(len(self.languages))
        for start in range(0, len(words), self.REMEMBERED // 2):
            total += self._score(words[start : start + self.REMEMBERED // 2])
        odds = np.exp(total - total.max())
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())

    def _score(self, words: list[str]) -> np.ndarray:
        row_of = self._row_of
        new = set(words).difference(row_of)
        if len(row_of) + len(new) > self.REMEMBERED:
            self._forget()
            row_of, new = self._row_of, set(words)
        if new:
            self._rows[len(row_of) : len(row_of) + len(new)] = [self.word_score(word) for word in new]
            row_of.update(zip(new, range(len(row_of), len(row_of) + len(new))))
        return self._rows[np.fromiter(map(row_of.__getitem__, words), np.int64, len(words))].sum(axis=0)


def has_letters(text: Column) -> Column:
    """True for the texts whose language can be predicted; false for null."""

    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([bool(t and _WORDS.search(t)) for t in texts], dtype=bool)

    return text_function(search, "boolean")(text)


def training_texts(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(text, lang) to learn from: all distinct texts of a language, or about :data:`MAX_TRAINING_DOCS` if it has more."""
    rows = labelled.select(column(text_col).alias("text"), column(lang_col).alias("lang")).dropna()
    rows = rows.where(~F.trim("lang").isin("", UNDETERMINED))
    texts = rows.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts"))
    large = texts.where(F.col("texts") > MAX_TRAINING_DOCS)
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / (1 << 40)
    share = F.coalesce(MAX_TRAINING_DOCS / F.col("texts"), F.lit(1.0))
    return rows.join(F.broadcast(large), "lang", "left").where(place < share).select("text", "lang").distinct()


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn a model from the rows with a text and a language; blank and ``und`` name none.

    Learns from at most about :data:`MAX_TRAINING_DOCS` texts of each language,
    copies counted once. Each language chooses at most :data:`MAX_ENTRIES`
    entries of each length, so the model has a fixed size however large the
    table is.
    """
    sample = training_texts(labelled, text_col, lang_col)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: dict[str, Counter] = {}
            for text, lang in zip(batch["text"], batch["lang"]):
                seen.setdefault(lang, Counter()).update(_words(text))
            out = []
            for lang, words in seen.items():
                grams: Counter = Counter()
                for word, n in words.items():
                    out.append((lang, 0, word, n))
                    for size in GRAM_SIZES:
                        for gram in _grams(word, size):
                            grams[size, gram] += n
                out += [(lang, size, gram, n) for (size, gram), n in grams.items()]
            yield pd.DataFrame(out, columns=["lang", "size", "entry", "n"])

    totals = (
        sample.mapInPandas(count, "lang string, size int, entry string, n long")
        .groupBy("lang", "size", "entry")
        .agg(F.sum("n").alias("n"))
    )
    most_frequent = Window.partitionBy("lang", "size").orderBy(F.desc("n"), "entry")
    chosen = (F.col("n") > 1) & (F.row_number().over(most_frequent) <= MAX_ENTRIES)
    # An entry chosen for one language keeps its counts in all others, so that none of them takes it for unseen.
    anywhere = F.max("chosen").over(Window.partitionBy("size", "entry"))
    kept = totals.withColumn("chosen", chosen).withColumn("kept", anywhere).where("kept")
    counts: dict[int, dict[str, dict[str, int]]] = {}
    languages = set()
    for lang, size, entry, n in zip(*kept.select("lang", "size", "entry", "n").toArrow().to_pydict().values()):
        languages.add(lang)
        counts.setdefault(size, {}).setdefault(entry, {})[lang] = n
    return LanguageModel(counts, sorted(languages))


def prediction(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Struct column (lang_pred, score) of the whole text."""
    shared = spark.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    return text_function(predict, "lang_pred string, score double")(text)


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1).

    Null and empty texts and texts without letters are ``und`` with score 0.
    Equal scores go to the language that comes first by name. Existing columns
    of these two names are replaced; an empty table stays empty.
    """
    return with_fields(docs, prediction(docs.sparkSession, model, column(text_col)), ["lang_pred", "score"])


def held_out(doc_id: Column) -> Column:
    """True for the quarter of the documents that is never learned from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, learning from the labelled documents outside the held-out quarter."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
