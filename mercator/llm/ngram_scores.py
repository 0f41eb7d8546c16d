"""Probability of texts under an n-gram language model learned from the corpus itself.

The model is as large as the corpus demands, so no machine holds all of it.
Texts are dealt into batches. A batch asks for each of its distinct words,
pairs and triples once, and tells how often its texts to learn from hold them.
Each shard owns a range of n-grams: it adds up the counts, keeps them as a
memory-mapped trie, and answers the batches. With the answers at hand, each
batch scores its texts.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercator.llm.elias_fano import EliasFano, Trie
from mercator.llm.frames import column, read_table

#: How many occurrences the estimate from one word less counts for, by length of the n-gram.
PRIOR = {2: 1000, 3: 50}
#: Least UTF-8 bytes of text in a batch.
BATCH_BYTES = 8_000_000
#: A pair or triple is a number of so many bits more than the size of the corpus has. An unknown one
#: is then taken for a known one less than once in a million times. Words are told apart by 64 bits.
EXTRA_BITS = 18
#: The lowest bits of this number stand for the n-gram's last word.
WORD_BITS = 20
#: Counts that a trie can tell apart: up to 16 exactly, then in steps of a twelfth.
LEVELS = np.concatenate([np.arange(17), 16 * (13 / 12) ** np.arange(1, 240)])

REQUESTS = "shard int, batch int, keys array<binary>, counts array<binary>"
ANSWERS = "batch int, shard int, tokens long, words long, counts array<binary>"
SCORES = "id {}, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"

_END = xxhash.xxh3_64_intdigest(b"\n")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers in the fewest bytes that hold the largest."""
    kind = np.min_scalar_type(int(values.max(initial=0)))
    return kind.char.encode() + values.astype(kind).tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(data, chr(data[0]), offset=1)


class Batch:
    """The tokens of some texts and their distinct n-grams."""

    def __init__(self, texts: pd.Series, bits: int):
        split = [(text or "").encode().lower().split() for text in texts]
        self.lengths = np.array([len(words) + 1 for words in split], np.int64)
        self.ends = np.cumsum(self.lengths) - 1
        self.first = self.ends - self.lengths + 1
        is_word = np.ones(self.lengths.sum(), bool)
        is_word[self.ends] = False
        word = np.full(len(is_word), _END, np.uint64)
        word[is_word] = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(split)), np.uint64, is_word.sum())
        # A text begins after the end of another one, and its first word has no triple.
        last = np.roll(word, 1)
        before = np.roll(last, 1) * _MIX + last
        triple = self._node(before, word, bits)
        triple[self.first] = 0
        self.keys, self.places = zip(*[np.unique(k, return_inverse=True) for k in (word, self._node(last, word, bits), triple)])

    @staticmethod
    def _node(context: np.ndarray, word: np.ndarray, bits: int) -> np.ndarray:
        """Number of an n-gram: its context, then the word as seen from this context.

        Six bits of the word come first and deal a frequent context's words to many shards.
        """
        context = (context * _MIX) ^ (context >> np.uint64(29))
        context *= _MIX
        word = (word ^ context) * _MIX
        known = context >> np.uint64(64 + 6 + WORD_BITS - bits) << np.uint64(WORD_BITS)
        return word >> np.uint64(58) << np.uint64(bits - 6) | known | word >> np.uint64(32) & np.uint64((1 << WORD_BITS) - 1)

    def counts(self, learned: np.ndarray) -> list[np.ndarray]:
        """How often the texts to learn from hold each n-gram."""
        weights = np.repeat(learned, self.lengths)
        return [np.bincount(p, weights, len(k)).astype(np.int64) for k, p in zip(self.keys, self.places)]


def _shard_starts(bits: int, shards: int) -> np.ndarray:
    """The least n-gram of each shard."""
    return np.array([-(-(i << 32) // shards) << (bits - 32) for i in range(shards)], np.uint64)


def ask(shards: int, bits: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A batch's n-grams and their counts, for each shard."""

    def asked(docs: pd.DataFrame) -> pd.DataFrame:
        batch = Batch(docs["text"], bits)
        keys, counts = [[] for _ in range(shards)], [[] for _ in range(shards)]
        for own, count, own_bits in zip(batch.keys, batch.counts(docs["learned"].to_numpy(bool)), (64, bits, bits)):
            starts = _shard_starts(own_bits, shards)
            cuts = [*np.searchsorted(own, starts), len(own)]
            for i, start in enumerate(starts):
                part = slice(cuts[i], cuts[i + 1])
                keys[i].append(EliasFano(own[part] - start).to_bytes())
                counts[i].append(_pack(count[part]))
        return pd.DataFrame({"shard": range(shards), "batch": docs["batch"].iloc[0], "keys": keys, "counts": counts})

    return asked


def answer(requests: pd.DataFrame) -> pd.DataFrame:
    """Counts of all n-grams that a shard was asked for: exact ones of words, those kept by the trie for longer ones."""
    found = []
    for n in (1, 2, 3):
        asked = [EliasFano.from_bytes(keys[n - 1]).values() for keys in requests["keys"]]
        keys, place = np.unique(np.concatenate(asked), return_inverse=True)
        counts = np.concatenate([_unpack(counts[n - 1]) for counts in requests["counts"]])
        total = np.bincount(place, counts, len(keys)).astype(np.int64)
        if n == 1:
            tokens, words = total.sum(), np.count_nonzero(total)
        else:
            seen = total > 0
            level = np.searchsorted((LEVELS[1:] + LEVELS[:-1]) / 2, total[seen]).astype(np.uint8)
            total = Trie(keys[seen], level, WORD_BITS).look_up(keys)
        found.append([_pack(part) for part in np.split(total[place], np.cumsum([len(a) for a in asked])[:-1])])
    return pd.DataFrame(
        {"batch": requests["batch"], "shard": requests["shard"], "tokens": tokens, "words": words, "counts": list(zip(*found))}
    )


def score(docs: pd.DataFrame, answers: pd.DataFrame, bits: int) -> pd.DataFrame:
    """Log probabilities of a batch's texts."""
    batch = Batch(docs["text"], bits)
    answers = answers.sort_values("shard")
    tokens, words = int(answers["tokens"].sum()), int(answers["words"].sum())
    one, two, three = [
        np.concatenate([_unpack(counts[i]) for counts in answers["counts"]])[place] for i, place in enumerate(batch.places)
    ]
    base = (one + 1.0) / (tokens + words + 1)
    # The text's first word follows an end, of which there is one for each text learned from.
    before = np.roll(one, 1).astype(float)
    before[batch.first] = one[batch.ends]
    two = LEVELS[two]
    likely = (two + PRIOR[2] * base) / (np.maximum(before, two) + PRIOR[2])
    pair, three = np.roll(two, 1), LEVELS[three]
    longer = (three + PRIOR[3] * likely) / (np.maximum(pair, three) + PRIOR[3])
    longer[batch.first] = likely[batch.first]

    def total(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, batch.first)

    return pd.DataFrame(
        {
            "id": docs["id"],
            "learned": docs["learned"],
            "n_tokens": batch.lengths,
            "n_known": total((one > 0).astype(np.int64)),
            "train_tokens": tokens,
            "base_score": total(np.log10(base)),
            "score": total(np.log10(longer)),
        }
    )


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, learned, n_tokens, n_known, train_tokens, base_score, score) of every text.

    The model learns from the rows where ``learn`` is true. Tokens are words,
    with A-Z in lower case, and an end after each text. ``base_score`` is the
    log10 probability by single words with one occurrence added to each,
    ``score`` by pairs and triples too, each leaning on the estimate from one
    word less. Null texts count as empty; a null ``learn`` as false. Repeated
    rows are learned from and scored each; other columns are ignored. With
    nothing to learn from, all probabilities are 1.
    """
    rows = docs.select(
        column(id_col).alias("id"), F.coalesce(column(text_col), F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learned")
    )
    size = rows.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    # Batches grow with the root of the corpus, so that one still asks each shard for many n-grams at once.
    parts = int(size / max(BATCH_BYTES, (200 * size) ** 0.5)) + 1
    batch = F.pmod(F.xxhash64("id", "text"), F.lit(parts)).cast("int")
    dealt = rows.withColumn("batch", batch).repartition(parts, "batch")
    bits = min(62, max(40, int(size).bit_length() + EXTRA_BITS))
    requests = dealt.groupBy("batch").applyInPandas(ask(parts, bits), REQUESTS)
    answers = requests.repartition(parts, "shard").groupBy("shard").applyInPandas(answer, ANSWERS)

    def scored(docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        return score(docs, answers, bits)

    both = dealt.groupBy("batch").cogroup(answers.repartition(parts, "batch").groupBy("batch"))
    return both.applyInPandas(scored, SCORES.format(rows.schema["id"].dataType.simpleString()))


def held_out(doc_id: Column) -> Column:
    """True for the seventh of the documents that is never learned from."""
    return F.crc32(doc_id.cast("string")) % 7 == 2


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model of those outside the held-out seventh."""
    scores = score_texts(read_table(spark, folder, "documents"), ~held_out(F.col("doc_id")))
    return scores.withColumnRenamed("id", "doc_id").withColumn("held_out", ~F.col("learned")).drop("learned")
