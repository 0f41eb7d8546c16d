"""Vectors compressed to a few bytes by product quantisation.

Vectors are cut into equal parts. Each part is replaced by the number of the
nearest entry in its codebook. To find that entry, the codebook is sorted by
each coordinate, with a bit mask of the entries before every place. A radius
selects a range in each dimension, two masks give the entries in the range, and
the masks of all dimensions together leave only the entries within the radius.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from mercator.llm.frames import column, cut_lineage, read_table
from mercator.sources.sizing import broadcast_if_small

PARTS = 4
#: Entries of a codebook; their numbers fit a byte.
ENTRIES = 256
ROUNDS = 4
#: Components are scaled by this and rounded down, so that all arithmetic is exact.
SCALE = 1024
#: Scaled components beyond this count as it. Squared distances then fit 64 bits.
LARGEST = 1 << 27
#: Rows compared at once, which bounds the memory for their candidates.
_AT_ONCE = 1000


class Codebook:
    """Entries of one part and the sorted coordinates by which they are searched."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries.astype(np.int64)
        order = np.argsort(self.entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(self.entries, order, axis=0).T.copy()
        self.words = -(-len(entries) // 64)
        bits = np.zeros((*self.sorted.shape, self.words), np.uint64)
        places = np.arange(self.sorted.shape[0])[:, None], np.arange(len(entries))[None]
        bits[(*places, order.T // 64)] = np.uint64(1) << (order.T % 64).astype(np.uint64)
        #: By dimension and place: the mask of all entries that stand before the place.
        self.before = np.zeros((bits.shape[0], bits.shape[1] + 1, self.words), np.uint64)
        np.bitwise_or.accumulate(bits, axis=1, out=self.before[:, 1:])
        spread = (self.sorted[:, -1] - self.sorted[:, 0]).astype(float)
        self.initial = int(np.sqrt((spread**2).sum()) / 8) + 1

    def within(self, x: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Masks of the entries that no dimension puts farther than ``radius`` from each row."""
        found = np.full((len(x), self.words), ~np.uint64(0))
        for d, line in enumerate(self.sorted):
            low = np.searchsorted(line, x[:, d] - radius, "left")
            high = np.searchsorted(line, x[:, d] + radius, "right")
            found &= self.before[d, high] ^ self.before[d, low]
        return found

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each row's nearest entry, the lowest of equally near ones, and its squared distance."""
        entry, distance = np.zeros(len(x), np.int64), np.zeros(len(x), np.int64)
        for start in range(0, len(x), _AT_ONCE):
            part = slice(start, start + _AT_ONCE)
            entry[part], distance[part] = self._nearest(x[part])
        return entry, distance

    def _nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        entry, distance = np.zeros(len(x), np.int64), np.zeros(len(x), np.int64)
        radius = np.full(len(x), self.initial)
        open_rows = np.arange(len(x))
        while len(open_rows):
            masks = self.within(x[open_rows], radius[open_rows])
            rows, found = np.nonzero(np.unpackbits(masks.astype("<u8").view(np.uint8), axis=1, bitorder="little"))
            apart = x[open_rows[rows]] - self.entries[found]
            apart = np.einsum("ij,ij->i", apart, apart)
            seen, first = np.unique(rows, return_index=True)
            least = np.minimum.reduceat(apart, first) if len(first) else apart
            best = np.flatnonzero(apart == np.repeat(least, np.diff([*first, len(rows)])))
            best = best[np.unique(rows[best], return_index=True)[1]]
            own = open_rows[seen]
            entry[own], distance[own] = found[best], least
            # An entry outside the range of some dimension is farther than the radius, so a nearer one is the nearest.
            sure = least <= radius[own] ** 2
            radius[open_rows] *= 2
            radius[own] = np.ceil(np.sqrt(least.astype(float))).astype(np.int64) + 1
            open_rows = np.setdiff1d(open_rows, own[sure], assume_unique=True)
        return entry, distance


def whole_numbers(vectors: DataFrame, vector_col: str) -> DataFrame:
    """``vectors`` with ``scaled``, its components as whole numbers, without rows whose vector is null or not finite."""
    x = column(vector_col)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))

    def scaled(v: Column) -> Column:
        return F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(v.cast("double") * SCALE))).cast("int")

    return vectors.where(x.isNotNull() & (F.size(x) > 0) & finite).withColumn("scaled", F.transform(x, scaled))


def _parts(scaled: pa.Array) -> list[np.ndarray]:
    """The parts of all rows; vectors that don't divide evenly are continued with zeros."""
    x = scaled.flatten().to_numpy(zero_copy_only=False).reshape(len(scaled), -1).astype(np.int64)
    x = np.pad(x, ((0, 0), (0, -x.shape[1] % PARTS)))
    return np.split(x, PARTS, axis=1)


def _sums(codebooks: list[Codebook]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per task: how many parts each entry gets, and the sum of each of their components."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros((PARTS, ENTRIES), np.int64)
        total = np.zeros((PARTS, ENTRIES, codebooks[0].entries.shape[1]), np.int64)
        for batch in batches:
            for k, part in enumerate(_parts(batch.column("scaled")) if len(batch) else []):
                entry, _ = codebooks[k].nearest(part)
                np.add.at(count[k], entry, 1)
                np.add.at(total[k], entry, part)
        used = np.argwhere(count)
        places = np.repeat(used, total.shape[2], axis=0)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(places[:, 0], pa.int32()),
                pa.array(places[:, 1], pa.int32()),
                pa.array(np.tile(np.arange(total.shape[2]), len(used)), pa.int32()),
                pa.array(total[tuple(used.T)].ravel()),
                pa.array(np.repeat(count[tuple(used.T)], total.shape[2])),
            ],
            ["part", "entry", "place", "total", "count"],
        )

    return add


def train(scaled: DataFrame, id_col: str) -> list[Codebook]:
    """A codebook for each part, fitted to all rows in :data:`ROUNDS` rounds of k-means.

    The vectors with the smallest ids are the first entries. Only sums per
    entry reach the driver.
    """
    first = scaled.orderBy(F.col(id_col).asc_nulls_last(), "scaled").select("scaled").limit(ENTRIES).toArrow()
    if not len(first):
        return []
    codebooks = [Codebook(part) for part in _parts(first.column("scaled").combine_chunks())]
    for _ in range(ROUNDS):
        sums = scaled.select("scaled").mapInArrow(_sums(codebooks), "part int, entry int, place int, total long, count long")
        sums = sums.groupBy("part", "entry", "place").agg(F.sum("total"), F.sum("count")).toArrow()
        part, entry, place, total, count = [c.to_numpy() for c in sums.columns]
        new = np.stack([c.entries for c in codebooks])
        new[part, entry, place] = total // count
        codebooks = [Codebook(entries) for entries in new]
    return codebooks


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, list[Codebook]]:
    """``vectors`` with ``code`` (two hex digits for each part) and ``error``, and the codebooks.

    ``error`` is the squared distance between a vector and its code, in whole
    numbers (see :data:`SCALE`). Rows are left out if their vector is null,
    empty, holds null or non-finite components, or has another length than the
    vector with the smallest id. Repeated ids and vectors each count. Other
    columns stay; ``code``, ``error`` and ``scaled`` are replaced.
    """
    own = [c for c in vectors.columns if c.lower() not in ("code", "error", "scaled")]
    scaled = cut_lineage(whole_numbers(vectors.select(*map(column, own)), vector_col))
    length = scaled.orderBy(column(id_col).asc_nulls_last(), "scaled").select(F.size("scaled")).first()
    scaled = scaled.where(F.size("scaled") == (length[0] if length else 0))
    codebooks = train(scaled, id_col)
    shared = scaled.sparkSession.sparkContext.broadcast(codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = [book.nearest(part) for book, part in zip(shared.value, _parts(batch.column("scaled")))]
                codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
                batch = batch.drop_columns("scaled")
                batch = batch.append_column("code", pa.array([row.tobytes().hex() for row in codes]))
                yield batch.append_column("error", pa.array(sum(distance for _, distance in found)))

    schema = StructType(scaled.drop("scaled").schema.fields).add("code", StringType()).add("error", LongType())
    return scaled.mapInArrow(encode, schema), codebooks


def codebooks_digest(codebooks: list[Codebook]) -> str:
    """SHA-256 of all entries' components, by part, entry and place."""
    numbers = [str(x) for book in codebooks for x in book.entries.ravel()]
    return hashlib.sha256(",".join(numbers).encode()).hexdigest()


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every embedding, and the summed error of all with the same label."""
    coded, codebooks = compress(read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    coded = cut_lineage(coded.select("vec_id", "label", "code", "error"))
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    found = coded.join(broadcast_if_small(labels), F.col("label").eqNullSafe(F.col("of")))
    return found.select("vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))
