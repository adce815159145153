"""Exact top-k search by inner product over norm-bucketed vectors.

Vectors are stored in order of falling length and cut into buckets of similar
length.  A query's current k-th best score, divided by its own length and the
largest in a bucket, is the least cosine that a vector of the bucket needs.
Above one, the bucket is skipped.  If it is high, the vectors' coordinates in
the query's strongest directions must lie close to the query's, which leaves
few of them; if it is low, only the shorter vectors of the bucket drop out.
What remains is verified with exact integer products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.llm.frames import stored
from rosterflow.llm.words import text_bytes

#: Vectors in a bucket, queries that go over the table together, and vectors that give the first bounds.
BUCKET = 1024
QUERY_BATCH = 8192
HEAD = 4096
#: From this least cosine on, coordinates prune better than length.
STEEP_COSINE = 0.6
STRONGEST = 3


def integer_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id``, ``norm`` and ``values`` (little-endian 64-bit integers) of every usable vector, longest first.

    Components become ``floor(scale * x)``.  Null vectors and vectors with a
    null or non-finite component are left out; shorter vectors count as if
    filled up with zeros.  Of rows that repeat a ``vec_id`` the one with the
    smallest vector stays.
    """
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select("vec_id", "embedding")
    if not usable.groupBy("vec_id").count().where("count > 1").isEmpty():
        usable = usable.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    width = usable.agg(F.max(F.size("embedding"))).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
            rows = np.zeros((len(sizes), width))
            rows[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
            whole = np.floor(scale * rows)
            raw = [row.tobytes() for row in whole.astype("<i8")]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.sqrt((whole * whole).sum(1))), pa.array(raw, pa.binary())], ["vec_id", "norm", "values"]
            )

    whole = usable.mapInArrow(run, "vec_id long, norm double, values binary")
    order = [F.desc("norm"), F.asc("vec_id")]
    return stored(whole.repartitionByRange(*order).sortWithinPartitions(*order), "vectors")


def _matrix(column: pa.Array, count: int, kind: type) -> np.ndarray:
    values = text_bytes(column)[0].view("<i8")
    return values.reshape(count, len(values) // max(count, 1)).astype(kind)


def exact_kind(longest: float) -> type:
    """The number type in which products of vectors up to a length are exact; floating point is much faster."""
    return float if longest * longest < 2**53 else np.int64


class Search:
    """The best ``k`` vectors so far of a batch of queries, and the bounds that they set."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, bound: np.ndarray | None = None) -> None:
        self.ids, self.vectors, self.k = ids, vectors, k
        self.norm = np.sqrt((vectors.astype(float) ** 2).sum(1))
        lowest = -np.inf if vectors.dtype == float else np.iinfo(np.int64).min
        self.bound = np.full(len(ids), lowest, vectors.dtype) if bound is None else bound.copy()
        unit = vectors / np.maximum(self.norm, 1e-300)[:, None]
        self.strongest = np.argsort(-np.abs(unit), axis=1)[:, :STRONGEST]
        self.direction = np.take_along_axis(unit, self.strongest, 1)
        self.query, self.found, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, vectors.dtype)

    def add(self, ids: np.ndarray, vectors: np.ndarray, norms: np.ndarray) -> None:
        """Search one bucket.

        A bucket may run from the end of one file into the start of another,
        whose vectors can be longer, so it is sorted by falling length first.
        """
        order = np.argsort(-norms, kind="stable")
        ids, vectors, norms = ids[order], vectors[order], norms[order]
        longest = norms[0] if len(norms) else 0.0
        with np.errstate(divide="ignore", invalid="ignore"):
            least = np.where(self.bound > 0, self.bound / (self.norm * longest), -1.0)
        least = np.where(np.isnan(least), -1.0, least) - 1e-9
        steep = np.flatnonzero((least <= 1) & (least > STEEP_COSINE))
        flat = np.flatnonzero(least <= STEEP_COSINE)
        hits = []
        if len(flat):
            # The vector must be at least as long as the bound over the query's length; lengths fall, so a prefix remains.
            need = np.where(self.bound[flat] > 0, self.bound[flat] / np.maximum(self.norm[flat], 1e-300), 0.0).min()
            kept = int(np.searchsorted(-norms, -need * (1 - 1e-9), side="right"))
            product = self.vectors[flat] @ vectors[:kept].T
            q, v = np.nonzero(product >= self.bound[flat][:, None])
            hits.append((flat[q], v, product[q, v]))
        if len(steep):
            unit = vectors / np.maximum(norms, 1e-300)[:, None]
            for q in steep:
                # With cosine c to the query, a unit vector's coordinate differs from c times the query's by a bounded amount.
                c, d = least[q], self.direction[q]
                slack = np.sqrt(np.maximum((1 - c * c) * (1 - d * d), 0)) + 1e-9
                low, high = np.where(d < -c, -1.0, c * d - slack), np.where(d > c, 1.0, c * d + slack)
                near = unit[:, self.strongest[q]]
                v = np.flatnonzero(((near >= low) & (near <= high)).all(1))
                product = vectors[v] @ self.vectors[q]
                good = product >= self.bound[q]
                hits.append((np.full(int(good.sum()), q), v[good], product[good]))
        if hits:
            query, v, score = (np.concatenate(x) for x in zip(*hits))
            other = ids[v] != self.ids[query]
            self._keep_best(query[other], ids[v[other]], score[other])

    def _keep_best(self, query: np.ndarray, found: np.ndarray, score: np.ndarray) -> None:
        if len(query) == 0:
            return
        query, found, score = np.concatenate([self.query, query]), np.concatenate([self.found, found]), np.concatenate([self.score, score])
        order = np.lexsort((found, -score, query))
        query, found, score = query[order], found[order], score[order]
        first = np.searchsorted(query, np.arange(len(self.ids) + 1))
        best = np.arange(len(query)) - first[query] < self.k
        full = np.flatnonzero(np.diff(first) >= self.k)
        self.bound[full] = np.maximum(self.bound[full], score[first[full] + self.k - 1])
        self.query, self.found, self.score = query[best], found[best], score[best]


def _search(spark, table: DataFrame, ids: np.ndarray, vectors: np.ndarray, k: int, bound: np.ndarray) -> DataFrame:
    shared = spark.sparkContext.broadcast((ids, vectors, bound))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, query_vectors, query_bound = shared.value
        search = Search(query_ids, query_vectors, k, query_bound)
        for batch in batches:
            for at in range(0, batch.num_rows, BUCKET):
                part = batch.slice(at, BUCKET)
                search.add(part.column(0).to_numpy(), _matrix(part.column(2), part.num_rows, query_vectors.dtype), part.column(1).to_numpy())
        yield pa.RecordBatch.from_arrays(
            [pa.array(search.ids[search.query]), pa.array(search.found), pa.array(search.score.astype(np.int64))],
            ["query_id", "vec_id", "score"],
        )

    return table.select("vec_id", "norm", "values").mapInArrow(run, "query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, is_query, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` other vectors with the highest integer inner product for each query vector.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on
    ``vec_id``.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller ``vec_id``, and a query with fewer than
    ``k`` other vectors gets all of them.  Queries go over the table in batches
    of a fixed size, so what is sent to the executors stays bounded.
    """
    spark = vectors.sparkSession
    table = integer_vectors(vectors, scale)
    queries = table.where(is_query).select("vec_id", "values")
    head = table.orderBy(F.desc("norm"), "vec_id").limit(HEAD).toArrow().combine_chunks()
    norms = head.column("norm").to_numpy()
    kind = exact_kind(norms[0] if len(norms) else 0.0)
    values = _matrix(head.column("values").combine_chunks(), head.num_rows, kind)
    edges = queries.count() // QUERY_BATCH + 1
    found = []
    for number in range(edges):
        batch = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(edges)) == number).toArrow().combine_chunks()
        if batch.num_rows == 0:
            continue
        ids = batch.column("vec_id").to_numpy()
        first = Search(ids, _matrix(batch.column("values").combine_chunks(), batch.num_rows, kind), k)
        for at in range(0, len(norms), BUCKET):
            first.add(head.column("vec_id").to_numpy()[at : at + BUCKET], values[at : at + BUCKET], norms[at : at + BUCKET])
        found.append(_search(spark, table, ids, first.vectors, k, first.bound))
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return every.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
