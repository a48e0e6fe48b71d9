"""Approximate nearest neighbours by cosine, from balanced posting lists.

Centroids come from halving a bounded sample again and again, so that their lists have
about the same length. Each vector is filed under its nearest centroid and, near a
boundary, under the next ones too. A query finds its nearest centroids by a walk over a
graph of them, held in memory, and reads as many lists as some queries need whose true
neighbours are looked up among all vectors. Lists that still grow long are cut into blocks.

Equal vectors are one vector to all of this, with the few smallest ids that any answer
can need, so a vector that fills a third of the table costs as much as any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm import corpus
from keyflow.sources.storage import new_output_dir, write_table

#: Vectors of one list, or queries for it, that a task holds at a time.
BLOCK = 20_000
#: So many queries are compared with all vectors, to learn how many lists to read.
TRIED = 200


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # first, so that squares neither vanish nor overflow
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _halves(vectors: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Cut a set in two equal halves, between the means of its two clusters, until all have ``size`` rows at most."""
    if len(vectors) <= size:
        yield vectors.mean(axis=0)
        return
    a, b = vectors[0], vectors[(vectors @ vectors[0]).argmin()]
    for _ in range(8):
        near = vectors @ (a - b) > (a @ a - b @ b) / 2
        if near.all() or not near.any():
            break
        a, b = vectors[near].mean(axis=0), vectors[~near].mean(axis=0)
    order = np.argsort(vectors @ (a - b), kind="stable")
    yield from _halves(vectors[order[:len(order) // 2]], size)
    yield from _halves(vectors[order[len(order) // 2:]], size)


@dataclass
class CentroidGraph:
    """Centroids, each linked to its nearest ones and to some far away."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, list_size: int, degree: int = 16) -> CentroidGraph:
        """Centroids of balanced clusters with ``list_size`` rows of ``sample`` at most."""
        centroids = np.array(list(_halves(sample, list_size)))
        near = np.argsort(-(centroids @ centroids.T), axis=1)[:, :degree]
        far = np.random.default_rng(3).integers(0, len(centroids), (len(centroids), 4))
        return cls(centroids, np.concatenate([near, far], axis=1))

    def nearest(self, vectors: np.ndarray, count: int, beam: int = 32) -> tuple[np.ndarray, np.ndarray]:
        """The ``count`` nearest centroids of each vector and their distances, nearest first.

        Starts from spread centroids and follows links from the best ``beam`` found so
        far until these no longer change.
        """
        n, total = len(vectors), len(self.centroids)
        beam = min(max(beam, count), total)
        norms = (self.centroids ** 2).sum(axis=1)
        distance = np.full((n, total), np.inf)
        start = np.unique(np.linspace(0, total - 1, beam).astype(int))
        distance[:, start] = norms[start] - 2 * vectors @ self.centroids[start].T
        best = None
        while True:
            found = np.sort(np.argpartition(distance, beam - 1, axis=1)[:, :beam], axis=1)
            if best is not None and (found == best).all():
                break
            best = found
            reached = np.zeros((n, total), bool)
            reached[np.arange(n)[:, None], self.links[best].reshape(n, -1)] = True
            row, centroid = np.nonzero(reached & np.isinf(distance))
            distance[row, centroid] = norms[centroid] - 2 * np.einsum("ij,ij->i", vectors[row], self.centroids[centroid])
        found = np.argsort(distance, axis=1, kind="stable")[:, :count]
        return found, np.sqrt(np.maximum(1 + np.take_along_axis(distance, found, axis=1), 0))


def _vectors(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64)


def _filed(vectors: DataFrame, graph: CentroidGraph, most: int, ratio: float | None = None) -> DataFrame:
    """(list, key, embedding): each vector with its ``most`` nearest lists, within ``ratio`` times the nearest one's distance if given."""
    sent = vectors.sparkSession.sparkContext.broadcast(graph)  # as large as the sample at most

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1_000):
                part = batch.slice(at, 1_000)
                found, distance = sent.value.nearest(_unit(_vectors(part["embedding"])), most)
                row, nth = np.nonzero(np.isfinite(distance) if ratio is None else distance <= ratio * distance[:, :1] + 1e-9)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[row, nth].astype(np.int32)), *(part[name].take(pa.array(row)) for name in ("key", "embedding"))],
                    names=["list", "key", "embedding"])

    return vectors.select("key", "embedding").mapInArrow(file, "list INT, key BIGINT, embedding ARRAY<DOUBLE>")


def _lists_needed(vectors: DataFrame, asked: DataFrame, graph: CentroidGraph, count: int, copies: int, boundary: float,
                  recall: float) -> int:
    """How many lists a query reads to meet the share ``recall`` of its ``count`` nearest vectors.

    Measured on :data:`TRIED` of the vectors ``asked`` for, against all ``vectors``.
    """
    tried = asked.orderBy(F.xxhash64("key", F.lit(2))).limit(TRIED).toPandas()
    if not len(tried):
        return 1
    asks, most = _unit(np.array(tried["embedding"].tolist())), count + 1  # one more, for the vector itself

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score, key = np.full((len(asks), most), -np.inf), np.zeros((len(asks), most), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 1_000):
                part = batch.slice(at, 1_000)
                keys = np.broadcast_to(part["key"].to_numpy(), (len(asks), part.num_rows))
                score = np.concatenate([score, asks @ _unit(_vectors(part["embedding"])).T], axis=1)
                top = np.argpartition(-score, most - 1, axis=1)[:, :most]
                score, key = np.take_along_axis(score, top, 1), np.take_along_axis(np.concatenate([key, keys], axis=1), top, 1)
        ask, nth = np.nonzero(np.isfinite(score))
        yield pa.RecordBatch.from_arrays([pa.array(ask), pa.array(key[ask, nth]), pa.array(score[ask, nth])],
                                         names=["ask", "key", "score"])

    nth = F.row_number().over(Window.partitionBy("ask").orderBy(F.desc("score"), "key"))
    found = (vectors.select("key", "embedding").mapInArrow(best, "ask BIGINT, key BIGINT, score DOUBLE")
             .withColumn("nth", nth).where(F.col("nth") <= most).select("ask", "key"))
    near = vectors.join(F.broadcast(found), "key").select("ask", "key", "embedding").toPandas()
    near = near[near["key"].to_numpy() != tried["key"].to_numpy()[near["ask"]]]
    if not len(near):
        return 1
    distance = (graph.centroids ** 2).sum(axis=1) - 2 * asks @ graph.centroids.T
    place = np.argsort(np.argsort(distance, axis=1, kind="stable"), axis=1)  # of each list in a query's order
    lists, apart = graph.nearest(_unit(np.array(near["embedding"].tolist())), copies)
    places = np.where(apart <= boundary * apart[:, :1] + 1e-9, place[near["ask"].to_numpy()[:, None], lists], len(graph.centroids))
    return int(np.quantile(places.min(axis=1), recall, method="higher")) + 1


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = 5, list_size: int = 500,
                       sample: int = 20_000, copies: int = 4, boundary: float = 1.1,
                       recall: float = 0.97) -> DataFrame:
    """The ``count`` nearest found for each query: (query_id, rank, vec_id, score).

    ``vectors`` has ``vec_id`` and ``embedding``, all of one length; ``is_query`` is a
    condition on ``vec_id``, and a query's own row is no answer to it. ``score`` is the
    cosine in double precision; ties go to the smaller ``vec_id``. Rows without id, and
    vectors that are null, empty, all zero or not finite throughout, take no part;
    repeated rows count once. No rows give no rows.

    The centroids are fitted on ``sample`` vectors at most, chosen by a hash; a vector is
    filed under up to ``copies`` lists within ``boundary`` times its nearest distance, and
    a query reads as many of them as hold the share ``recall`` of the true neighbours of
    some queries, which are compared with all vectors.
    """
    spark = vectors.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        return write_table(df, new_output_dir(spark, "neighbours"))

    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = stored(vectors.select("vec_id", x.cast("array<double>").alias("embedding"))
                    .where(F.col("vec_id").isNotNull() & finite & F.exists(x, lambda v: v != 0))
                    .withColumn("key", F.xxhash64("embedding")).dropDuplicates(["vec_id", "key"]))
    first = F.row_number().over(Window.partitionBy("key").orderBy("vec_id"))
    distinct = stored(usable.withColumn("nth", first).where(F.col("nth") <= count + 1).groupBy("key").agg(
        F.sort_array(F.collect_list("vec_id")).alias("ids"), F.first("embedding").alias("embedding")))
    total = distinct.count()
    drawn = (distinct.select("embedding", F.xxhash64("key").alias("drawn")).orderBy("drawn").limit(sample)
             .toPandas()["embedding"])
    if not len(drawn):
        return spark.createDataFrame([], "query_id BIGINT, rank INT, vec_id BIGINT, score DOUBLE")
    graph = CentroidGraph.fit(_unit(np.array(drawn.tolist())), max(8, list_size * len(drawn) // total))

    queries = usable.where(is_query).select(F.col("vec_id").alias("query_id"), "key")
    asked = distinct.join(queries.select("key").distinct(), "key", "left_semi")
    filed = stored(_filed(distinct, graph, copies, boundary))
    lists = _lists_needed(distinct, asked, graph, count, copies, boundary, recall)
    asking = stored(_filed(asked, graph, lists))

    def blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / F.lit(BLOCK)).alias(name))

    sizes = blocks(filed, "rows").join(blocks(asking, "asks"), "list")  # a row per centroid
    spread = lambda upto: F.explode(F.sequence(F.lit(0).cast("long"), F.col(upto) - 1))
    own = lambda upto: F.pmod(F.xxhash64("key", F.lit(1)), F.col(upto))
    left = filed.join(sizes, "list").select("list", own("rows").alias("row"), spread("asks").alias("ask"), "key", "embedding")
    right = asking.join(sizes, "list").select("list", own("asks").alias("ask"), spread("rows").alias("row"), "key", "embedding")

    def search(rows: pa.Table, asks: pa.Table) -> pa.Table:
        out = []
        if rows.num_rows and asks.num_rows:
            mine, keys = _unit(_vectors(rows["embedding"])), rows["key"].to_numpy()
            for at in range(0, asks.num_rows, 500):
                part = asks.slice(at, 500)
                for query, vector, near in zip(part["key"].to_pylist(), unit := _unit(_vectors(part["embedding"])), unit @ mine.T):
                    # A few more than asked for: their order is settled by a product that rounds alike everywhere.
                    best = np.argpartition(-near, min(count + 10, len(near) - 1))[:count + 11]
                    out += zip([query] * len(best), keys[best].tolist(), (mine[best] * vector).sum(axis=1).tolist())
        columns = list(zip(*out)) if out else [[]] * 3
        return pa.table({"asked": pa.array(columns[0], pa.int64()), "key": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    met = left.groupBy("list", "row", "ask").cogroup(right.groupBy("list", "row", "ask")).applyInArrow(
        search, "asked BIGINT, key BIGINT, score DOUBLE")
    order = [F.col("score").desc(), F.col("vec_id")]
    near = (met.groupBy("asked", "key").agg(F.max("score").alias("score")).join(distinct.select("key", "ids"), "key")
            .select("asked", "score", F.explode("ids").alias("vec_id"))
            .withColumn("nth", F.row_number().over(Window.partitionBy("asked").orderBy(*order)))
            .where(F.col("nth") <= count + 1))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return (queries.join(near, queries.key == near.asked).where("vec_id <> query_id")
            .select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= count))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest rows of every embedding whose id is divisible by 50."""
    return nearest_neighbours(corpus.load(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
