"""Exact top-k inner-product search by best-first descent of metric trees.

Vectors of whole numbers get one more coordinate that gives all the same
length, so the largest inner product is the smallest distance. A tree's nodes
store their centre, the radius that covers everything below them and the
distance to their parent's centre. By the triangle inequality these rule out
most nodes and vectors whose distance would otherwise be computed.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from reelstat.session import scratch_path

CHUNK, FANOUT, LEAF = 8192, 12, 1024
PIVOTS = 1024
"""Most regions into which the vectors are dealt; their pivots and radii are the top node, which every task gets."""


def farthest(length: float, least: float | None) -> float:
    """The largest distance at which a vector can have a score of ``least``, with room for rounding."""
    return np.inf if least is None else np.sqrt(max(0.0, length - 2 * least)) * (1 + 1e-9) + 1e-3


class MetricTree:
    """A tree over at most a chunk of vectors; pages hold either child nodes or vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 5):
        squares = (vectors * vectors).sum(axis=1)
        self.reach = float(squares.max(initial=0))
        lifted = np.column_stack([vectors, np.sqrt(self.reach - squares)])
        self.ids, self.vectors, self.pages = ids, vectors, []
        centre = lifted.mean(axis=0) if len(ids) else np.zeros(vectors.shape[1] + 1)
        self.centre = centre
        self.radius = float(np.sqrt(((lifted - centre) ** 2).sum(axis=1)).max(initial=0))
        self._build(lifted, np.arange(len(ids)), centre, np.random.default_rng(seed))

    def _build(self, lifted: np.ndarray, rows: np.ndarray, centre: np.ndarray, rng: np.random.Generator) -> int:
        """Add the page of ``rows`` and those below it; return its number."""
        number = len(self.pages)
        self.pages.append(None)
        if len(rows) > LEAF:
            pivots = lifted[rng.choice(rows, FANOUT, replace=False)]
            nearest = (((pivots * pivots).sum(axis=1)) - 2 * lifted[rows] @ pivots.T).argmin(axis=1)
            parts = [rows[nearest == k] for k in np.unique(nearest)]
            if len(parts) > 1:
                centres = np.stack([lifted[p].mean(axis=0) for p in parts])
                radii = np.array([np.sqrt(((lifted[p] - c) ** 2).sum(axis=1)).max() for p, c in zip(parts, centres)])
                to_parent = np.sqrt(((centres - centre) ** 2).sum(axis=1))
                children = np.array([self._build(lifted, p, c, rng) for p, c in zip(parts, centres)])
                self.pages[number] = (False, children, centres, radii, to_parent)
                return number
        to_parent = np.sqrt(((lifted[rows] - centre) ** 2).sum(axis=1))
        order = np.argsort(to_parent, kind="stable")
        self.pages[number] = (True, rows[order], self.vectors[rows[order]], None, to_parent[order])
        return number

    def search(self, query: np.ndarray, k: int, not_id: int | None, least: float | None = None) -> list[tuple[int, int]]:
        """The k best (score, id) by score, then smaller id, without the vector ``not_id``.

        Given ``least``, vectors with a lower score may be missing.
        """
        length = float(query @ query) + self.reach
        lifted = np.append(query, 0.0)
        cut = -np.inf if least is None else least
        best_scores, best_ids, limit = np.zeros(0), np.zeros(0, np.int64), farthest(length, least)
        start = float(np.sqrt(((lifted - self.centre) ** 2).sum()))
        queue = [(max(0.0, start - self.radius), 0, start)]
        while queue:
            bound, page, distance = heappop(queue)
            if bound > limit:
                break
            leaf, members, vectors, radii, to_parent = self.pages[page]
            if leaf:
                low, high = np.searchsorted(to_parent, (distance - limit, distance + limit)) if limit < np.inf else (0, len(members))
                scores = vectors[low:high] @ query
                good = np.flatnonzero(scores >= cut)
                if not len(good):
                    continue
                scores, ids = np.append(best_scores, scores[good]), np.append(best_ids, self.ids[members[low + good]])
                allowed = np.ones(len(ids), bool) if not_id is None else ids != not_id
                scores, ids = scores[allowed], ids[allowed]
                if len(scores) > k:
                    close = scores >= np.partition(scores, -k)[-k]
                    scores, ids = scores[close], ids[close]
                order = np.lexsort((ids, -scores))[:k]
                best_scores, best_ids = scores[order], ids[order]
                if len(order) == k:
                    cut = max(cut, best_scores[-1])
                    limit = min(limit, farthest(length, cut))
            else:
                may = np.abs(distance - to_parent) - radii <= limit
                away = np.sqrt(((vectors[may] - lifted) ** 2).sum(axis=1))
                for child, d, r in zip(members[may].tolist(), away.tolist(), radii[may].tolist()):
                    if d - r <= limit:
                        heappush(queue, (max(0.0, d - r), child, d))
        return list(zip(best_scores.astype(np.int64).tolist(), best_ids.tolist()))


def whole_numbers(column: pa.Array, width: int, scale: int) -> np.ndarray:
    """floor(scale * x) of each component, as exact doubles; shorter vectors end in zeros."""
    out = np.zeros((len(column), width))
    for i, vector in enumerate(column.to_pylist()):
        out[i, :len(vector)] = np.floor(scale * np.array(vector, np.float64))
    return out


def lift(vectors: np.ndarray, reach: float) -> np.ndarray:
    """Add the coordinate that gives every vector a squared length of ``reach``."""
    return np.column_stack([vectors, np.sqrt(np.maximum(0.0, reach - (vectors * vectors).sum(axis=1)))])


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squares = (left * left).sum(axis=1)[:, None] + (right * right).sum(axis=1) - 2 * left @ right.T
    return np.sqrt(np.maximum(0.0, squares))


def searchable(vector: str = "embedding") -> Column:
    """True for a vector without NULL or non-finite components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def top_inner_products(vectors: DataFrame, queries: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """For each row that ``queries`` selects, the k other rows with the largest inner product of ``floor(scale * x)``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go
    to the smaller id. A row is never its own answer, nor is another row of the
    same id. Vectors that ``searchable`` rejects take no part. The result is
    exact while scores stay below 2**53.

    Each vector belongs to the region of its nearest pivot, and each region has
    one or more trees of bounded size. A query first searches its own region.
    Its k-th best score then rules out the regions that lie too far away, and
    the query travels to the trees of the others. Trees never move. A repeated
    row asks once, but counts as often as it occurs among the answers; an empty
    vector scores 0 with every other.
    """
    spark = vectors.sparkSession
    rows = vectors.where(searchable() & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long"), "embedding", F.coalesce(queries, F.lit(False)).alias("asks"))
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(F.floor(x.cast("double") * scale), F.lit(2)))
    count, width, reach = rows.agg(F.count("*"), F.max(F.size("embedding")), F.max(square)).first()
    width, reach = width or 0, reach or 0.0
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(PIVOTS, -(-count // CHUNK) or 1)).select("embedding").toArrow()
    pivots = lift(whole_numbers(chosen.column(0).combine_chunks(), width, scale), reach)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = distances(lift(whole_numbers(batch.column("embedding"), width, scale), reach), pivots)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(away.argmin(axis=1), pa.int32()), pa.array(away.min(axis=1))],
                                             names=[*batch.schema.names, "region", "away"])

    def plant(table: pa.Table) -> pa.Table:
        tree = MetricTree(table.column("vec_id").to_numpy(), whole_numbers(table.column("embedding").combine_chunks(), width, scale))
        return pa.table({"chunk": table.column("chunk")[:1], "tree": pa.array([pickle.dumps(tree)], pa.binary())})

    placed_path, trees_path, near_path = (scratch_path(spark, name) for name in ("placed-vectors", "metric-trees", "nearest-in-region"))
    kind = spark.createDataFrame([], "vec_id long, embedding array<double>, asks boolean, region int, away double").schema
    rows.withColumn("embedding", F.col("embedding").cast("array<double>")).mapInArrow(place, kind).write.parquet(placed_path)
    placed = spark.read.schema(kind).parquet(placed_path)
    sizes = placed.groupBy("region").agg(F.count("*").alias("n"), F.max("away").alias("radius")).orderBy("region").collect()
    if not sizes:
        return placed.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.col("vec_id").alias("score"))
    radii, regions, chunks = np.full(len(pivots), -np.inf), [], 0
    for region, n, radius in sizes:
        radii[region] = radius
        regions.append((region, chunks, -(-n // CHUNK)))
        chunks += regions[-1][2]
    regions = F.broadcast(spark.createDataFrame(regions, "region int, first int, lots int"))
    (placed.join(regions, "region").withColumn("chunk", (F.col("first") + F.pmod(F.xxhash64("vec_id", "embedding"), F.col("lots"))).cast("int"))
     .groupBy("chunk").applyInArrow(plant, "chunk int, tree binary").write.parquet(trees_path))

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = None
        for batch in batches:
            if tree is None:
                tree, batch = pickle.loads(batch.column("tree")[0].as_py()), batch.slice(1)
            ids, least = batch.column("vec_id").to_pylist(), batch.column("least").to_pylist()
            wanted = whole_numbers(batch.column("embedding"), width, scale)
            found = [(i, vec, score) for i, q, low in zip(ids, wanted, least) for score, vec in tree.search(q, k, i, low)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)] if found else [pa.array([], pa.int64())] * 3, names=["query_id", "vec_id", "score"])

    def visit(asked: DataFrame) -> DataFrame:
        """Send queries to all trees of their ``region``; each task holds one tree, which comes first."""
        sent = (asked.join(regions, "region").select(F.explode(F.sequence("first", F.col("first") + F.col("lots") - 1)).alias("chunk"), "vec_id", "embedding", "least"))
        return (spark.read.parquet(trees_path).unionByName(sent, allowMissingColumns=True).repartitionById(chunks, "chunk")
                .sortWithinPartitions(F.col("tree").isNull()).mapInArrow(descend, "query_id long, vec_id long, score long"))

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The regions, apart from its own, that a query's k-th best score doesn't rule out."""
        for batch in batches:
            wanted = whole_numbers(batch.column("embedding"), width, scale)
            gaps = distances(np.column_stack([wanted, np.zeros(len(wanted))]), pivots) - radii
            limits = [farthest(q @ q + reach, low) for q, low in zip(wanted, batch.column("least").to_pylist())]
            open_to = gaps <= np.array(limits)[:, None] + 1e-3
            open_to[:, np.isinf(radii)] = False
            open_to[np.arange(len(wanted)), batch.column("region").to_numpy()] = False
            row, region = np.nonzero(open_to)
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(row)) for c in ("vec_id", "embedding", "least")), pa.array(region, pa.int32())],
                                             names=["vec_id", "embedding", "least", "region"])

    best = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def ranked(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    asked = placed.where("asks").dropDuplicates(["vec_id", "embedding"]).select("vec_id", "embedding", "region")
    ranked(visit(asked.withColumn("least", F.lit(None).cast("long")))).write.parquet(near_path)
    near = spark.read.parquet(near_path)
    known = near.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
    further = asked.join(known, "vec_id", "left").mapInArrow(others, "vec_id long, embedding array<double>, least long, region int")
    return ranked(near.drop("rank").union(visit(further)))
