"""Near-duplicate vectors: binary codes of random rotations find and judge candidates, exact cosines decide."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.llm.components import components
from reelstat.session import scratch_path

BANDS, BAND_BITS = 26, 21
"""At most 26 bands of 21 sign bits: vectors with a cosine of 0.98 share one with a chance of 0.999."""
TILE = 1000
"""Most vectors on either side of one comparison."""


def bands_each(size: int) -> int:
    """How many bands one rotation gives without using a bit twice, three at most."""
    return min(3, max(1, size // BAND_BITS))


@lru_cache(maxsize=4)
def rotations(size: int, seed: int = 23) -> np.ndarray:
    """Random orthogonal matrices, the same on every machine; more of them for short vectors, which have fewer bits each."""
    rng = np.random.default_rng(seed)
    return np.stack([np.linalg.qr(rng.normal(size=(size, size)))[0] for _ in range(BANDS // bands_each(size))]).astype(np.float32)


def sign_bits(units: np.ndarray, turns: np.ndarray) -> np.ndarray:
    """The signs of every vector under each rotation: one row per vector, with the rotations side by side."""
    return np.concatenate([units @ turn > 0 for turn in turns], axis=1)


def band_keys(bits: np.ndarray, size: int) -> np.ndarray:
    """One key per vector and band, made of consecutive sign bits of one rotation."""
    keys, each = [], bands_each(size)
    for r in range(bits.shape[1] // size):
        for b in range(each):
            part = bits[:, r * size:(r + 1) * size][:, b * BAND_BITS:(b + 1) * BAND_BITS].astype(np.int64)
            keys.append(part @ (1 << np.arange(part.shape[1], dtype=np.int64)) + ((r * each + b) << BAND_BITS))
    return np.stack(keys, axis=1)


def corrections(turned: np.ndarray) -> np.ndarray:
    """Inner product of each rotated vector with its own code, the signs scaled to length 1."""
    return np.abs(turned).sum(axis=1) / np.float32(np.sqrt(turned.shape[1]))


def coarse(turned: np.ndarray) -> np.ndarray:
    """Rotated vectors with components rounded to 8 bits; their lengths are lost."""
    return np.rint(turned * (127 / np.abs(turned).max(axis=1, keepdims=True))).astype(np.int8)


def likely_pairs(left: np.ndarray, right: np.ndarray, correction: np.ndarray, threshold: float, certainty: float = 4.0) -> np.ndarray:
    """Which pairs may reach ``threshold``, by the ``coarse`` vectors of ``left`` and the sign bits of ``right`` under the same rotation.

    A code's inner product with a vector, divided by the code's inner product
    with its own vector (the correction), is an unbiased estimate. Its
    error is at most ``certainty`` standard deviations, with near certainty;
    what rounding to 8 bits can add at most is allowed for as well.
    """
    size = left.shape[1]
    lengths = np.linalg.norm(left.astype(np.float32), axis=1, keepdims=True)
    codes = np.where(right, np.float32(1), np.float32(-1)) / np.float32(np.sqrt(size))
    estimate = (left / lengths) @ codes.T / correction
    across = np.sqrt(np.maximum(0, 1 - threshold ** 2))
    bound = certainty * across * np.sqrt(np.maximum(0, 1 - correction ** 2)) / correction / np.sqrt(max(1, size - 1))
    return estimate >= threshold - bound - np.sqrt(size) / lengths / correction - 1e-4


def usable(vector: str = "embedding") -> Column:
    """True for a vector without NULL or non-finite components and with a length above zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _units(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Code every vector once: all sign bits, and for the first rotation the correction and the coarse vector."""
    for batch in batches:
        lengths = pc.list_value_length(batch.column(2)).to_numpy()
        for size in np.unique(lengths).tolist():
            part = batch.filter(pa.array(lengths == size))
            units, turns = _units(part.column(2)).astype(np.float32), rotations(size)
            bits, turned = sign_bits(units, turns), units @ turns[0]
            yield pa.RecordBatch.from_pydict({
                "node": part.column(0), "side": part.column(1), "size": pa.array([size] * len(part), pa.int32()),
                "signs": pa.array([row.tobytes() for row in np.packbits(bits, axis=1)], pa.binary()), "correction": pa.array(corrections(turned)),
                "coarse": pa.array([row.tobytes() for row in coarse(turned)], pa.binary()), "keys": pa.array(list(band_keys(bits, size)))})


def _rows_of_bytes(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _sides(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Places of the two lots that meet in a tile; a lot that meets itself stands on both sides."""
    lot, low, high = (table.column(n).to_numpy() for n in ("lot", "low", "high"))
    return np.flatnonzero(lot == low), np.flatnonzero(lot == high)


def _new_here(table: pa.Table, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sign bits of a tile, and its pairs of different vectors that share no earlier band: a pair counts in its first band only."""
    nodes, size = table.column("node").to_numpy(), table.column("size")[0].as_py()
    packed = _rows_of_bytes(table.column("signs"), np.uint8)
    bits = np.unpackbits(packed, axis=1, count=BANDS // bands_each(size) * size)
    keys, new = band_keys(bits, size), nodes[first][:, None] != nodes[second]
    for b in range(table.column("band")[0].as_py()):
        new &= keys[first, b][:, None] != keys[second, b]
    return bits, new


def _tile_candidates(threshold: float) -> Callable[[pa.Table], pa.Table]:
    """The vectors of a tile that need an exact comparison there, judged by their codes."""
    def candidates(table: pa.Table) -> pa.Table:
        first, second = _sides(table)
        bits, near = _new_here(table, first, second)
        rounded = _rows_of_bytes(table.column("coarse"), np.int8)
        near &= likely_pairs(rounded[first], bits[second, :rounded.shape[1]], table.column("correction").to_numpy()[second], threshold)
        chosen = np.zeros(len(table), bool)
        chosen[first[near.any(axis=1)]] = True
        chosen[second[near.any(axis=0)]] = True
        return table.select(["node", "band", "bucket", "lot", "low", "high", "size", "signs"]).filter(pa.array(chosen))

    return candidates


def _tile_links(threshold: float) -> Callable[[pa.Table], pa.Table]:
    """Count the links of a tile by exact cosines, and name the smallest vector that each one reaches inside the tile."""
    def links(table: pa.Table) -> pa.Table:
        nodes, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
        units = _units(table.column("embedding").combine_chunks())
        first, second = _sides(table)
        near = _new_here(table, first, second)[1] & (units[first] @ units[second].T >= threshold)
        linked = np.zeros(len(nodes), np.int64)
        linked[first] += near @ copies[second]
        if table.column("low")[0] != table.column("high")[0]:
            linked[second] += copies[first] @ near
        roots = nodes.copy()
        before = None
        while near.any() and (before is None or (roots != before).any()):
            before = roots.copy()
            far = np.iinfo(np.int64).max
            roots[first] = np.minimum(roots[first], np.where(near, roots[second], far).min(axis=1))
            roots[second] = np.minimum(roots[second], np.where(near, roots[first][:, None], far).min(axis=0))
        return pa.table({"node": nodes, "links": linked, "root": roots}).filter(pa.array(linked > 0))

    return links


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``threshold``.

    Returns per row: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id reachable by links) and ``kept`` (whether the
    row has that id). Vectors without a label, and those that ``usable``
    rejects, link with nothing. Vectors of different lengths never meet.

    Equal vectors are counted once with their number of copies, and coded once.
    Codes that share a band are compared in tiles of bounded size, so a large
    group of near copies spreads over many tasks. Whole vectors travel only to
    tiles where their code leaves a link possible; each tile returns counts and
    one link per vector, never its pairs.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), "label", "embedding").withColumn(
        "node", F.when(F.col("label").isNotNull() & usable(), F.xxhash64("label", "embedding")))
    path = scratch_path(spark, "vector-nodes")
    (rows.where("node IS NOT NULL").groupBy("node", "label", "embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
     .write.parquet(path))
    nodes = spark.read.parquet(path)

    codes_path = scratch_path(spark, "vector-codes")
    (nodes.select("node", F.xxhash64("label").alias("side"), "embedding")
     .mapInArrow(_coded, "node long, side long, size int, signs binary, correction float, coarse binary, keys array<long>").write.parquet(codes_path))
    codes = spark.read.parquet(codes_path)
    bands = (codes.select("node", "side", "size", F.posexplode("keys").alias("band", "key"))
             .select("node", "band", F.xxhash64("side", "size", "key").alias("bucket")))
    shared = bands.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1").withColumn("lots", F.ceil(F.col("members") / TILE).cast("int"))
    lot = F.pmod(F.xxhash64("node", "bucket"), F.col("lots")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("lots") - 1))
    tiles = (bands.join(shared, "bucket").withColumn("lot", lot).withColumn("other", other)
             .select("node", "band", "bucket", "lot", F.least("lot", "other").alias("low"), F.greatest("lot", "other").alias("high"))
             .join(codes.select("node", "size", "signs", "correction", "coarse"), "node"))
    unsure = tiles.groupBy("bucket", "low", "high").applyInArrow(
        _tile_candidates(threshold), "node long, band int, bucket long, lot int, low int, high int, size int, signs binary")
    found_path = scratch_path(spark, "vector-links")
    (unsure.join(nodes.select("node", "embedding", "copies"), "node").groupBy("bucket", "low", "high")
     .applyInArrow(_tile_links(threshold), "node long, links long, root long").write.parquet(found_path))
    found = spark.read.parquet(found_path)

    classes = components(found.where("node <> root").select("node", "root"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    placed = (nodes.select("node", "copies", "first_id").join(links, "node", "left").join(classes, "node", "left")
              .select("node", "first_id", F.coalesce("root", "node").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    heads = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    final_path = scratch_path(spark, "vector-classes")
    placed.join(heads, "root").select("node", "n_links", "component_id").write.parquet(final_path)
    return (rows.select("vec_id", "node").join(spark.read.parquet(final_path), "node", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
