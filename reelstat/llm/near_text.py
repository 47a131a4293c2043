"""Near-duplicate documents: dart signatures find candidates, exact shingle counts decide, links form classes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.components import components, saved
from reelstat.llm.dart_minhash import band_keys, multiset, shingles, signatures, weighted_elements
from reelstat.llm.words import groups, mix, powers, word_hashes

BANDS, BAND_ROWS = 24, 6
"""Two texts of similarity 0.8 share a band with a chance of 0.999."""
SMALL_BUCKET, BLOCK_BYTES = 8, 1 << 20


def _word_sequence_keys(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One hash per text that is equal for texts of the same words in the same order."""
    counts = np.diff(offsets)
    place = np.arange(len(words)) - np.repeat(offsets[:-1], counts)
    sums = np.append(np.uint64(0), np.cumsum(mix(words ^ powers(int(counts.max(initial=0)))[place]), dtype=np.uint64))
    return mix(sums[offsets[1:]] - sums[offsets[:-1]] + counts.astype(np.uint64))


def fingerprints(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``text_key`` (hash of the exact text), ``node`` (hash of its words) and ``bands``.

    Texts without words are told apart by their characters and have no bands.
    NULL texts are left out.
    """
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).to_pylist()
            for part in groups(texts):
                hashes, offsets = word_hashes(texts[part])
                rows = batch.slice(part.start, part.stop - part.start)
                found, text = shingles(hashes[0], offsets)
                keys = band_keys(signatures(*weighted_elements(found, text), len(rows), BANDS * BAND_ROWS), BAND_ROWS)
                sizes = np.where(np.diff(offsets) > 0, BANDS, 0)
                exact = rows.column(1).to_numpy()
                nodes = np.where(sizes > 0, _word_sequence_keys(hashes[0], offsets).view(np.int64), exact)
                bands = pa.ListArray.from_arrays(pa.array(np.append(0, sizes.cumsum()).astype(np.int32)), pa.array(keys[sizes > 0].ravel()))
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(nodes), bands], names=["doc_id", "text_key", "node", "bands"])

    return (docs.where("text IS NOT NULL").select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
            .mapInArrow(prints, "doc_id long, text_key long, node long, bands array<long>"))


def _shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The full shingle multiset of one text per wanted node."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in groups(texts):
                hashes, offsets = word_hashes(texts[part])
                found, text = shingles(hashes[0], offsets)
                ends = np.searchsorted(text, np.arange(part.stop - part.start + 1))
                packed = [multiset(found[a:b]).tobytes() for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0)[part.start:part.stop], pa.array(packed, pa.binary())], names=["node", "shingles"])

    one_each = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text").alias("d")
                .join(wanted.alias("w"), (F.col("d.text_key") == F.col("w.text_key")) & F.col("d.doc_id").eqNullSafe(F.col("w.doc_id"))))
    return one_each.select("node", "text").mapInArrow(sets, "node long, shingles binary")


def _similar(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Keep the pairs (a, b) whose shingle multisets have a Jaccard similarity of at least ``threshold``."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (left, right))
                shared = 0
                if min(len(x), len(y)) >= threshold * max(len(x), len(y)):
                    both = np.sort(np.concatenate([x, y]))
                    shared = int((both[1:] == both[:-1]).sum())
                keep.append(shared >= threshold * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    # Many pairs may share a pivot, b. Its split join goes first, so comparing runs in the even partitions of the second.
    joined = (pairs.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
              .join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a"))
    return joined.select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def _classes(members: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Connect the members of each bucket that are similar; returns each linked ``node`` with its ``root``.

    In a small bucket all pairs are compared. In a larger one each member is
    compared with a pivot drawn at random, then with the bucket's centre: the
    member that most pivots resembled, which in a family of edited copies is
    their original. Members that no chain of links connects with the centre
    are compared with the whole bucket, block by block.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size"))
    sized = saved(members.join(sizes, "bucket"), "near-members")
    small, large = sized.where(F.col("size") <= SMALL_BUCKET), sized.where(F.col("size") > SMALL_BUCKET).drop("size")

    order = F.xxhash64("node", F.pmod("bucket", F.lit(4)))
    drawn = large.groupBy("bucket").agg(F.min_by("node", order).alias("pivot"))
    pairs = (small.alias("x").join(small.alias("y"), "bucket").where("x.node < y.node").select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
             .union(large.join(drawn, "bucket").where("node <> pivot").select("node", "pivot")))
    links = saved(_similar(pairs.distinct(), sets, threshold), "near-links")

    resembled = links.groupBy(F.col("a").alias("node")).agg(F.count("*").alias("n"))
    centres = saved(large.join(resembled, "node", "left").groupBy("bucket")
                    .agg(F.max_by("node", F.struct(F.coalesce("n", F.lit(0)), F.xxhash64("node"))).alias("pivot")), "near-centres")
    central = large.join(centres, "bucket").where("node <> pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct()
    roots = components(links.union(_similar(central, sets, threshold)))

    found = saved(_ties_of_rest(large.join(centres, "bucket"), roots, sets, threshold), "near-ties")
    return roots if found.isEmpty() else components(roots.union(found))


def _ties_of_rest(members: DataFrame, roots: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs of roots to connect, found by comparing each member not connected with its bucket's ``pivot`` with all others.

    Both sides are dealt into blocks of about ``BLOCK_BYTES``, so one task
    holds two blocks at a time however large the bucket is.
    """
    placed = _rooted(_rooted(members, roots, "node"), roots, "pivot").withColumn("apart", F.col("node_root") != F.col("pivot_root"))
    placed = saved(placed.join(sets.select("node", F.length("shingles").alias("bytes")), "node").select("bucket", "node", "node_root", "apart", "bytes"), "near-placed")
    blocks = (placed.groupBy("bucket").agg(F.sum("bytes").alias("all"), F.sum(F.when(F.col("apart"), F.col("bytes"))).alias("rest")).where("rest > 0")
              .select("bucket", *(F.ceil(F.col(side) / BLOCK_BYTES).alias(side) for side in ("all", "rest"))))
    open_buckets = placed.join(blocks, "bucket")

    def dealt(rows: DataFrame, side: str, other: str, query: bool) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        copies = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        return (rows.select("bucket", "node", "node_root", F.lit(query).alias("query"), F.pmod(F.xxhash64("node"), F.col(side)).alias(f"{side}_block"), copies.alias(f"{other}_block")))

    both = dealt(open_buckets.where("apart"), "rest", "all", True).unionByName(dealt(open_buckets, "all", "rest", False))

    def ties(table: pa.Table) -> pa.Table:
        query = table["query"].to_numpy()
        names, root = np.unique(table["node_root"].to_numpy(), return_inverse=True)
        sizes = np.array([len(v.as_buffer()) // 8 for v in table["shingles"]])
        ids = np.unique(np.concatenate([np.frombuffer(v.as_buffer(), np.uint64) for v in table["shingles"]]), return_inverse=True)[1]
        ends = np.cumsum(sizes)
        others, other_sizes, other_ids = root[~query], sizes[~query], ids[np.repeat(~query, sizes)]
        starts, marked, label = np.cumsum(other_sizes) - other_sizes, np.zeros(len(ids), np.int32), np.arange(len(names))
        for i in np.flatnonzero(query):
            own = ids[ends[i] - sizes[i]:ends[i]]
            marked[own] = 1
            shared = np.add.reduceat(marked[other_ids], starts)
            marked[own] = 0
            tied = np.unique(label[np.append(others[shared >= threshold * (sizes[i] + other_sizes - shared)], root[i])])
            if len(tied) > 1:
                label[np.isin(label, tied)] = tied[0]
        moved = names != names[label]
        return pa.table({"a": names[moved], "b": names[label][moved]})

    return both.join(sets, "node").groupBy("bucket", "rest_block", "all_block").applyInArrow(ties, "a long, b long")


def _rooted(df: DataFrame, roots: DataFrame, column: str) -> DataFrame:
    """Add ``<column>_root``: the component of a node, or the node itself if it has no links."""
    named = roots.select(F.col("node").alias(column), F.col("root").alias(f"{column}_root"))
    return df.join(named, column, "left").withColumn(f"{column}_root", F.coalesce(f"{column}_root", column))


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The class of near copies that each document belongs to.

    Two texts are near copies if the multisets of their five-word shingles have
    a Jaccard similarity of at least ``threshold``; classes are what such links
    connect. Case and punctuation don't count. Returns one row per input row:
    ``doc_id``, ``text_key`` (hash of the exact text, NULL for a NULL text),
    ``class_id`` (the smallest id in the class) and ``kept`` (the document that
    stands for the class).

    A NULL text is a class of its own. Texts without words, the empty text
    included, are copies only if equal. Rows that repeat both id and text are
    one document and are kept or dropped together.
    """
    prints = saved(fingerprints(docs), "near-prints")
    bands = prints.select("node", F.explode("bands").alias("bucket"))
    shared = bands.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high").select("bucket")
    members = saved(bands.join(shared, "bucket").select("bucket", "node").distinct(), "near-buckets")
    first = F.min(F.struct("doc_id", "text_key")).alias("first")
    wanted = (prints.join(members.select("node").distinct(), "node", "left_semi").groupBy("node").agg(first).select("node", "first.*"))
    sets = saved(_shingle_sets(docs, wanted).dropDuplicates(["node"]), "near-sets")
    classes = _classes(members, sets, threshold)

    rooted = (prints.groupBy("node").agg(first).join(classes, "node", "left")
              .select("node", "first", F.coalesce("root", "node").alias("root")))
    heads = rooted.groupBy("root").agg(F.min("first").alias("head"))
    placed = saved(rooted.join(heads, "root").select("node", F.col("head.doc_id").alias("class_id"), F.col("head.text_key").alias("head_text")), "near-classes")
    kept = F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("text_key") == F.col("head_text"))
    classed = prints.join(placed, "node").select("doc_id", "text_key", "class_id", kept.alias("kept"))
    return (classed.unionByName(docs.where("text IS NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(True).alias("kept")), allowMissingColumns=True)
            .withColumn("class_id", F.when(F.col("text_key").isNull(), F.col("doc_id")).otherwise(F.col("class_id"))))


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents without all but one of each class of near copies; rows that repeat id and text become one."""
    dropped = near_duplicates(docs, threshold).where("kept").select("doc_id", "text_key").distinct()
    kept = dropped.select(F.col("doc_id").alias("_kept_id"), F.col("text_key").alias("_kept_text"))
    text_key = F.when(F.col("text").isNotNull(), F.xxhash64("text"))
    match = F.col("doc_id").cast("long").eqNullSafe(F.col("_kept_id")) & text_key.eqNullSafe(F.col("_kept_text"))
    return docs.join(kept, match, "left_semi").withColumn("_text_key", text_key).dropDuplicates(["doc_id", "_text_key"]).drop("_text_key")
