"""Vector search, vector near-duplicates and web archives over small made-up rows, against brute force."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstat.llm import metric_tree, near_vectors, warc
from reelstat.session import scratch_path

ODD = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [None] + [1.0] * 15]


def vectors(spark, size=700):
    rng = np.random.default_rng(8)
    values = rng.normal(size=(size, 16))
    values[100:140] = values[100] + rng.normal(size=(40, 16)) * 0.03
    values[200:230] = values[200]
    values = (values / np.linalg.norm(values, axis=1, keepdims=True)).astype(np.float32).astype(float)
    rows = [(i, v.tolist(), None if i % 31 == 0 else i % 2, "mine") for i, v in enumerate(values)]
    rows += [(size + i, v, 1, "mine") for i, v in enumerate(ODD)]
    return values, spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, node string")


@pytest.mark.parametrize("chunk", [64, 8192])
def test_search_matches_brute_force(spark, monkeypatch, chunk):
    monkeypatch.setattr(metric_tree, "CHUNK", chunk)
    values, table = vectors(spark)
    whole = np.floor(256 * values).astype(int)
    found = metric_tree.top_inner_products(table, F.col("vec_id") % 50 == 0).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
    zeros = [(700 + i, np.zeros(16, int)) for i in (1, 2)]
    rows = [*enumerate(whole), *zeros]
    for q, v in rows:
        if q % 50 == 0:
            best = sorted(((-int(v @ w), i) for i, w in rows if i != q))[:5]
            assert got[q] == [(-s, i) for s, i in best]
    assert metric_tree.top_inner_products(table.where("false"), F.lit(True)).count() == 0


def test_answers_from_distant_regions(spark, monkeypatch):
    """Three distant groups of vectors, each with several trees, and a repeated row that asks once."""
    rng = np.random.default_rng(1)
    values = np.repeat(np.eye(3, 8), 100, axis=0) + rng.normal(size=(300, 8)) * 0.01
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, embedding array<double>")
    monkeypatch.setattr(metric_tree, "CHUNK", 30)
    found = metric_tree.top_inner_products(table.union(table.where("vec_id = 10")), F.col("vec_id") % 10 == 0).collect()
    assert len(found) == 150 and all(r["query_id"] // 100 == r["vec_id"] // 100 for r in found)


def test_vector_links_match_brute_force(spark):
    values, table = vectors(spark)
    rows = {r["vec_id"]: r for r in near_vectors.near_duplicate_vectors(table).collect()}
    labels = np.array([-1 - i if i % 31 == 0 else i % 2 for i in range(700)])
    units = values / np.linalg.norm(values, axis=1, keepdims=True)
    near = (units @ units.T >= 0.98) & (labels[:, None] == labels) & ~np.eye(700, dtype=bool)
    root = np.arange(700)
    for _ in range(50):
        root = np.minimum(root, np.where(near, root, 700).min(axis=1))
    got = np.array([rows[i]["n_links"] for i in range(700)])
    assert (got <= near.sum(axis=1)).all() and got.sum() >= 0.97 * near.sum()
    assert [rows[i]["component_id"] for i in range(700)] == root.tolist()
    assert all(rows[700 + i]["n_links"] == 0 and rows[700 + i]["kept"] for i in range(len(ODD)))
    assert near_vectors.near_duplicate_vectors(table.where("false")).count() == 0


@pytest.mark.parametrize("size", [16, 21, 40, 50, 64])
def test_close_vectors_share_a_band_at_any_length(size):
    rng = np.random.default_rng(4)
    first, across = rng.normal(size=(2, 40_000, size))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    across -= (across * first).sum(axis=1, keepdims=True) * first
    second = 0.98 * first + np.sqrt(1 - 0.98 ** 2) * across / np.linalg.norm(across, axis=1, keepdims=True)
    turns = near_vectors.rotations(size)
    apart = (near_vectors.band_keys(near_vectors.sign_bits(first, turns), size) != near_vectors.band_keys(near_vectors.sign_bits(second, turns), size)).all(axis=1)
    assert apart.mean() < 0.0015


@pytest.mark.parametrize("size", [16, 64, 300])
def test_codes_keep_close_pairs_and_rule_out_others(size):
    rng = np.random.default_rng(6)
    first, across = rng.normal(size=(2, 2000, size))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    across -= (across * first).sum(axis=1, keepdims=True) * first
    second = 0.98 * first + np.sqrt(1 - 0.98 ** 2) * across / np.linalg.norm(across, axis=1, keepdims=True)
    turn = near_vectors.rotations(size)[0]
    likely = near_vectors.likely_pairs(near_vectors.coarse(first @ turn), second @ turn > 0, near_vectors.corrections(second @ turn), 0.98)
    assert np.diag(likely).mean() >= 0.999
    assert (likely.sum() - np.diag(likely).sum()) / 2000 ** 2 < 0.01


def test_archives_hold_each_payload_once(spark):
    """Pages made up for the test: copies, short pages, line breaks in a URL, an empty and a missing page."""
    html = ["a" * 200, "é" * 60, "a" * 200, "short", "short", "", None, "a" * 200, "line\r\n\r\nbreak" * 20]
    pages = spark.createDataFrame([(i, f"http://x/{i} \r\n", h, "mine") for i, h in enumerate(html)], "page_id long, url string, html string, digest string")
    folder = scratch_path(spark, "archive-test")
    rows = {r["page_id"]: r for r in warc.read_packages(warc.write_packages(pages, folder)).collect()}
    assert len(rows) == len(html)
    for i, text in enumerate(html):
        payload, revisit = (text or "").encode(), i in (2, 7)
        assert (rows[i]["payload_bytes"], rows[i]["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (rows[i]["record_type"], rows[i]["refers_to"]) == (("revisit", 0) if revisit else ("response", None))
        assert bytes(rows[i]["payload"]) == (b"" if revisit else payload)
    assert warc.read_packages(warc.write_packages(pages.where("false"), folder)).count() == 0


def test_archives_are_read_by_several_tasks(spark):
    pages = spark.createDataFrame([(i, "u", "x" * 50) for i in range(20)], "page_id long, url string, html string")
    packages = [warc.write_packages(pages.where(f"page_id % 4 = {k}"), scratch_path(spark, "page-test")) for k in range(4)]
    found = warc.read_packages(packages[0].union(packages[1]).union(packages[2]).union(packages[3]))
    assert found.rdd.getNumPartitions() >= 4 and sorted(r.page_id for r in found.collect()) == list(range(20))


@pytest.mark.parametrize("scheme", ["s3a", "s3n", "s3"])
def test_names_of_s3_stores(scheme):
    assert warc.open_store(f"{scheme}://bucket/a/b?region=us-east-1")[1] == "bucket/a/b"
