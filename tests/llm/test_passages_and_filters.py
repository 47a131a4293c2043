"""Test passages, repeated words and filter interactions over small invented texts, against brute force and SQL."""

import os
import random
import re
import tempfile

import duckdb
import pytest

from reelstat.llm import benchmark_leaks, filter_audit, word_runs

DOCS = "doc_id long, text string, source string, items string, runs string, part string"
ODD_TEXTS = [None, "", " \t\n", "!!! ***", "one", "a\x0bb\x1cc a", "Ünï 字 don't 12ab", "ha " * 50_000, "HA ha " * 7, "x y z"]


def table(spark, texts, start=0):
    """Documents with extra columns whose names clash with those of results."""
    return spark.createDataFrame([(start + i, t, None if i % 5 == 0 else f"s{i % 3}", "mine", "mine", "mine") for i, t in enumerate(texts)], DOCS)


def items_table(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "item_id long, text string")


def invented(rng, words, length):
    return " ".join(rng.choice(words) for _ in range(length))


def words_of(text):
    plain = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", plain)


def expected_hits(text, items):
    words, hit, found = words_of(text), set(), set()
    for name, item in enumerate(items):
        test = words_of(item)
        size = min(10, len(test))
        windows = {tuple(test[i:i + size]) for i in range(len(test) - size + 1)} if size else set()
        for i in range(len(words) - size + 1 if windows else 0):
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(name))
    return len(words), hit, found


@pytest.mark.parametrize("part_chars", [benchmark_leaks.PART_CHARS, 400])
def test_test_passages_match_brute_force(spark, part_chars):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(30)] + ["É", "字", "Ab"]
    items = [invented(rng, vocabulary, n) for n in (10, 25, 60, 12, 3, 1)] + [None, "", "?!"]
    items.append(items[1].upper())
    texts = [*ODD_TEXTS, items[0], items[2] * 2, *(invented(rng, vocabulary, 40) + ", " + items[k % 4] + ". " + invented(rng, vocabulary, 5) for k in range(12))]
    found = benchmark_leaks.find_test_passages(table(spark, [*texts, texts[-1]]), items_table(spark, items), part_chars=part_chars)
    rows = sorted(found.collect())
    cut = {r["doc_id"]: r["text"] for r in benchmark_leaks.cut_test_passages(found).collect()}
    assert len(rows) == len(texts) + 1 and rows[0]["runs"] == "mine"
    for row in rows:
        n_words, hit, names = expected_hits(row["text"], items)
        assert (row["n_words"], set(row["items"])) == (n_words, names)
        assert [i for s in row["spans"] for i in range(s["start"], s["end"])] == sorted(hit)
        assert words_of(cut[row["doc_id"]]) == [w for i, w in enumerate(words_of(row["text"])) if i not in hit]
        assert hit or cut[row["doc_id"]] == row["text"]


def test_no_items_and_no_documents(spark):
    assert benchmark_leaks.find_test_passages(table(spark, []), items_table(spark, ["a b"])).count() == 0
    rows = benchmark_leaks.find_test_passages(table(spark, ["a b"]), items_table(spark, [])).collect()
    assert [(r["n_words"], r["spans"], r["items"]) for r in rows] == [(2, [], [])]


def expected_runs(words):
    """Every run, by comparing all words at each distance."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            if not same and start is not None:
                if i + period - start >= max(6, 4 * period):
                    found.setdefault((start, i + period - start), period)
                start = None
    return sorted((s, n, p) for (s, n), p in found.items())


def test_runs_match_brute_force(spark):
    rng = random.Random(9)
    texts = [t for t in ODD_TEXTS if len(t or "") < 1000]
    for _ in range(300):
        letters = "abcde"[:rng.choice([1, 2, 3, 5])]
        again = [rng.choice(letters) for _ in range(rng.randint(1, 9))] * 9
        texts.append(" ".join([*invented(rng, letters, rng.randint(0, 20)).split(), *again[:rng.randint(1, 70)], *invented(rng, letters, 9).split()]))
    rows = word_runs.collapse_runs(table(spark, [*texts, texts[-1]])).collect()
    assert len(rows) == len(texts) + 1 and rows[0]["items"] == "mine"
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "")
        runs = expected_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert sorted(tuple(r) for r in row["runs"]) == runs
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_of_a_long_text_and_of_none(spark):
    row = word_runs.collapse_runs(table(spark, ["ha " * 300_000 + "end"])).first()
    assert [tuple(r) for r in row["runs"]] == [(0, 300_000, 1)] and row["collapsed"] == "ha end"
    assert word_runs.collapse_runs(table(spark, [])).count() == 0


def test_filter_interactions_match_sql(spark):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(200)]
    texts = [*ODD_TEXTS, *(invented(rng, vocabulary[:rng.choice([20, 200])], rng.choice([20, 60])) + rng.choice(["", " #", " LOUD" * 9]) for _ in range(60))]
    docs = table(spark, [*texts, *texts[5:30]]).union(table(spark, ["", "twice"])).union(table(spark, ["", "twice"]))
    labels = spark.createDataFrame([(i, i % 2, None if i % 3 else 1) for i in range(0, 90, 2)] + [(1, None, None)], "doc_id long, quality int, toxic int")
    folder = tempfile.mkdtemp(prefix="filter-audit-")
    with duckdb.connect() as db:
        for name, df in (("documents", docs), ("labels", labels)):
            df.write.parquet(os.path.join(folder, name))
            db.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}/*.parquet'")
        expected = db.sql(filter_audit.FILTER_AUDIT_SQL)
        found = filter_audit.audit_text_filters(docs, labels).select(*expected.columns).collect()
        assert sorted(map(tuple, found)) == sorted(expected.fetchall())
    assert len(found) == 600 * 4
    assert filter_audit.audit_text_filters(docs.limit(0), labels).count() == 0
