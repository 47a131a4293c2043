"""Corpus operators over small invented texts, against brute force, exact round trips and held-out rows."""

import hashlib
import os
import tracemalloc
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelstat.llm import bpe, mixing, near_text, quality, shards, token_codec, token_files, toxicity
from reelstat.llm.dart_minhash import signatures
from reelstat.llm.labelled import Training, labelled_parts, read_texts
from reelstat.llm.words import word_hashes
from reelstat.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, ids string, label string"
WORDS = [f"w{i}" for i in range(400)]
ODD_TEXTS = [None, "", " ", "!!! ***", "one", "one two three", "a  b\n\n c  d    e", "x \x1c y", "Ünï 字 don't 12ab", " " * 30_000 + "end", "long " * 60_000]


def table(spark, texts, start=0):
    """Documents with two extra columns whose names clash with those of results."""
    rows = [(start + i, t, "en", None if i % 7 == 0 else f"s{i % 3}", len(t or ""), "mine", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def sentence(seed, length=60):
    return [WORDS[i] for i in np.random.default_rng(seed).integers(0, len(WORDS), length)]


def test_bpe_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        coder = bpe.encoding(file.read())
    for row in bpe.encode_documents(table(spark, ODD_TEXTS), path, decode=True).collect():
        text = ODD_TEXTS[row["doc_id"]] or ""
        assert bytes(row["decoded"]) == text.encode() and row["n_tokens"] == len(row["ids"]) and row["label"] == "x"
        assert row["ids"] == coder.encode_ordinary(text)
    assert bpe.encode_documents(table(spark, []), path).count() == 0


def test_words_give_the_ids_of_whole_texts(monkeypatch):
    """Texts made up of pieces on which splitting could go wrong, with so small a word table that words are forgotten."""
    monkeypatch.setattr(token_files, "_KNOWN_CHUNKS", 300)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = token_files.ChunkTokenizer(file.read())
    pieces = [" ", "  ", "\n", "\r\n", "\xa0", "\u3000", "\x1c", "\x1f", "\x00", "The", " word", "'s", " été", "\nŒuvre", " ×", "²", "12", ".", ", ", "!?", "日本", "<|endoftext|>", "_"]
    rng = np.random.default_rng(3)
    texts = ["", *("".join(rng.choice(pieces, rng.integers(0, 12))) for _ in range(20_000))]
    found = [ids for i in range(0, len(texts), 500) for ids in tokenizer(texts[i:i + 500])]
    whole = tokenizer.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert found == [np.array(w.ids, "<u4").tobytes() for w in whole]


def test_token_files_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coder, folder = Tokenizer.from_file(path), scratch_path(spark, "token-test")
    token_files.write_token_files(table(spark, ODD_TEXTS), folder, path)
    rows = (token_files.read_token_files(spark, folder).join(token_files.block_starts(spark, folder), ["range", "block"])
            .orderBy("doc_id").collect())
    start = 0
    for row, text in zip(rows, ODD_TEXTS, strict=True):
        ids = [*coder.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids and row["block_start"] + row["offset"] == start
        start += len(ids)


@pytest.mark.parametrize("size", [0, 1, 1023, 1025, 300_000])
def test_token_blocks_decode_from_any_place(size):
    rng = np.random.default_rng(size)
    counts = np.append(10 ** 6 // np.arange(1, 900), np.zeros(100, np.int64))
    frequencies, ids = token_codec.FrequencyTable.from_counts(counts), rng.integers(0, 999, size).astype("<u4")
    block = token_codec.encode_block(frequencies, ids, np.array([size]))
    assert token_codec.block_lengths(block).tolist() == [size]
    for first, last in ((0, size), (size // 2, size // 2 + 10), (size - 1, size)):
        assert (token_codec.decode_ids(frequencies, block, max(first, 0), last) == ids[max(first, 0):last]).all()
    if size:
        with pytest.raises(ValueError):
            token_codec.block_lengths(block[:-1] + bytes([block[-1] ^ 1]))


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(3)
    a, b = rng.integers(1, 6, 50), rng.integers(1, 6, 50)
    elements = rng.integers(1, 1 << 40, 50).astype(np.uint64)
    both = signatures(np.repeat([0, 1], 50), np.tile(elements, 2), np.concatenate([a, b]), 2, 4096)
    assert abs((both[0] == both[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


def _classes(texts):
    """Smallest index reachable through texts whose five-word shingle counts have a similarity of 0.8."""
    bags = [Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if (w := (t or "").split()) else None for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, x in enumerate(bags):
            for j, y in enumerate(bags[:i]):
                if x and y and sum((x & y).values()) >= 0.8 * sum((x | y).values()):
                    root[i] = root[j] = min(root[i], root[j])
    return root


def test_near_duplicates_match_brute_force(spark):
    texts = [" ".join(sentence(s)) for s in range(6)]
    for seed in range(14):
        copy = sentence(0)
        copy[5 + 3 * seed] = "edited"
        texts.append(" ".join(copy))
    texts += [texts[1], texts[1], "one two", "one two", "", None]
    docs = table(spark, texts)
    found = {r["doc_id"]: r for r in near_text.near_duplicates(docs).collect()}
    assert [found[i]["class_id"] for i in range(len(texts))] == _classes(texts)
    assert all(found[i]["kept"] == (found[i]["class_id"] == i) for i in found)
    assert near_text.drop_near_duplicates(docs).count() == len(set(_classes(texts)))
    assert near_text.near_duplicates(table(spark, [])).count() == 0


def test_repeated_rows_become_one_document(spark):
    docs = table(spark, [" ".join(sentence(1)), " ".join(sentence(2)), "", None])
    kept = near_text.drop_near_duplicates(docs.union(docs).union(docs.where("doc_id = 1")))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 2, 3]


def test_distant_relatives_are_found_through_their_neighbours(spark, monkeypatch):
    """Each far copy resembles one near copy but not the original, which most others resemble."""
    monkeypatch.setattr(near_text, "BLOCK_BYTES", 20_000)
    rng, original, texts = np.random.default_rng(5), sentence(99, 300), []
    for i in range(40):
        places = rng.choice(59, 9, replace=False) * 5
        for edits in (places[:6], places) if i % 4 == 0 else (places[:6],):
            copy = list(original)
            for place in edits:
                copy[place] = f"edit{i}x{place}"
            texts.append(" ".join(copy))
    texts.append(" ".join(original))
    found = {r["doc_id"]: r["class_id"] for r in near_text.near_duplicates(table(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == _classes(texts) == [0] * len(texts)


def test_mixing_reads_every_document_and_follows_the_limit(spark):
    docs = table(spark, [" ".join(sentence(i, 20)) for i in range(600)]).withColumn("source", F.when(F.col("doc_id") < 400, "big").when(F.col("doc_id") < 550, "mid"))
    reads = mixing.mix_sources(docs, max_repeats=2.0)
    assert reads.select("doc_id").distinct().count() == 600
    share = {r["source"]: r["n"] / k for (r, k) in zip(reads.groupBy("source").agg(F.count("*").alias("n")).orderBy("source").collect(), (50, 400, 150))}
    assert share["big"] == 1 and abs(share[None] - 2.0) < 0.05 and 1 < share["mid"] < 2
    small = mixing.mix_sources(docs, budget=3000.0, max_repeats=None, target_entropy=1.09)
    assert abs(small.count() - 150) <= 4
    assert mixing.mix_sources(table(spark, [])).count() == 0


def test_shards_are_contiguous_and_even(spark):
    texts = [*ODD_TEXTS[:9], *("x" * (i % 50) for i in range(2000))]
    rows = shards.assign_shards(table(spark, texts)).orderBy("doc_id").collect()
    sizes, slots = Counter(), Counter()
    for row, text in zip(rows, texts, strict=True):
        assert row["size"] == len((text or "").encode()) + 1 and row["text_crc32"] == zlib.crc32((text or "").encode())
        assert row["slot"] == slots[row["shard"]]
        slots[row["shard"]] += 1
        sizes[row["shard"]] += row["size"]
    assert [r["shard"] for r in rows] == sorted(r["shard"] for r in rows) and max(sizes.values()) - min(sizes.values()) <= 100
    assert shards.assign_shards(table(spark, [])).count() == 0


@pytest.mark.parametrize("fit, score, column", [(toxicity.fit_toxicity, toxicity.score_toxicity, "toxic"), (quality.fit_quality, quality.score_quality, "quality")])
def test_classifiers_on_held_out_rows(spark, fit, score, column):
    """Invented texts in which one made-up word, repeated, marks label 1."""
    texts = [" ".join(sentence(i, 30) + ["zorgh"] * (3 * (i % 2))) for i in range(600)]
    docs = table(spark, [*texts, "", None])
    labels = spark.createDataFrame([(i, i % 2) for i in range(600)] + [(1, None), (None, 1)], f"doc_id long, {column} int")
    rows = {r["doc_id"]: r for r in score(docs, fit(docs, labels)).collect()}
    held = [i for i in range(600) if rows[i]["held_out"]]
    assert held == [i for i in range(600) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert np.mean([rows[i]["predicted"] == i % 2 for i in held]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in rows.values()) and rows[600]["score"] == rows[601]["score"]
    nothing = score(docs, fit(docs, labels.where("false")))
    assert nothing.where("score IS NULL").count() == 0


def test_only_labelled_texts_travel_and_only_once(spark):
    """Texts of random digits, some of them with a repeated id or several labels; every pair of text and label is learned from."""
    ids = [i for i in range(1500) if zlib.crc32(str(i).encode()) % 5]
    docs = [(i, np.random.default_rng(i).bytes(1000).hex()) for i in [*range(1500), *ids[:50]]] + [(ids[60], None), (None, "no id")]
    labels = [(i, i % 2) for i in [*ids[:400], *ids[:30]]] + [(ids[40], 1), (ids[700], None), (ids[701], 7), (None, 1)]
    folders = [Path(str(d)) for d in spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]

    def shuffled():
        return {file: file.stat().st_size for folder in folders for file in folder.rglob("shuffle_*.data")}

    before = shuffled()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        parts, totals = labelled_parts(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int"), "toxic")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    travelled = sum(size for file, size in shuffled().items() if file not in before)

    def pairs(batches):
        for _, texts, found in read_texts(batches):
            yield pa.RecordBatch.from_pydict({"text": texts, "label": pa.array(found, pa.int32())})

    expected = Counter((text, label) for i, label in labels if i is not None and label in (0, 1) for j, text in docs if i == j and text)
    assert Counter(map(tuple, parts.mapInArrow(pairs, "text string, label int").collect())) == expected
    assert sum(totals.values()) == 431 and 0 < travelled < 1.5 * sum(len(text) for text, _ in expected)


def test_toxicity_learns_from_every_labelled_text(spark):
    """Invented texts; each word of the form mark… stands in just three of 6,000 labelled ones, and all these words are known in the end."""
    ids = [i for i in range(8000) if zlib.crc32(str(i).encode()) % 5][:6000]
    docs = spark.createDataFrame([(i, f"mark{k // 3} plain") for k, i in enumerate(ids)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, k // 3 % 2) for k, i in enumerate(ids)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    hashes, _ = word_hashes([f"mark{k}" for k in range(2000)], toxicity.PREFIXES)
    assert np.isin(toxicity._buckets(hashes), model.known).all()


def test_digests_of_the_encoded_documents_job(spark, workdir):
    from reelstat.llm import jobs

    table(spark, ["ab cd"]).write.parquet(f"{workdir}/documents.parquet")
    row = jobs.encoded_documents(spark, workdir).first()
    assert row["decoded_sha256"] == hashlib.sha256(b"ab cd").hexdigest()


def test_training_holds_what_changed_and_no_whole_weights(spark):
    # Texts and weights made up for the test.
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(40)], "doc_id bigint, text string")
    parts, _ = labelled_parts(docs, docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic")), "toxic")
    training = Training(lambda: np.ones((1 << 20, 8), np.float32), 8)

    def learn(texts, first):
        weights = first(0)
        weights[[3, 1_000_000]] += sum(len(some) for _, some, _ in texts) > 0
        return {0: weights}

    tracemalloc.start()
    for _ in range(2):
        training.learn(parts, learn)
    assert tracemalloc.get_traced_memory()[1] < 8 << 20
    tracemalloc.stop()
    weights = training.weights()
    training.close()
    assert np.flatnonzero((weights != 1).any(axis=1)).tolist() == [3, 1_000_000] and (weights[3] == 3).all()
