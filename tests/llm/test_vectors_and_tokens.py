"""Token files, centroid clusters and hard negatives against brute-force versions."""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logweave.llm import centroids, negatives, queries, token_files
from logweave.llm.vectors import whole_numbers

TEXTS = [None, "", " \n\t", "a", "It's 12 o'clock…  ΑΣ Σ é ́x", "\x1c\x85 b c\r\nd",
         "<|endoftext|> and so on", "long words and short ones\n" * 900, "漢字 😀 ½ ﬁ",
         "İstanbul and Izmir, ǅ e\u0301te\u0301!"]


def test_token_files_read_back(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(token_files, "CHUNK_IDS", 300)
    monkeypatch.setattr(token_files, "BLOCK_IDS", 128)
    rng = random.Random(3)
    rows = [(i, t) for i, t in enumerate(TEXTS)]
    rows += [(i, " ".join(rng.choices("the cat's Hat sat, on 4 mats".split(), k=rng.randrange(90))))
             for i in range(-60, 0)] + [(4, TEXTS[4]), (None, "no id")]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, start int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.WORD_TOKENIZER)
    folder = str(tmp_path / "ids")
    token_files.write_token_files(docs.repartition(5), path, folder)
    got = token_files.read_token_files(spark, folder).orderBy("start").collect()

    tokenizer, start = Tokenizer.from_file(path), 0
    assert len(got) == len(rows)
    for r, (doc_id, text) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (r.doc_id, r.start, r.n_tokens) == (doc_id, start, len(want))
        assert np.frombuffer(r.ids, "<u4").tolist() == want
        start += len(want)
    index = spark.read.parquet(f"{folder}/index").orderBy("start").collect()
    assert len(index) > 5 and sum(r.n_ids for r in index) == start
    assert all(a.start + a.n_ids == b.start for a, b in zip(index, index[1:]))


def test_token_files_of_an_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.WORD_TOKENIZER)
    token_files.write_token_files(docs, path, str(tmp_path / "ids"))
    assert token_files.read_token_files(spark, str(tmp_path / "ids")).count() == 0


def word_tokenizer() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], queries.WORD_TOKENIZER), "rb") as file:
        return file.read()


def test_only_other_than_plain_words_are_cleaned_and_split():
    encoder = token_files.WordEncoder(word_tokenizer())
    cleaned = []

    class Recorded:
        def encode_batch_fast(self, words, **options):
            cleaned.extend(words)
            return tokenizer.encode_batch_fast(words, **options)

    tokenizer, encoder.tokenizer = encoder.tokenizer, Recorded()
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdeéñжA", k=9)) for _ in range(1000)]
    texts = [" ".join(words) + ".", ",\n".join(words), "it's 4"]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(texts))]
    assert got == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert sorted(cleaned) == ["", ",", ".", "4", "it's"]


def test_every_letter_and_mark_in_words(monkeypatch):
    monkeypatch.setattr(token_files, "BYTES_AT_ONCE", 2000)
    encoder = token_files.WordEncoder(word_tokenizer())
    characters = [chr(i) for i in range(0x21, 0x530)]
    texts = [f"{c} a{c} {c}B x{c}, {c}{c}.s '{c} {c}'s" for c in characters] + [None, "", " "]
    texts += [f"{a}{c}" for a in "eIi=K" for c in "\u0301\u0307\u0338"]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(texts)[3:])]
    tokenizer = encoder.tokenizer
    assert got == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts[3:]]
    assert list(encoder.encode(pa.array([], pa.string()))) == []
    assert list(encoder.encode(pa.array([None, ""], pa.large_string()))) == [b"", b""]


def test_whole_numbers(spark):
    rows = [(0, [0.5, -0.001]), (1, [float("nan"), 1.0]), (2, [float("inf"), 1.0]), (3, [1.0, None]),
            (4, [1.0]), (5, None), (6, [1.0, 2.0, 3.0]), (7, [-float("inf"), 0.0])]
    df = spark.createDataFrame(rows, "i int, v array<float>")
    got = dict(df.select("i", whole_numbers(F.col("v"), 100, 2)).collect())
    assert got == {0: [50, -1]} | {i: None for i in range(1, 8)}


def made_vectors(n: int, size: int, seed: int, spread: int = 40) -> list[list[int]]:
    """Vectors around a few centres, some of them equal and many at equal distances."""
    rng = np.random.default_rng(seed)
    centres = rng.integers(-spread, spread, (5, size))
    found = centres[rng.integers(0, 5, n)] + rng.integers(-spread // 4, spread // 4 + 1, (n, size))
    found[n // 2:n // 2 + 20] = found[0]
    return found.tolist()


@pytest.mark.parametrize("size,spread", [(3, 3), (64, 200)])
def test_nearest_centroid_equals_all_distances(size, spread):
    x = np.array(made_vectors(400, size, 1, spread))
    middle = np.vstack([x[:6], x[:2], x[7:9]])  # two centroids twice
    all_distances = ((x[:, None] - middle) ** 2).sum(axis=2)
    nearest, distance = centroids.SortedCentroids(middle).nearest(x)
    assert nearest.tolist() == all_distances.argmin(axis=1).tolist()
    assert distance.tolist() == all_distances.min(axis=1).tolist()


def test_clusters_equal_plain_python(spark):
    vectors = dict(enumerate(made_vectors(300, 4, 2)))
    rows = [*vectors.items(), (900, None)]
    got = centroids.cluster_vectors(spark.createDataFrame(
        [(i, v, 0) for i, v in rows], "vec_id long, vector array<long>, cluster int").repartition(3))
    draw = sorted(vectors, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    middle = [vectors[i] for i in draw[:8]]

    def nearest(v: list[int]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(middle))

    for _ in range(10):
        members = defaultdict(list)
        for v in vectors.values():
            members[nearest(v)[1]].append(v)
        for c, own in members.items():
            middle[c] = [sum(x) // len(own) for x in zip(*own)]
    last = {i: nearest(v) for i, v in vectors.items()}
    inertia = defaultdict(int)
    for distance, c in last.values():
        inertia[c] += distance
    want = {i: (c, distance, inertia[c], sum(inertia.values()), hashlib.sha256(
        ",".join(map(str, middle[c])).encode()).hexdigest()) for i, (distance, c) in last.items()}
    assert {r.vec_id: tuple(r)[1:] for r in got.collect()} == want


def test_few_and_no_vectors(spark):
    schema = "vec_id long, vector array<long>"
    few = spark.createDataFrame([(1, [5, 5]), (1, [5, 5]), (None, [1, 1])], schema)
    rows = centroids.cluster_vectors(few).collect()
    assert len(rows) == 3 and {r.distance for r in rows} == {0}
    none = spark.createDataFrame([(1, None)], schema)
    assert centroids.cluster_vectors(none).count() == 0
    none = none.withColumn("label", F.lit(1))
    assert negatives.hard_negatives(none, "vec_id = 1").count() == 0


def plain_negatives(rows: dict[int, tuple[int, list[int]]]) -> set[tuple]:
    found = set()
    for anchor, (label, vector) in rows.items():
        if anchor % 10:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i, other == label)
                        for i, (other, v) in rows.items() if i != anchor)
        for p, positive, _ in [s for s in scores if s[2]][:5]:
            near = [(n, i) for n, i, same in scores if not same and 30 * -p <= 100 * -n <= 90 * -p]
            found |= {(anchor, positive, rank, i, -p, -n)
                      for rank, (n, i) in enumerate(near[:10], 1)}
    return found


def test_hard_negatives_equal_all_scores(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 12)
    monkeypatch.setattr(negatives, "ROWS_AT_ONCE", 50)
    rng = random.Random(4)
    rows = {i: (rng.randrange(4) if i % 31 else 9, v)
            for i, v in enumerate(made_vectors(400, 6, 5, 12))}
    df = [(i, label, v) for i, (label, v) in rows.items()]
    df += df[:15] + [(None, 1, [1] * 6), (1000, None, [1] * 6), (1010, 2, None)]
    schema = "vec_id long, label int, vector array<long>"
    got = [tuple(r) for r in negatives.hard_negatives(
        spark.createDataFrame(df, schema).repartition(4), "vec_id % 10 = 0").collect()]
    assert len(got) == len(set(got)) > 500
    assert set(got) == plain_negatives(rows)


def test_bounds_hold_and_save_scores():
    rng = np.random.default_rng(6)
    rows = rng.integers(-50, 50, (500, 8)).astype(float)
    anchors = np.vstack([rows[:1] + rng.integers(-2, 3, (20, 8)), rows[5:6]]).astype(int)
    block = negatives.AnchorBlock(list(range(21)), [0] * 21, anchors)
    scored = 0

    def wanted(at, low, high):
        exact = rows @ anchors[at]
        assert (low <= exact).all() and (exact <= high).all()
        return high >= 9000

    for at, found, exact in block.scores(rows, wanted):
        scored += len(found)
        assert set(np.flatnonzero(rows @ anchors[at] >= 9000)) <= set(found)
    assert scored < 21 * 500 / 2
