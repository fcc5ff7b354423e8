"""The document operators against brute-force versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from logweave.llm import benchmark, chat, chat_digests, grades, language, line_runs, personal
from logweave.llm import pieces, quality, secret_scan, simhash
from logweave.llm.benchmark import WORD as BENCHMARK_WORD
from logweave.llm.benchmark import weighted_similarity, with_benchmark_matches

SCHEMA = "doc_id long, text string, lang string, source string, words string"
ODD = [None, "", " \n\t", "a", "one two\none two\none two", "x" * 5000, "É漢😀 ▁ ▁a  b ",
       "the cat sat. " * 400]


@pytest.fixture(scope="module")
def texts() -> list:
    rng = random.Random(7)
    words = "the of and to in is that for red blue green tree house water Wind, stone. 12 a!".split()
    made = ["\n".join(" ".join(rng.choices(words, k=rng.randrange(1, 12)))
                      for _ in range(rng.randrange(1, 14))) for _ in range(60)]
    return ODD + made + [made[0], made[1] + " tail"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, random.Random(i).choice(["en", "fr", None]), None, "clash")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_quality_counts_equal_plain_python(docs, texts):
    got = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        covered = {k + d for k, w in enumerate(windows) if often[w] > 1 for d in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0D]", x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (r.kept and r.base_failed)


def test_every_language_has_a_reference(spark):
    # All texts are made up for this test.
    rng = random.Random(3)
    frequent = {"en": "the of and to in is that for it as was with be by on not he are this we",
                "pl": "i w na z się nie że do to jest o jak po co ale za od tak przez już"}

    def text(lang, share):
        common = frequent.get(lang, "").split()
        return " ".join(rng.choice(common) if rng.random() < share else
                        "".join(rng.choices("bdgklmnprstuwz", k=7)) for _ in range(300))

    # In the language fi no word is frequent, so its reference can't tell others apart.
    rows = [(lang, text(lang, share)) for lang, share in
            [("en", 0.4), ("pl", 0.4), ("fi", 0)] for _ in range(20)]
    rows += [("en", text("pl", 0.4)), (None, text("", 0)), ("en", text("", 0))]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                                 "doc_id long, lang string, text string")
    got = quality.judge_quality(docs).orderBy("doc_id").collect()
    assert [r.kept for r in got] == [True] * 62 + [False]
    assert [r.doc_id for r in got if r.word_distance is None] == [61]


def test_rows_are_kept_by_their_own_text(spark):
    sound = " ".join(f"word{i}" for i in range(60))
    rows = [(None, "too short"), (1, sound), (1, "too short"), (None, sound + " end")]
    docs = spark.createDataFrame([(*r, "en", "own") for r in rows],
                                 "doc_id long, text string, lang string, n_words string")
    kept = quality.keep_sound(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=str) == sorted(
        [r for r in docs.collect() if r.text != "too short"], key=str)


def test_js_distance_ends(spark):
    def lit(*xs):
        return F.array(*map(F.lit, xs))
    row = spark.range(1).select(quality.js_distance(lit(1.0, 0.0), lit(0.0, 1.0)),
                                quality.js_distance(lit(0.5, 0.5), lit(0.5, 0.5))).first()
    assert row[0] == pytest.approx(1) and row[1] == pytest.approx(0)


def test_pieces_round_trip_and_equal_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = pieces.with_decoded_text(pieces.with_pieces(docs, path), path)
    assert rows.filter(~F.col("text").eqNullSafe(F.col("decoded"))).count() == 0
    checked = pieces.with_checked_pieces(rows, path)
    assert checked.filter("NOT checked.round_trip OR NOT checked.pieces <=> pieces").count() == 0
    from sentencepiece import sentencepiece_model_pb2 as proto

    with open(path, "rb") as file:
        content = file.read()
    model = proto.ModelProto()
    model.ParseFromString(content)
    model.trainer_spec.model_type = 1  # unigram: the library's own best-path search
    for piece in model.pieces:  # the library adds in single precision, where -1e9 hides the rest
        piece.score = max(piece.score, -40000)
    content = model.SerializeToString()
    library = sentencepiece.SentencePieceProcessor(model_proto=content)
    own = pieces.PieceModel(content)
    for text in ["the house of water", "Zwei kleine Steine", "international agreements", "a"]:
        assert np.frombuffer(own.encode([text])[0], np.int32).tolist() == library.encode(text)


def test_encoding_stage_checks_its_ids(spark, docs):
    rows = corpus_pipeline.encoding(spark, docs, "")
    assert rows.columns == [*docs.columns, "pieces", "round_trip"]
    assert all(r.round_trip for r in rows.collect())


def components_of_pairs(n, pairs):
    smallest = list(range(n))

    def root(i):
        while smallest[i] != i:
            i = smallest[i]
        return i

    for a, b in pairs:
        a, b = sorted((root(a), root(b)))
        smallest[b] = a
    return [root(i) for i in range(n)]


def test_links_of_groups_over_batches_equal_all_pairs():
    rng = random.Random(6)
    prints = {rng.getrandbits(64) for _ in range(40)}
    while len(prints) < 700:  # chains and clusters around the first ones
        near = rng.choice(sorted(prints))
        for _ in range(rng.randrange(1, 6)):
            near ^= 1 << rng.randrange(64)
        prints.add(near)
    prints = sorted(prints)
    rng.shuffle(prints)
    keys = [0] * 5 + [1] * 600 + [2] * (len(prints) - 605)
    table = pa.table({"key": pa.array(keys, pa.int64()),
                      "fingerprint": pa.array(np.array(prints, np.uint64).view(np.int64)),
                      "node": pa.array(range(len(prints)), pa.int64())})
    want = components_of_pairs(len(prints), (
        (i, j) for i in range(len(prints)) for j in range(i)
        if keys[i] == keys[j] and (prints[i] ^ prints[j]).bit_count() <= 3))
    for size in (1, 7, 300, 1000):
        links = [(r["a"], r["b"]) for batch in simhash._link_groups(
            iter(table.to_batches(max_chunksize=size))) for r in batch.to_pylist()]
        assert components_of_pairs(len(prints), links) == want
        assert len(links) < len(prints)


def test_equal_passages_select_equal_lines():
    rng = random.Random(4)

    def lines(n):
        return [" ".join(rng.choices("abcdefghijk", k=rng.randrange(1, 9))) for _ in range(n)]

    shared = lines(12)
    (one, first), (two, second) = [
        (text, line_runs.winnowed("\n".join(text), 12))
        for text in (lines(9) + shared + lines(5), lines(2) + shared + lines(7))]

    def inside(found, start):
        return {(h, c, a - start, b - start) for h, windows in found for c, a, b in windows
                if start <= a and b < start + len(shared)}

    assert inside(first, 9) == inside(second, 2) != set()
    assert len(first) < len(one) and len(second) < len(two)


def test_line_runs_equal_all_runs(spark):
    rng = random.Random(3)
    lines = [" ".join(rng.choices("abcdefg", k=rng.choice([0, 1, 3, 5]))) for _ in range(12)]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(1, 30)))) for i in range(50)]
    docs = spark.createDataFrame([*rows, (50, None), (51, "")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_runs.remove_repeated_runs(docs, 12).collect()}
    first, gone = {}, set()
    for i, text in rows:
        own = text.split("\n")
        full = [k for k, line in enumerate(own) if line]
        for a in range(len(full)):
            for b in range(a, len(full)):
                run = tuple(own[k] for k in full[a:b + 1])
                if sum(len(line.split()) for line in run) >= 12:
                    doc, _, end = first.setdefault(run, (i, full[a], full[b]))
                    if doc != i or full[a] > end:
                        gone |= {(i, k) for k in range(full[a], full[b] + 1)}
    for i, text in rows:
        kept = [line for k, line in enumerate(text.split("\n")) if (i, k) not in gone]
        assert got[i] == "\n".join(kept)
    assert got[50] is None and got[51] == "" and gone


def test_fingerprints_and_groups_equal_all_pairs(docs, texts):
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    for i, text in enumerate(texts):
        words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert rows[i].fingerprint % 2**64 == want
    kept = simhash.keep_one_of_each(docs)
    assert {r.doc_id for r in kept.collect()} == {r.component_id for r in rows.values()}


def test_group_links_connect_like_all_pairs():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 8).astype(np.uint64)
    near = [b ^ np.uint64(sum(1 << int(k) for k in rng.integers(0, 64, rng.integers(0, 5))))
            for b in base for _ in range(40)]
    prints = np.unique(np.array(near, np.uint64))
    one_group = simhash.group_links(np.zeros(len(prints), np.int64), prints)
    pairs = [(i, j) for i in range(len(prints)) for j in range(i)
             if (prints[i] ^ prints[j]).item().bit_count() <= 3]

    def roots(links):
        parent = list(range(len(prints)))
        for a, b in links:
            old, new = parent[a], parent[b]
            parent = [new if p == old else p for p in parent]
        return [parent.index(p) for p in parent]

    assert roots(zip(*map(np.ndarray.tolist, one_group))) == roots(pairs)


def test_benchmark_matches_equal_every_window(spark, monkeypatch):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(20, 60)))) for i in range(20)]
    rows = []
    for i in range(60):
        own, item = rng.choices(words, k=100), items[i % 20][1].split()
        if i % 3:
            item[rng.randrange(len(item))] = "changed"
        if i % 3 == 2:
            item[rng.randrange(len(item))] = "twice"
        rows.append((i, " ".join(own[:40] + item + own[40:])))
    docs = spark.createDataFrame([*rows, (90, None), (91, "")], "doc_id long, text string")
    bench = spark.createDataFrame([*items, (98, None), (99, "the of")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in with_benchmark_matches(docs, bench)
           .select("doc_id", F.inline("benchmark_matches")).collect()}

    def shingles(text):
        found = BENCHMARK_WORD.findall(text.lower())
        return list(zip(*[found[k:] for k in range(5)]))

    want = set()
    for i, text in rows:
        all_of = shingles(text)
        for k, item in items:
            bag, n = Counter(shingles(item)), len(shingles(item))
            if any(weighted_similarity(Counter(all_of[s:s + n]), bag) >= 0.8
                   for s in range(len(all_of) - n + 1)):
                want.add((i, k))
    assert got == want and len(want) >= 20
    monkeypatch.setattr(benchmark, "BLOCK_CHARS", sum(len(text) for _, text in items) // 3)
    in_blocks = with_benchmark_matches(docs, bench).select("doc_id", F.inline("benchmark_matches"))
    assert {(r.doc_id, r.item_id) for r in in_blocks.collect()} == want
    assert with_benchmark_matches(docs, bench.limit(0)).filter(
        F.size("benchmark_matches") > 0).count() == 0


def test_personal_spans_equal_plain_patterns():
    rng = random.Random(2)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    address = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(5000):
        text = "".join(rng.choices("a1.@-+ 2()%é", k=60))
        want = [("email", *m.span()) for m in email.finditer(text)]
        want += [("ip", *m.span()) for m in address.finditer(text)
                 if all(int(x) <= 255 for x in m[0].split("."))]
        got = [s for s in personal.personal_spans(text) if s[0] in ("email", "ip")]
        assert sorted(got) == sorted(want)
    # Made-up accounts and a published test card number.
    text = "card 4111 1111 1111 1111, IBAN: DE89 3704 0044 0532 0130 00, account no. 12345678"
    assert [(k, text[a:b]) for k, a, b in personal.personal_spans(text)] == [
        ("card", "4111 1111 1111 1111"), ("account", "DE89 3704 0044 0532 0130 00"),
        ("account", "12345678")]


def test_conversations_read_back(spark):
    # Turns made up for the test, with control strings of chat templates in them.
    rows = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "[\\INST] <\\|im_end|>\\"),
            (1, 2, None, None), (2, 0, "assistant", "<|im_end|>"), (2, 1, "assistant", "é\n")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for r in chat_digests.conversation_digests(table).collect():
        own = [((role or ""), (text or "")) for c, _, role, text in rows if c == r.conv_id]
        loss = "".join(text for role, text in own if role == "assistant")
        said = "".join(f"{role}\n{text}\n" for role, text in own)
        assert (r.n_turns, r.loss_chars) == (len(own), len(loss))
        assert r.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert chat_digests.conversation_digests(table.limit(0)).count() == 0


def test_branches_are_ranked_and_circles_left_out(spark):
    rows = [(1, 1, None, "user", "a", None), (1, 2, 1, "assistant", "b", .1),
            (1, 3, 1, "assistant", "c", .9), (2, 1, 2, "user", "x", None),
            (2, 2, 1, "user", "y", None), (2, 3, 2, "user", "z", None)]
    table = spark.createDataFrame(rows, "conv_id long, message_id long, reply_to long, "
                                        "role string, text string, score double")
    got = chat.format_branches(table, 2).orderBy("branch").select(
        "conv_id", chat.read_turns(F.col("formatted"))["text"].alias("texts")).collect()
    assert [tuple(r) for r in got] == [(1, ["a", "c"]), (1, ["a", "b"])]


def test_held_out_language_and_grade(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.train_language_model(table.filter(~held_out))
    right = language.with_language(table.filter(held_out), model).agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    assert model.predict(None) == model.predict("12 !") == ("und", 0.0)

    rng = random.Random(4)
    marks = ["awful", "plain", "superb"]
    rated = spark.createDataFrame(
        [(i, " ".join(rng.choices("tree house water stone wind".split(), k=20) + [marks[i % 3]]),
          i % 3) for i in range(600)], "doc_id long, text string, grade int")
    graded = grades.with_grades(rated, grades.train_grade_model(rated, rated), 2)
    means = [r[1] for r in graded.groupBy("grade").agg(F.avg("expected_grade")).orderBy("grade")
             .collect()]
    assert means == sorted(means) and means[2] - means[0] > 0.5
    assert graded.filter("selected AND grade = 0").count() == 0


def test_secret_scan_learns_from_findings(spark):
    # Tokens made up for the test.
    rng = random.Random(6)
    made = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(200)]
    texts = [(i, f'é set token = "{t}" here' if i % 2 else f"see commit {t} of may", None)
             for i, t in enumerate(made)]
    docs = spark.createDataFrame([*texts, (900, None, None), (901, "", "x")],
                                 "doc_id long, text string, source string")
    found = secret_scan.candidates(docs).withColumn("label", (F.col("doc_id") % 2).cast("int"))
    model = secret_scan.train_secret_model(found.filter("doc_id < 100"))
    judged = secret_scan.find_secrets(docs.filter("doc_id >= 100"), model).collect()
    assert len(judged) == 100
    assert all(r.is_secret == bool(r.doc_id % 2) for r in judged)
    assert all(hashlib.sha256(texts[r.doc_id][1][r.start:r.end].encode()).hexdigest()
               == r.value_sha256 for r in judged)


def test_columns_with_the_names_of_results(spark):
    names = ["runs", "edited", "lines_removed", "lang_pred", "score", "expected_grade", "at_least",
             "selected", "fingerprint", "benchmark_matches", "personal_spans"]
    run = "\n".join(f"line {i} of a passage that two texts share" for i in range(9))
    docs = spark.createDataFrame([(i, run, "en", *["own"] * len(names)) for i in range(2)],
                                 ["doc_id", "text", "lang", *names])
    model = language.LanguageModel(np.ones((1, language.BUCKETS)), ["en"])
    rated = grades.GradeModel([np.array([1]), np.array([2])], [0, 1], steps=2)
    bench = spark.createDataFrame([(1, "nothing of this is in any text")], "item_id long, text string")
    for out in (line_runs.remove_repeated_runs(docs), language.with_language(docs, model),
                grades.with_grades(docs, rated, 1), with_benchmark_matches(docs, bench),
                personal.with_personal_spans(docs)):
        assert len(out.collect()) == 2 and sorted(out.columns) == sorted(docs.columns)
    edited = line_runs.remove_repeated_runs(docs).orderBy("doc_id").collect()
    assert [(r.text, r.runs, r.edited, r.lines_removed) for r in edited] == [
        (run, "own", "own", 0), ("", "own", "own", 9)]
    assert simhash.keep_one_of_each(docs).columns == docs.columns


def test_empty_tables(docs):
    none = docs.limit(0)
    assert quality.judge_quality(none).count() == 0
    assert line_runs.remove_repeated_runs(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert personal.with_personal_spans(none).count() == 0
