"""Operators on single texts, against plain Python versions of the same rules."""

from __future__ import annotations

import os
import random
import re
import time
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from waybill.llm import toxicity
from waybill.llm.personal_data import find_personal_data
from waybill.llm.pieces import PieceModel, decode_ids, encode_texts
from waybill.llm.queries import piece_model_path
from waybill.llm.rules import judge_quality, robust_distances, text_statistics
from waybill.llm.toxicity import passages, score_toxicity, train_toxicity
from waybill.llm.words import LETTERS, words_of

WORD = r"[^\x20\x09-\x0D]+"
ODD_TEXTS = [
    None, "", " ", "\n\n", "one", "a b c d", "a b c d e a b c d e a", "x\ny\nx\n \nx", "#*$%&|<> é日本 😀 ok",
    "no break space", "tab\tand\x0bvertical", "word " * 3000, "é" * 5000,
]


def _docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def _plain_statistics(text):
    words = re.findall(WORD, text or "")
    seen, repeated = set(), 0
    for line in (text or "").split("\n"):
        if re.search(WORD, line):
            repeated += line in seen
            seen.add(line)
    runs = defaultdict(list)
    for i in range(len(words) - 4):
        runs[tuple(words[i : i + 5])].append(i)
    covered = {i + k for starts in runs.values() if len(starts) > 1 for i in starts for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered)


def test_statistics_match_a_plain_count(spark, data_root):
    docs = _docs(spark, ODD_TEXTS)
    for frame in (docs, spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text")):
        want = sorted((r.doc_id, *_plain_statistics(r.text)) for r in frame.collect())
        assert sorted(map(tuple, text_statistics(frame).collect())) == want


def test_quality_verdicts_have_a_row_each_whatever_the_columns(spark):
    # "distance" and "_group" are also names that the operator works with.
    docs = _docs(spark, ODD_TEXTS).selectExpr("*", "'en' AS lang", "NULL AS source", "7 AS distance", "8 AS _group")
    rows = judge_quality(docs).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(ODD_TEXTS)))
    assert not any(r.kept for r in rows if r.base_failed)
    assert {r["_group"] for r in rows} == {8}
    assert judge_quality(docs.limit(0)).count() == 0


FIXED = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _holds(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "phone":
        return 9 <= len(digits) <= 15
    if kind == "card":
        values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(v - 9 * (v > 9) for v in values) % 10 == 0
    return True


def test_personal_data_matches_a_plain_search(spark):
    # Made-up pieces that form addresses and numbers, whole, broken and side by side.
    parts = ["a", "b.c", "@", "@", ".", "+", "1", "23", "255.", "256", "0", "-", " ", "(", ")", "%", "é", "😀"]
    parts += ["4111 1111 1111 1111", "x@y.z", "+1 (274) 555-9629", "1.2.3.4"]
    dice = random.Random(5)
    texts = [None, "", *("".join(dice.choices(parts, k=dice.randint(1, 25))) for _ in range(1500))]
    for row in find_personal_data(_docs(spark, texts)).collect():
        want = [
            (kind, m.start(), m.end())
            for kind, pattern in FIXED.items()
            for m in re.finditer(pattern, texts[row.doc_id] or "")
            if _holds(kind, m.group())
        ]
        assert [tuple(s) for s in row.spans if s.kind != "secret"] == want


def test_time_grows_with_the_matches_of_a_text(spark):
    # Made-up text of very many addresses; "_fixed" is also a name that the operator works with.
    text = "1.2.3.4 " * 40_000
    table = _docs(spark, [text]).withColumn("_fixed", F.lit("kept"))
    start = time.monotonic()
    (row,) = find_personal_data(table).collect()
    assert time.monotonic() - start < 60
    assert [tuple(s) for s in row.spans] == [("ip", 8 * i, 8 * i + 7) for i in range(40_000)]
    assert row["_fixed"] == "kept"


def test_credentials_are_found_without_labels_and_long_runs_are_cheap(spark):
    dice = random.Random(6)
    # Made-up credentials among ordinary words with a number.
    texts = [f"then the password={dice.getrandbits(72):018x} was set" for _ in range(60)]
    texts += [f"see chapter{i}section for the rest of it" for i in range(200)]
    texts += ["a" * 200_000, "1" * 100_000, "a." * 50_000 + "@b" + ".c" * 50_000]
    found = {r.doc_id: [s.kind for s in r.spans] for r in find_personal_data(_docs(spark, texts)).collect()}
    assert all("secret" in found[i] for i in range(60))
    assert not any("secret" in found[i] for i in range(60, 260))


@pytest.fixture(scope="module")
def reference():
    return SentencePieceProcessor(model_file=piece_model_path())


def test_pieces_equal_the_library(reference):
    with open(piece_model_path(), "rb") as file:
        model = PieceModel(file.read())
    dice = random.Random(7)
    texts = [x or "" for x in ODD_TEXTS] + ["a   b", "▁▁ x", "a\x00b", " " * 700 + "b", "<s> </s><unk><0x0A>", "\r\n", "——", "ııı"]
    texts += ["".join(dice.choices("ab e▁ \n\tthinsÉ😀", k=dice.randint(1, 40))) for _ in range(1500)]
    for text in texts:
        ids = np.frombuffer(model.encode(text), dtype=np.int32)
        assert ids.tolist() == reference.encode(text)
        assert model.decode(ids) == reference.decode(ids.tolist())


def test_encoding_and_decoding_a_table(spark, data_root, reference):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(-1, None), (-2, "")], docs.schema))
    encoded = encode_texts(docs, os.fspath(piece_model_path()))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in decode_ids(encoded, piece_model_path()).collect():
        assert row.token_ids == reference.encode(texts[row.doc_id])
        assert row.decoded == reference.decode(row.token_ids)


def test_passages_are_the_segments_no_other_beats():
    dice = random.Random(8)
    for _ in range(300):
        scores = [dice.choice([-1, -1, -1, 2, 3]) for _ in range(dice.randint(1, 14))]
        places = [i for i, s in enumerate(scores) if s > 0]
        best = max((sum(scores[a : b + 1]) for a in range(len(scores)) for b in range(a, len(scores))), default=0)
        found = passages(places, [scores[i] for i in places], 1.0)
        assert max((s for *_, s in found), default=0) == max(0, best)
        assert all(s == sum(scores[a : b + 1]) for a, b, s in found)
        assert all(x[1] < y[0] for x, y in zip(found, found[1:]))


def test_time_for_passages_grows_with_their_number():
    # Each word begins lower than all before it, so that none joins another.
    places = list(range(0, 600_000, 3))
    start = time.monotonic()
    assert len(passages(places, [1.0] * len(places), 1.0)) == len(places)
    assert time.monotonic() - start < 10


def test_toxic_texts_are_told_from_others_held_out(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    model = train_toxicity(docs, labels.where("doc_id % 3 <> 1"))
    rows = score_toxicity(docs, model).join(labels.where("doc_id % 3 = 1"), "doc_id").select("toxic", "score").collect()
    caught = [r.score >= 0.7 for r in rows if r.toxic == 1]
    wrong = [r.score >= 0.7 for r in rows if r.toxic == 0]
    # Other languages than English have few toxic texts in this sample.
    assert sum(caught) > 0.8 * len(caught) and sum(wrong) < 0.03 * len(wrong)


def _labelled(spark, toxic, other, words):
    """Made-up texts of random words; ``words`` gives how many toxic and other texts have a word."""
    dice = random.Random(5)
    rows = []
    for i in range(toxic + other):
        place, label = (i, 0) if i < toxic else (i - toxic, 1)
        own = [word for word, numbers in words.items() if place < numbers[label]]
        text = " ".join("".join(dice.choices("bcdfghjklmnp", k=9)) + f" {word}" for word in [*own, "end"])
        rows.append((i, text + " " + "".join(dice.choices("bcdfghjklmnp", k=9)), 1 - label))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return table.select("doc_id", "text"), table.select("doc_id", "toxic")


def test_telling_words_are_the_same_for_any_mix_of_labels(spark):
    hashes = words_of(pa.array(["rotten", "stale"]), LETTERS, lower=True).hashes
    for times in (1, 8):
        words = {"rotten": (60, times), "stale": (50, times)}
        model = train_toxicity(*_labelled(spark, 400, 400 * times, words))
        assert np.isin(hashes, model.hashes).tolist() == [True, False]


def test_odds_of_toxic_texts_are_those_of_all_labels(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TRAINING_TEXTS", 30)
    assert train_toxicity(*_labelled(spark, 40, 360, {"rotten": (30, 0)})).odds == 9


def test_toxicity_of_empty_input(spark):
    docs, labels = _docs(spark, [None, "", "hello"]), spark.createDataFrame([], "doc_id long, toxic int")
    model = train_toxicity(docs, labels)
    assert [r.score for r in score_toxicity(docs, model).collect()] == [0.0, 0.0, 0.0]
    assert score_toxicity(docs.limit(0), model).count() == 0


def _measured(spark, groups):
    """Made-up features: each group (lang, source) has its centre, spread and number of rows."""
    dice = np.random.default_rng(16)
    rows = []
    for lang, source, centre, spread, number in groups:
        rows += [(lang, source, (centre + spread * dice.normal(size=4)).tolist()) for _ in range(number)]
    return spark.createDataFrame(rows, "lang string, source string, features array<double>")


def test_outliers_are_far_from_their_own_group(spark):
    groups = [("en", "a", 5.0, 0.3, 900), ("en", "b", 9.0, 0.3, 600), ("en", "c", 5.0, 0.3, 5), (None, None, 1.0, 0.3, 400)]
    planted = [("en", "a", 9.0, 0.1, 150), (None, None, 9.0, 0.1, 60)]
    table = _measured(spark, groups).withColumn("odd", F.lit(0)).union(_measured(spark, planted).withColumn("odd", F.lit(1)))
    rows = robust_distances(table, ["lang", "source"]).collect()
    assert len(rows) == table.count()
    assert min(r.distance for r in rows if r.odd) > 60
    assert sum(r.distance > 60 for r in rows if not r.odd) <= 5


def test_an_outlier_verdict_does_not_jump_with_the_size_of_its_group(spark):
    found = []
    for number in (150, 199, 200, 250):
        table = _measured(spark, [("en", "big", 5.0, 0.3, 2000), ("en", "small", 6.0, 0.3, number)])
        table = table.union(spark.createDataFrame([("en", "small", [7.5] * 4)], table.schema))
        found.append(max(r.distance for r in robust_distances(table, ["lang", "source"]).collect() if r.features == [7.5] * 4))
    assert max(b / a for a, b in zip(found, found[1:])) < 1.5 and min(b / a for a, b in zip(found, found[1:])) > 0.67
