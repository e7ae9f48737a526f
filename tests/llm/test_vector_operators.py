"""Operators on vectors, against brute force over all of them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from waybill.llm import close_vectors, hard_negatives
from waybill.llm.hard_negatives import mine_hard_negatives
from waybill.llm.vector_codes import Slices, encode_vectors, train_codebooks

ODD_VECTORS = [
    None, [], [0.0] * 6, [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0], [0.25], [0.25, 0.5, -0.25, 1.0, 2.0, 3.0],
    [-1e30] * 6, [0.25], [0.1, -0.1, 0.2, -0.2, 0.3, -0.3],
]


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def test_slices_give_the_nearest_entry_of_all():
    dice = np.random.default_rng(3)
    for number, width, spread in ((1, 3, 10), (70, 1, 40), (256, 4, 300), (256, 16, 2**24), (100, 2, 3)):
        entries = dice.integers(-spread, spread, (number, width), endpoint=True)
        points = dice.integers(-2 * spread, 2 * spread, (500, width)).clip(-(2**24), 2**24)
        index, distance = Slices.of(entries).nearest(points)
        squares = ((points[:, None, :] - entries[None]) ** 2).sum(axis=2)
        assert np.array_equal(index, squares.argmin(axis=1))
        assert np.array_equal(distance, squares.min(axis=1))


def _plain_codes(vectors, parts=4, entries=256, rounds=4):
    points = np.floor(1024 * vectors.astype(np.float64)).astype(np.int64)
    books, codes, errors = [], [], 0
    for part in np.split(points, parts, axis=1):
        book = part[:entries].copy()
        for turn in range(rounds + 1):
            squares = ((part[:, None, :] - book[None]) ** 2).sum(axis=2)
            index = squares.argmin(axis=1)
            for k in set(index.tolist()) if turn < rounds else ():
                own = part[index == k]
                book[k] = own.sum(axis=0) // len(own)
        books.append(book)
        codes.append(index)
        errors = errors + squares.min(axis=1)
    return np.stack(books), np.stack(codes, axis=1), errors


def test_codes_equal_a_plain_computation(spark):
    dice = np.random.default_rng(4)
    vectors = dice.normal(size=(700, 8)).round(2).astype(np.float32)
    rows = [(i, vectors[i].tolist(), i % 3) for i in range(700)]
    table = _vectors(spark, rows).repartition(5)
    books, codes, errors = _plain_codes(vectors, entries=60)
    found = train_codebooks(table, entries=60)
    assert np.array_equal(found, books)
    for row in encode_vectors(table.withColumnRenamed("label", "codes"), found).collect():
        assert row.codes == codes[row.vec_id].tolist() and row.error == errors[row.vec_id]


def test_codes_of_odd_vectors(spark):
    table = _vectors(spark, [(i, v, None) for i, v in enumerate(ODD_VECTORS)])
    books = train_codebooks(table)
    rows = {r.vec_id: r for r in encode_vectors(table, books).collect()}
    assert sorted(rows) == [1, 2, 6, 7, 8, 9, 10]
    assert rows[1].codes == rows[2].codes and rows[6].codes == rows[9].codes
    assert all(r.error == 0 for r in rows.values())
    empty = table.limit(0)
    assert encode_vectors(empty, train_codebooks(empty)).count() == 0


def _plain_negatives(rows, anchors):
    """Per anchor and positive, the best rows of other labels in the window below the positive's score."""
    size = max(len(v) for _, v, _ in rows)
    points = {i: np.floor(256 * np.array(v + [0.0] * (size - len(v)), dtype=np.float32).astype(float)) for i, v, _ in rows}
    labels = {i: label for i, _, label in rows}
    want = set()
    for anchor in anchors:
        scores = sorted((-int(points[anchor] @ points[i]), i) for i in points if i != anchor)
        for score, positive in [x for x in scores if labels[x[1]] == labels[anchor]][:5]:
            hard = [x for x in scores if labels[x[1]] != labels[anchor] and -80 * score <= -100 * x[0] <= -100 * score]
            want |= {(anchor, positive, k, i, -score, -s) for k, (s, i) in enumerate(hard[:5], 1)}
    return want


def test_hard_negatives_equal_a_plain_search(spark, monkeypatch):
    dice = np.random.default_rng(6)
    centres = dice.normal(size=(12, 6))
    vectors = (centres[dice.integers(0, 12, 1500)] + dice.choice([0, 0.02, 0.5], (1500, 1)) * dice.normal(size=(1500, 6))).round(2)
    vectors[300:800] = vectors[300]  # copies with different labels
    rows = [(i, vectors[i].tolist(), int(dice.integers(0, 4))) for i in range(1500)]
    table = _vectors(spark, rows).repartition(3).withColumn("low", F.lit("other"))
    want = _plain_negatives(rows, range(0, 1500, 50))
    for block, at_once in ((20_000, 2_000), (211, 7), (11, 50)):
        monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
        monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", at_once)
        monkeypatch.setattr(hard_negatives, "BOXES_AT_ONCE", at_once)
        found = mine_hard_negatives(table, F.col("vec_id") % 50 == 0).collect()
        assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_hard_negatives_of_odd_vectors(spark):
    rows = [(i, v, i % 2) for i, v in enumerate(ODD_VECTORS[:8] + ODD_VECTORS[9:])] + [(20, [1.0], None), (None, [1.0], 1)]
    used = [(i, v, label) for i, v, label in rows if i in (1, 2, 6, 7, 8, 9)]
    found = mine_hard_negatives(_vectors(spark, rows), F.lit(True)).collect()
    assert {tuple(r) for r in found} == _plain_negatives(used, [i for i, *_ in used])
    assert mine_hard_negatives(_vectors(spark, rows).limit(0), F.lit(True)).count() == 0


def _plain_links(vectors):
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = units @ units.T >= 0.95
    group = np.arange(len(units))
    while not np.array_equal(lower := np.where(linked, group[None], len(units)).min(axis=1), group):
        group = lower
    return {i: (int(linked[i].sum()) - 1, int(group[i])) for i in range(len(units))}


def test_links_over_many_blocks_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(close_vectors, "BLOCK_ROWS", 60)
    dice = np.random.default_rng(19)
    for centres, noise in ((25, 0.03), (25, 0.12), (900, 0.0)):
        around = dice.normal(size=(centres, 8))
        vectors = around[dice.integers(0, centres, 900)] + noise * dice.normal(size=(900, 8))
        table = _vectors(spark, [(i, v.tolist(), 0) for i, v in enumerate(vectors)])
        vectors = vectors.astype(np.float32).astype(float)
        found = {r.vec_id: (r.n_links, r.component_id) for r in close_vectors.close_vectors(table).collect()}
        assert found == _plain_links(vectors)


def test_vectors_skip_more_blocks_as_these_become_more(spark, monkeypatch):
    monkeypatch.setattr(close_vectors, "BLOCK_ROWS", 100)
    dice = np.random.default_rng(20)
    around = dice.normal(size=(400, 16))
    shares = []
    for number in (1000, 4000):
        vectors = around[dice.integers(0, number // 10, number)] + 0.02 * dice.normal(size=(number, 16))
        units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
        rows = [(i.to_bytes(16, "big"), 1, u.tobytes()) for i, u in enumerate(units)]
        dealt = close_vectors._dealt(spark.createDataFrame(rows, "key binary, copies long, unit binary"), 0.95)
        shares.append(dealt.count() / number / dealt.select("block").distinct().count())
    assert shares[1] < 0.75 * shares[0] and shares[1] < 0.5
