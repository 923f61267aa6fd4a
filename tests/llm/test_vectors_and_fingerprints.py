"""Whitening, vector codes and text fingerprints against plain versions on small made-up rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from latentrec.llm import multiset_hash, vector_codes, whitening
from latentrec.llm.embeddings import with_integers

VECTORS = "vec_id long, embedding array<float>, label int, ints string, coded string"


def _rows(n, width, seed, spread=1.0):
    rng = np.random.default_rng(seed)
    scale = spread ** -np.arange(width)
    return [(k, (rng.standard_normal(width) * scale).astype("f4").tolist(), k % 3 or None, "x", "y") for k in range(n)]


ODD = [(9001, None, 1, "", ""), (9002, [], 1, "", ""), (9003, [math.nan] * 8, 1, "", ""), (9004, [None] + [0.5] * 7, 1, "", ""),
       (9005, [math.inf] + [0.5] * 7, 1, "", ""), (9006, [0.5] * 4, 1, "", "")]


@pytest.mark.parametrize("spectrum", [
    [400.0, 130.0, *np.linspace(69, 50, 60)],
    [5.0] * 8 + [1.0] * 3 + [0.0] * 3,
    [1.0] * 20,
    [3.0],
    [3.0 + 1e-9, 3.0, 2.0],
    [7.0, 0.0, 0.0],
])
def test_leading_components_are_the_eigenvectors(spectrum):
    turn, _ = np.linalg.qr(np.random.default_rng(4).standard_normal((len(spectrum), len(spectrum))))
    covariance = turn * spectrum @ turn.T
    values, vectors = whitening.leading_components((covariance + covariance.T) / 2, 16)
    wanted = sorted((x for x in spectrum if x > 0), reverse=True)[:16]
    assert np.allclose(values, wanted, rtol=1e-12)
    assert np.allclose(covariance @ vectors, vectors * values, atol=1e-11 * max(spectrum))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-11)


def test_eigenvalues_are_counted_by_pivots():
    covariance = np.array([[0.0, 1.0], [1.0, 0.0]])
    assert [whitening.eigenvalues_above(covariance, x) for x in (-1.5, 0.0, 0.5, 1.5)] == [2, 1, 1, 0]


def test_whitening_equals_a_plain_version_and_counts_equal_vectors_once(spark):
    rows = _rows(300, 8, 1, spread=1.5)
    copies = [(1000 + k, *rows[0][1:]) for k in range(200)]
    vectors = with_integers(spark.createDataFrame(rows + copies + ODD, VECTORS), scale=64, offset=1_000_000)
    fit = whitening.fit_whitening(vectors, components=5)
    got = {r["vec_id"]: r["white"] for r in whitening.with_whitened(vectors, fit).select("vec_id", "white").collect()}

    x = {r[0]: np.floor(64 * np.array(r[1], float)).astype(int) + 1_000_000 for r in rows + copies}
    different = np.unique(list(x.values()), axis=0)
    n, sums = len(different), different.sum(axis=0)
    centred = different - sums / n
    values, turn = np.linalg.eigh(centred.T @ centred / n)
    assert set(got) == set(x)
    assert fit.n == n and np.allclose(fit.values, values[::-1][:5], rtol=1e-11) and fit.identity_error < 1e-10
    signs = np.sign((fit.vectors * turn[:, ::-1][:, :5]).sum(axis=0))
    for key, row in got.items():
        assert row["deviation"] == int(((n * x[key] - sums) ** 2).sum())
        plain = (x[key] - sums / n) @ turn[:, ::-1][:, :5] / np.sqrt(values[::-1][:5]) * signs
        assert np.allclose(row["whitened"], plain, atol=1e-9)


def test_whitening_of_no_or_equal_vectors(spark):
    none = with_integers(spark.createDataFrame(ODD[:3], VECTORS), scale=64)
    assert whitening.fit_whitening(none) is None
    assert whitening.with_whitened(none, None).count() == 0
    equal = with_integers(spark.createDataFrame([(1, [0.5, 1.0], 1, "", "")] * 3, VECTORS), scale=64)
    fit = whitening.fit_whitening(equal)
    rows = whitening.with_whitened(equal, fit).collect()
    assert [r["white"].asDict() for r in rows] == [{"deviation": 0, "whitened": []}] * 3


def test_nearest_entries_are_those_of_a_full_search_ties_included():
    rng = np.random.default_rng(3)
    for spread, width in ((3, 4), (40, 3), (1 << 26, 6)):
        entries = rng.integers(-spread, spread, (256, width))
        queries = np.vstack([rng.integers(-spread, spread, (2000, width)), entries])
        apart = np.array([[sum((int(a) - int(b)) ** 2 for a, b in zip(q, e)) for e in entries] for q in queries[::9]])
        found, best = vector_codes.EntryTree(entries).nearest(queries[::9])
        assert (found == apart.argmin(axis=1)).all() and (best == apart.min(axis=1)).all()


def test_equal_entries_give_the_first():
    found, best = vector_codes.EntryTree(np.ones((256, 2), int)).nearest(np.zeros((3, 2), int))
    assert found.tolist() == [0] * 3 and best.tolist() == [2] * 3


def test_a_tree_skips_entries_that_are_far_away(monkeypatch):
    entries = np.repeat(np.arange(16) * 10_000, 16)[:, None] + np.tile(np.arange(16), 16)[:, None]
    tree, compared = vector_codes.EntryTree(entries), []
    plain = vector_codes.squared_distances
    monkeypatch.setattr(vector_codes, "squared_distances", lambda a, b: compared.append(len(a) * len(b)) or plain(a, b))
    found, _ = tree.nearest(entries)
    assert (found == np.arange(256)).all() and sum(compared) < 256 * 256 / 2


def test_codes_equal_a_plain_version(spark):
    rows = _rows(400, 8, 2)
    vectors = with_integers(spark.createDataFrame(rows + ODD, VECTORS), scale=1024)
    books = vector_codes.learn_codebooks(vectors, parts=2, entries=20, rounds=3)
    got = {r["vec_id"]: r["coded"] for r in vector_codes.with_codes(vectors, books).select("vec_id", "coded").collect()}

    parts = np.split(np.floor(1024 * np.array([r[1] for r in rows], float)).astype(int), 2, axis=1)
    entries = [x[:20].copy() for x in parts]

    def nearest(x, book):
        apart = ((x[:, None] - book[None]) ** 2).sum(axis=2)
        return apart.argmin(axis=1), apart.min(axis=1)

    for _ in range(3):
        for x, book in zip(parts, entries):
            at = nearest(x, book)[0]
            for k in set(at):
                book[k] = x[at == k].sum(axis=0) // (at == k).sum()
    final = [nearest(x, book) for x, book in zip(parts, entries)]
    assert all((a == b).all() for a, b in zip(books.entries, entries))
    assert got == {k: (f"{final[0][0][k]:02x}{final[1][0][k]:02x}", final[0][1][k] + final[1][1][k]) for k in range(400)}


def test_codes_of_an_empty_table(spark):
    none = with_integers(spark.createDataFrame([], VECTORS), scale=1024)
    assert vector_codes.learn_codebooks(none) is None and vector_codes.with_codes(none, None).count() == 0


def _prints(spark, *texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, text string").select("k", multiset_hash.fingerprint(F.col("text")).alias("f"))
    return rows.orderBy("k").collect()


def test_fingerprints_ignore_the_order_but_not_the_number_of_paragraphs(spark):
    a, b, twice, other, empty, null = (r["f"] for r in _prints(spark, "one, two\nthree", "three\none, two", "three\none, two\nthree", "one, two\nfour", "", None))
    assert a == b and a != twice and a != other and empty == null and len(a) == multiset_hash.WIDE + multiset_hash.NARROW


def test_paragraphs_can_be_added_and_removed(spark):
    random.seed(1)
    lines = [" ".join(random.choices("abcdefgh", k=5)) + ", " + random.choice("xyz") for _ in range(300)]
    texts = "\n".join(lines), "\n".join(lines[:100]), "\n".join(lines[100:])
    frame = spark.createDataFrame([texts], "both string, a string, b string")
    both, a, b = (multiset_hash.fingerprint(F.col(x)) for x in ("both", "a", "b"))
    row = frame.select(
        (multiset_hash.added(a, b) == both).alias("added"), (multiset_hash.removed(both, b) == a).alias("removed")
    ).first()
    assert row["added"] and row["removed"]


def test_likeness_follows_the_share_of_common_phrases(spark):
    phrases = [f"phrase number {k}" for k in range(900)]
    whole, half, none = ", ".join(phrases[:300]), ", ".join(phrases[150:450]), ", ".join(phrases[600:])
    frame = spark.createDataFrame([(whole, half, none, "")], "whole string, half string, none string, empty string")
    own = multiset_hash.fingerprint(F.col("whole"))
    near = frame.select(*(multiset_hash.likeness(own, multiset_hash.fingerprint(F.col(x))).alias(x) for x in frame.columns)).first()
    assert near["whole"] == 1 and 0.25 < near["half"] < 0.75 and near["none"] < 0.4 and near["empty"] == 0


def test_fingerprint_text_has_fixed_digits(spark):
    frame = spark.createDataFrame([("a, b\nc",)], "text string")
    text = frame.select(multiset_hash.as_text(multiset_hash.fingerprint(F.col("text")))).first()[0]
    assert len(text) == 8 * multiset_hash.WIDE + 4 * multiset_hash.NARROW and set(text) <= set("0123456789abcdef")
