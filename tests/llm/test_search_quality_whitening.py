"""Lexical search, quality votes and whitening on small made-up tables, against plain versions of their definitions."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from corate.llm import lexical_search, quality, whitening

ODD_TEXTS = [None, "", " \n\t", "one", "!!! ??? --", "Ünï Çödé, ünï", "a" * 200_000, "word " * 30_000, "same text here", "same text here", "Same, TEXT; here?"]


def saved_tables(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def plain_ranking(texts, items):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = [Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(lower))) for t in [*texts, *items]]
    docs, items = sets[: len(texts)], sets[len(texts) :]
    n, total = sum(map(bool, docs)), sum(c.total() for c in docs)
    for i, item in enumerate(items):
        scores = []
        for k, doc in enumerate(docs):
            m, score = 10 + 90 * doc.total() * n // max(total, 1), 0
            for word in item.keys() & doc.keys():
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(word in d for d in docs) + 1)))
                score += weight * (10**9 * doc[word] // (1000 * doc[word] + 8 * m))
            scores.append((-score, k))
        for rank, (score, k) in enumerate(sorted(s for s in scores if s[0])[:10], 1):
            yield i, rank, k, -score


def test_ranking_equals_scoring_everything(spark, tmp_path):
    chance = random.Random(0)
    words = [f"w{i}" for i in range(80)] + ["É", "THE"]
    texts = ODD_TEXTS + [" ".join(chance.choices(words, [1 / (i + 1) for i in range(82)], k=chance.choice([2, 9, 60, 900]))) for _ in range(300)] * 2
    items = [" ".join(chance.sample(words, 6)) for _ in range(30)] + ["same text", "", None, "nowhere"]
    folder = saved_tables(
        spark, tmp_path,
        documents=([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, score long"),
        benchmark=([(i, t, 1) for i, t in enumerate(items)], "item_id long, text string, rank int"),
    )
    found = lexical_search.ranked_documents_query(spark, folder).orderBy("item_id", "rank")
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert [tuple(r) for r in found.collect()] == list(plain_ranking(texts, items))


def test_ranking_in_batches_with_odd_rows(spark):
    docs = spark.createDataFrame([(None, "rare word"), (1, "rare word"), (1, "rare word"), (2, "other"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "rare"), (1, "other"), (2, "word"), (None, "other")], "item_id long, text string")
    rows = lexical_search.rank_documents(docs, items, length=2, batch=1).collect()
    assert {(r["item_id"], r["rank"], r["doc_id"]) for r in rows} == {(1, 1, 2), (1, 2, 1), (2, 1, 1), (2, 2, 1), (None, 1, 2)}
    assert lexical_search.rank_documents(docs, items.where("item_id > 2")).count() == 0
    assert lexical_search.rank_documents(docs.where("doc_id > 3"), items).count() == 0


def test_quality_follows_the_nearest_labelled_texts(spark, tmp_path):
    chance = random.Random(1)
    words = ["".join(chance.choices("aeiounrst", k=chance.randrange(2, 9))) for _ in range(300)]
    kinds = [lambda: " ".join(chance.choices(words, k=60)), lambda: f"{chance.choice(words)} " * 50, lambda: " $$ ".join(chance.choices(words, k=40))]
    texts = [kinds[i % 7 % 3 if i % 7 < 3 else 0]() for i in range(700)] + ODD_TEXTS
    good = [int(i % 7 not in (1, 2)) for i in range(700)]
    folder = saved_tables(
        spark, tmp_path,
        documents=([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string"),
        labels=([(i, g, None) for i, g in enumerate(good)] + [(3, None, 1), (10**6, 1, 1)], "doc_id long, quality int, toxic int"),
    )
    rows = {r["doc_id"]: r for r in quality.quality_query(spark, folder).collect()}
    assert sorted(rows) == list(range(len(texts))) and all(0 <= r["score"] <= 1 for r in rows.values())
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) and r["predicted"] == (r["score"] >= 0.3) for i, r in rows.items())
    unseen = [i for i in range(700) if rows[i]["held_out"]]
    assert sum(rows[i]["predicted"] == good[i] for i in unseen) >= 0.97 * len(unseen)


def test_quality_without_lessons(spark):
    docs = spark.createDataFrame([(None, "text"), (1, None), (1, "text"), (2, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (7, 0), (None, 1), (2, 5)], "doc_id long, quality int")
    assert [r["score"] for r in quality.score_quality(docs, labels.where("doc_id > 7")).collect()] == [0.0] * 4
    scores = sorted((r["doc_id"] or 0, r["score"]) for r in quality.score_quality(docs, labels).collect())
    assert scores == [(0, 1.0), (1, pytest.approx(2 / 3)), (1, 1.0), (2, pytest.approx(2 / 3))]
    assert quality.score_quality(docs.where("doc_id > 7"), labels).count() == 0


MATRICES = {
    "noise": lambda chance: chance.standard_normal((200, 24)),
    "graded": lambda chance: chance.standard_normal((200, 24)) * np.logspace(0, -6, 24),
    "equal values": lambda chance: np.linalg.qr(chance.standard_normal((60, 12)))[0] * np.repeat([3.0, 2.0, 2.0], 4),
    "nearly equal values": lambda chance: np.linalg.qr(chance.standard_normal((60, 12)))[0] * (1 + 1e-9 * np.arange(12)),
    "dependent columns": lambda chance: np.tile(chance.standard_normal((50, 6)), 2),
    "identity": lambda chance: np.eye(7),
    "one number": lambda chance: np.array([[2.0]]),
}


@pytest.mark.parametrize("name", MATRICES)
def test_singular_values_and_directions(name):
    rows = MATRICES[name](np.random.default_rng(2))
    diagonal, above, right = whitening.bidiagonal(np.linalg.qr(rows, mode="r"))
    expected = np.linalg.svd(rows, compute_uv=False)
    values = whitening.singular_values(diagonal, above)
    assert values == pytest.approx(expected, abs=1e-13 * expected[0])
    kept = values[values > 1e-8 * values[0]]
    directions = whitening.right_vectors(diagonal, above, kept) @ right.T
    assert np.abs(directions @ directions.T - np.eye(len(kept))).max() < 1e-9
    assert np.abs(rows.T @ (rows @ directions.T) - directions.T * kept**2).max() < 1e-12 * values[0] ** 2


def test_whitened_components_match_the_covariance(spark, tmp_path):
    chance = np.random.default_rng(3)
    vectors = (chance.standard_normal((400, 6)) @ chance.standard_normal((6, 6))).round(3).tolist()
    odd = [None, [1.0, None] * 3, [float("nan")] * 6, [float("inf")] * 6, [], [1.0] * 3]
    rows = [(i, v, 1) for i, v in enumerate([*vectors, vectors[0], *odd])]
    folder = saved_tables(spark, tmp_path, embeddings=(rows, "vec_id long, embedding array<float>, n int"))
    found = whitening.whitened_query(spark, folder).orderBy("vec_id", "component").toPandas()
    grid = np.floor(64 * np.array([*vectors, vectors[0]], np.float32).astype(float)) + 1_000_000
    centred, n = grid - grid.mean(axis=0), len(grid)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    expected = (centred @ directions / np.sqrt(values))[:, ::-1]
    assert found["vec_id"].tolist() == [i for i in range(n) for _ in range(6)] and found["component"].tolist() == [1, 2, 3, 4, 5, 6] * n
    assert np.abs(found["whitened"]).to_numpy() == pytest.approx(np.abs(expected).ravel(), abs=1e-8)
    assert found["explained"][:6].tolist() == pytest.approx((values[::-1] / values.sum()).tolist())
    exact = [[int(x) for x in row] for row in grid]
    sums = [sum(column) for column in zip(*exact)]
    assert found["deviation"][::6].tolist() == [sum((n * x - s) ** 2 for x, s in zip(row, sums)) for row in exact]
    assert found["identity_error"].nunique() == 1 and found["identity_error"][0] < 1e-9


def test_vectors_without_variance_have_no_components(spark, tmp_path):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whitened_query(spark, saved_tables(spark, tmp_path / "a", embeddings=([(1, [0.3, 0.1]), (None, [0.3, 0.1])], schema))).count() == 0
    assert whitening.whitened_query(spark, saved_tables(spark, tmp_path / "b", embeddings=([(1, None)], schema))).count() == 0
    assert whitening.whitened_query(spark, saved_tables(spark, tmp_path / "c", embeddings=([], schema))).count() == 0
    flat = spark.createDataFrame([(i, [float(i), 2.0, -float(i)]) for i in range(9)], "vec_id long, vector array<double>")
    fit = whitening.fit_whitening(flat)
    assert len(fit.variances) == 1 and whitening.identity_error(flat, fit) < 1e-12
