"""Page texts and embedding groups on small made-up inputs."""

import math
import random

import numpy as np
import pytest

from corate.llm import embedding_duplicates
from corate.llm.embedding_duplicates import GraphParams, near_duplicate_vectors
from corate.llm.page_text import extract_pages, visible_text


@pytest.mark.parametrize(
    "html, text",
    [
        (None, ""),
        ("", ""),
        ("plain", "plain"),
        ("<title>t</title><p>one<p>two<br>three", "one\n\ntwo\nthree"),
        ("<ul><li>a<li>b<ol start=3><li>c</ol></ul>", "- a\n- b\n  3. c"),
        ("<table><tr><th>Name<th>N<tr><td>long name<td>1</table>", "Name       N\nlong name  1"),
        ('a<div hidden>no</div><span style="display: none">no</span><script>"</p>"</script>b', "a b".replace(" ", "")),
        ("<pre>a\n  b</pre>", "a\n  b"),
        ("<div>" * 3000 + "deep", "deep"),
        ("</p></table><td>&lt;x&gt;", "<x>"),
        ("a<![foo[x]]>b<![CDATA[c]]>d<![if !IE]>e<![endif]>", "abde"),
        ("a<!-- never closed <p>b", "a"),
        ("a < b<c", "a < b"),
        ("<table><tr><td>" + "<i>" * 50_000 + "x" + "</b>" * 100_000 + "</i></table>", "x"),
    ],
)
def test_visible_text(html, text):
    assert visible_text(html) == text


def test_extract_pages(spark):
    pages = spark.createDataFrame([(1, None, None, "x"), (2, "u", "<p>hi", "y")], "page_id long, url string, html string, text string")
    assert [(r["page_id"], r["text"], r["n_chars"]) for r in extract_pages(pages).orderBy("page_id").collect()] == [(1, "", 0), (2, "hi", 2)]


def test_pages_without_ids_and_empty_tables(spark):
    pages = spark.createDataFrame([(None, "u", "<p>x"), (1, None, "<p>x"), (1, None, "<p>x")], "page_id long, url string, html string")
    assert [r["text"] for r in extract_pages(pages).collect()] == ["x"] * 3
    assert extract_pages(pages.where("page_id > 1")).count() == 0


def test_vectors_match_direct_comparison(spark):
    chance = random.Random(0)
    rows = [(0, None, 1), (1, [0.0] * 8, 1), (2, [1.0, None] * 4, 1), (3, [float("nan")] * 8, 1), (4, [1.0] * 8, None), (5, [1.0] * 3, 1), (6, [], 1)]
    for _ in range(40):
        base = [chance.gauss(0, 1) for _ in range(8)]
        for _ in range(chance.choice([1, 1, 2, 9])):
            rows.append((len(rows), [x + chance.choice([0, 0.1]) * chance.gauss(0, 1) for x in base], chance.randrange(2)))
    links = {i: set() for i, _, _ in rows}
    for i, a, k in rows[7:]:
        for j, b, m in rows[7:]:
            if i != j and k == m and sum(x * y for x, y in zip(a, b)) / math.hypot(*a) / math.hypot(*b) >= 0.93:
                links[i].add(j)
    group = {i: i for i in links}
    for _ in rows:
        group = {i: min([group[i], *(group[j] for j in links[i])]) for i in links}
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_duplicate_vectors(table).collect()}
    assert found == {i: (len(links[i]), group[i], group[i] == i) for i in links}
    assert near_duplicate_vectors(table.where("vec_id < 0")).count() == 0
    odd = spark.createDataFrame([(None, [1.0, 0.0], 1), (None, [1.0, 0.0], 1), (4, [1.0, 0.0], 1), (4, [1.0, 0.0], 1), (5, [1.0, 0.1], 1)], "vec_id long, embedding array<double>, label int")
    rows = [(r["vec_id"], r["n_links"], r["component_id"], r["kept"]) for r in near_duplicate_vectors(odd).collect()]
    assert sorted(rows, key=lambda r: r[0] or 0) == [(None, 0, None, True)] * 2 + [(4, 2, 4, True)] * 2 + [(5, 2, 4, False)]


def test_the_descent_finds_what_few_trees_miss(spark, monkeypatch):
    chance = np.random.default_rng(1)
    vectors = chance.standard_normal((4000, 48))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    aside = chance.standard_normal((300, 48))
    aside -= (aside * vectors[:300]).sum(axis=1, keepdims=True) * vectors[:300]
    vectors[300:600] = 0.935 * vectors[:300] + math.sqrt(1 - 0.935**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int")

    def recall(**params):
        found = {r["vec_id"]: r["component_id"] for r in near_duplicate_vectors(table, GraphParams(leaf=20, **params)).collect()}
        return sum(found[i + 300] == i for i in range(300)) / 300

    assert recall() >= 0.99
    monkeypatch.setattr(embedding_duplicates, "introduced", lambda lists, points, n: lists.limit(0))
    assert recall(recall=0) < 0.9
