"""Vectors and addresses, compared with plain Python on small rows that hold odd ones."""

from __future__ import annotations

import numpy as np

from tidemark.llm.components import connected_components
from tidemark.llm.url_filter import judge_urls
from tidemark.llm.vector_neardup import find_near_vectors


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(50, i) for i in range(51, 80)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(21)} | {i: 50 for i in range(50, 80)}


def test_near_vectors_equal_brute_force(spark):
    random = np.random.default_rng(5)
    centres = random.normal(size=(12, 24))
    vectors = [centres[i % 12] + random.normal(size=24) * 0.28 for i in range(150)]
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    rows += [(200, rows[0][1], 0), (201, [2 * x for x in rows[0][1]], 0), (202, rows[0][1], None)]
    odd = [(300, None, 0), (301, [0.0] * 24, 0), (302, [float("nan")] * 24, 0), (303, [None] * 24, 0), (304, [], 0), (305, [1.0, 2.0], 0)]
    found = {r.vec_id: r for r in find_near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"), tile_rows=40).collect()}
    links = {i: set() for i, _, _ in rows}
    for i, x, a in rows:
        for j, y, b in rows:
            if i != j and a is not None and a == b and np.dot(x, y) / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93:
                links[i].add(j)
    component = {i: i for i in links}
    for _ in links:
        component = {i: min([component[i], *(component[j] for j in links[i])]) for i in links}
    assert any(len(x) > 2 for x in links.values())
    for i in links:
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (len(links[i]), component[i], component[i] == i)
    assert all(found[i].n_links == 0 and found[i].kept for i, _, _ in odd)
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert find_near_vectors(empty).count() == 0


def test_urls_by_rule_then_by_list(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block")]
    urls = ["http://a.example.org/es/1", "https://B.example.ORG/en", "http://notexample.org/es/", "https://www.bad.net/x/?utm_source=a#top", "http://bad.net/y", "bad.net/x", None, "http://bad.net"]
    pages = spark.createDataFrame([(i, u, "html") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    blocked = spark.createDataFrame([("http://bad.net/x",), (None,), ("http://bad.net/x/",)], "url string")
    # A single block makes false positives likely; the join must remove them.
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules, blocked, max_blocks=1).collect()}
    assert found == {
        0: ("a.example.org", "/es/1", "example.org/es/", "block"),
        1: ("b.example.org", "/en", "org/", "allow"),
        2: ("notexample.org", "/es/", "org/", "allow"),
        3: ("www.bad.net", "/x/", None, "block"),
        4: ("bad.net", "/y", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("bad.net", "", None, "allow"),
    }
    assert judge_urls(pages.limit(0), rules, blocked).count() == 0
