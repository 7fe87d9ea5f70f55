"""Vector and link operators against brute force on small rows made up here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenantflow.llm import url_filter, vector_dedup, vector_search
from tenantflow.llm.components import connected_components

KIND = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors(spark):
    random = np.random.default_rng(4)
    base = random.normal(size=(600, 16))
    base[300:400] = base[0] + 0.03 * random.normal(size=(100, 16))
    base[400] = base[1]
    rows = [(i, v.tolist(), i % 2 if i < 300 else 0) for i, v in enumerate(base)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15]
    return spark.createDataFrame(rows + [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, base[0].tolist(), None)], KIND)


def unit(vectors):
    rows = [r for r in vectors.collect() if r.vec_id < 1000 or r.vec_id == 2000]
    v = np.array([r.embedding for r in rows])
    return rows, v / np.linalg.norm(v, axis=1)[:, None]


def test_neighbours_reach_the_recall(vectors):
    rows, v = unit(vectors)
    found = {}
    for r in vector_search.nearest_vectors(vectors, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = []
    for q in (i for i, r in enumerate(rows) if r.vec_id % 20 == 0):
        near = sorted((-round(float(v[q] @ v[j]), 9), r.vec_id) for j, r in enumerate(rows) if j != q)[:5]
        assert len(found[rows[q].vec_id]) == 5
        hits.append(len({i for _, i in near} & set(found[rows[q].vec_id])) / 5)
    assert np.mean(hits) >= 0.9


def test_windows_reach_all_equal_vectors():
    ids = np.arange(4000)
    at = vector_search.curve_positions(np.full((len(ids), 16), 0.25), ids, 11)
    places = at.argsort(axis=0).argsort(axis=0) * 13 // len(ids)  # equal vectors that fill 13 ranges
    near = np.abs(places[:200, None] - places[None]) <= vector_search.REACH
    assert near.any(axis=2).mean() > 0.99


def test_links_of_near_duplicates_equal_brute_force(vectors):
    rows, v = unit(vectors)
    linked = (v @ v.T >= 0.98) & np.array([[a.label == b.label is not None for b in rows] for a in rows])
    np.fill_diagonal(linked, False)
    found = {r.vec_id: r for r in vector_dedup.link_vectors(vectors).collect()}
    assert len(found) == vectors.count()
    assert all(found[r.vec_id].n_links == n for r, n in zip(rows, linked.sum(axis=1)))
    assert found[1000].n_links == 0 and found[1000].kept and found[350].component_id == 0


def test_equal_vectors_are_compared_as_one_and_large_buckets_in_blocks(spark, monkeypatch):
    random = np.random.default_rng(5)
    base = random.normal(size=(40, 16))
    v = np.concatenate([base, np.repeat(base[:1], 500, axis=0), base[1] + 0.01 * random.normal(size=(400, 16))]).astype(np.float32)
    ids = [*range(len(v)), 7, 45, 3]
    v = np.concatenate([v, v[[7, 45, 2]]])  # two repeated rows, and an id with another vector
    rows = spark.createDataFrame([(i, x.tolist(), 0) for i, x in zip(ids, v)], KIND)
    seen, deal = [], vector_dedup.blocks_of

    def noted(*args):
        blocks, tasks = deal(*args)
        seen.append((blocks.groupBy("bucket", "asks").count().agg(F.max("count")).first()[0],
                     blocks.where("vec_id = 0 OR vec_id BETWEEN 40 AND 539").select("vec_id").distinct().count()))
        return blocks, tasks

    monkeypatch.setattr(vector_dedup, "BUCKET_ROWS", 50)
    monkeypatch.setattr(vector_dedup, "blocks_of", noted)
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_dedup.link_vectors(rows).collect()}
    assert seen[0][0] <= 100 and seen[0][1] == 1
    unit, ids = v / np.linalg.norm(v, axis=1)[:, None], np.array(ids)
    linked = (unit @ unit.T >= 0.98) & (ids[:, None] != ids)
    assert all(found[i][0] == linked[ids == i].sum(axis=1).max() for i in set(ids.tolist()))
    assert found[0] == (501, 0) and found[45] == (500, 0) and found[900][1] == 1


def test_components_of_a_chain_a_star_and_none(spark):
    edges = [(i, i + 1) for i in range(40)] + [(500, i) for i in range(100, 200)] + [(None, 7), (900, 900)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in [*range(100, 200), 500]}
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_blocks_reach_aliases_unless_one_is_allowed(spark):
    page = lambda target: f'<link rel="canonical" href="{target}">'
    rows = [(1, "http://a.net/x", ""), (2, "http://b.com/y", page("http://a.net/x")), (3, "http://c.com/z?q=1", page("http://B.example.net/en/1")),
            (4, "http://d.com/z", page("http://c.com/z")), (5, "HTTPS://Sub.Example.com/de/1#x", None), (6, None, None), (7, "no scheme", ""),
            (8, "http://e.org/fr/", ""), (9, "http://x.net", ""), (10, "http://b.example.net/en/1", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, url_filter.page_links(pages)).collect()}
    assert found[1] == ("a.net", "/x", "net/", "block") and found[2] == ("b.com", "/y", None, "block")
    assert found[3][2:] == (None, "allow") and found[5] == ("sub.example.com", "/de/1", "example.com/de/", "block")
    assert found[6] == found[7] == ("", "", None, "allow") and found[8][2:] == ("org/fr/", "allow") and found[9][2:] == (None, "allow")


def test_blocks_of_addresses_that_are_no_pages_reach_their_aliases(spark):
    page = lambda target: f'<link rel="canonical" href="{target}">'
    move = lambda target: f'<meta http-equiv="refresh" content="0; url={target}">'
    rows = [(1, "http://a.com/1", page("http://x.net/a")), (2, "http://b.com/2", move("http://x.net/b")),
            (3, "http://c.com/3", page("https://WWW.D.com/4/?utm_source=q")), (4, "http://d.com/4", move("//x.net/c")),
            (5, "http://e.com/p/5", page("../6")), (6, "http://e.com/6.html", move("http://x.net/d")),
            (7, "http://f.com/7", '<base href="http://x.net/">' + page("e")), (8, "http://g.com/8", page("http://[") + move("mailto:a")),
            (9, "http://h.com/9", page("http://x.net/f") + move("http://i.org/fr/9")), (10, "http://j.com/10", page("/11"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: (r.rule, r.verdict, r.inherited) for r in url_filter.judge_urls(pages, url_filter.page_links(pages)).collect()}
    assert found == {i: (None, "block", "block") for i in range(1, 8)} | {8: (None, "allow", None), 9: (None, "allow", "allow"), 10: (None, "allow", None)}


def test_a_block_stays_with_the_page_that_names_it(spark):
    named = '<link rel="canonical" href="http://x.net/a">'
    rows = [(1, "http://site.com/watch?v=1", named), (2, "http://site.com/watch?v=2", None), (3, "http://site.com/watch", ""),
            (4, "https://www.site.com/watch/?v=1#t", None), (5, "http://site.com/watch?utm_source=mail&v=1&gclid=7", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, url_filter.page_links(pages)).collect()}
    assert found == {1: "block", 2: "allow", 3: "allow", 4: "block", 5: "block"}
