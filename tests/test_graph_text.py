"""Graph search, adjacency parsing, word and hashtag tokenising and log
parsing on small inputs built here."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from sextant.operators import graph
from sextant.operators.graph import along, adjacency_to_edges, clustering, edge_table, hop_distances, pagerank, separation, total_degrees
from sextant.plans import text
from sextant.plans.text import words_by_document
from sextant.plans.text import count_words, normalized_words, space_words, tag_rows
from sextant.plans.weblogs import parse_access_log


def test_adjacency_lines(spark):
    lines = spark.createDataFrame(
        [(1, "1 2 3 "), (2, "1 4"), (3, "5"), (4, "  6  7 7"), (5, "8 8")], "line_id long, line string"
    )
    edges = sorted(tuple(r) for r in adjacency_to_edges(lines).collect())
    assert edges == [(1, 2), (1, 3), (1, 4), (6, 7), (6, 7), (8, 8)]
    degrees = {r["vertex"]: r["degree"] for r in total_degrees(adjacency_to_edges(lines)).collect()}
    assert degrees[8] == 2 and degrees[1] == 3 and degrees[7] == 2


def test_degrees_of_separation_example(spark):
    edges = spark.createDataFrame([(1, 2), (1, 3), (2, 4), (2, 4), (3, 4), (4, 5)], "src long, dst long")
    assert separation(edges, 1, 4) == (2, 2)
    assert separation(edges, 4, 4) == (0, 0)
    assert separation(edges, 5, 1) is None


def test_search_from_both_ends_finds_the_same_paths(spark):
    rng = random.Random(2)
    pairs = [(rng.randint(0, 60), rng.randint(0, 60)) for _ in range(90)] + [(0, i) for i in range(1, 30)] + [(1, None), (None, 2)]
    edges = spark.createDataFrame(pairs, "src long, dst long").repartition(3).cache()
    distances = {v: {r["vertex"]: r["hops"] for r in hop_distances(edges, v, 9).collect()} for v in (31, 45)}
    for source, hops in distances.items():
        farthest = sorted(hops, key=lambda v: -hops[v])[:3]
        for target in [*farthest, 999]:
            last = {u for u, v in pairs if v == target and hops.get(u) == hops.get(target, 0) - 1}
            assert separation(edges, source, target, 9) == ((hops[target], len(last)) if target in hops else None)
        assert separation(edges, source, farthest[0], hops[farthest[0]] - 1) is None


def test_edges_stay_where_they_are(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(100)], "src long, dst long")
    with edge_table(edges) as links:
        got = along(links, spark.range(5).withColumnRenamed("id", "vertex"))
        assert got.count() == 5
        plan = got._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(moved) == 1 and "Bucketed: true" in plan
    # what is moved are the vertices, which come from a range and not from the table
    assert "Range" in plan.split("Exchange hashpartitioning")[1] and "FileScan" not in plan.split("Exchange hashpartitioning")[1]


@pytest.mark.parametrize(
    "pairs",
    [
        [(1, 2), (2, 1)],
        [(1, 2), (1, 3), (3, 3)],  # vertex 2 leads nowhere, 3 only to itself
        [(i, j) for i in range(1, 60) for j in {0, i * i % 60, i - 1}],  # a hub that leads nowhere
    ],
)
def test_pagerank_solves_its_equation(spark, pairs):
    n = len(vertices := sorted({v for p in pairs for v in p}))
    move = np.zeros((n, n))
    for u, v in pairs:
        move[vertices.index(v), vertices.index(u)] = 1
    move = np.where(move.sum(axis=0) == 0, 1 / n, move / np.maximum(move.sum(axis=0), 1))
    want = np.linalg.solve(np.eye(n) - 0.85 * move, np.full(n, 0.15 / n))
    got = {r["vertex"]: r["score"] for r in pagerank(spark.createDataFrame(pairs, "src long, dst long")).collect()}
    np.testing.assert_allclose([got[v] for v in vertices], want, rtol=1e-3)
    assert len(got) == n and sum(got.values()) == pytest.approx(1)


def test_pagerank_without_edges(spark):
    assert pagerank(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_pagerank_moves_scores_and_not_edges(spark, monkeypatch):
    """What the rounds write and read back has a row per block, however many edges there are."""
    stored, keep = [], graph._stored
    monkeypatch.setattr(graph, "_stored", lambda rows, job: stored.append((job, keep(rows, job))) or stored[-1][1])
    pairs = [(i, (i * k + k) % 500) for i in range(500) for k in range(1, 20)]
    assert pagerank(spark.createDataFrame(pairs, "src long, dst long")).count() == 500
    rounds = [rows for job, rows in stored if job == "scores"]
    assert len(rounds) > 2 and all(rows.count() <= graph.RANK_BLOCKS for rows in rounds[:3])
    assert sum(len(r["score"]) for r in rounds[-1].collect()) == 8 * 500


def test_hop_distances_law(spark):
    pairs = [(i, (i * 7 + 3) % 40) for i in range(40)] + [(i, i + 1) for i in range(0, 39, 3)]
    edges = spark.createDataFrame(pairs, "src long, dst long")
    distances = hop_distances(edges, 0, 10)
    hops = {r["vertex"]: r["hops"] for r in distances.collect()}
    assert hops[0] == 0
    for u, v in pairs:
        if u in hops and hops[u] < 10:
            assert v in hops and hops[v] <= hops[u] + 1
    # brute force breadth-first search
    want, frontier = {0: 0}, [0]
    for level in range(1, 11):
        nxt = {v for u, v in pairs if u in frontier and v not in want}
        for v in nxt:
            want[v] = level
        frontier = list(nxt)
    assert hops == want


def test_word_tokens(spark):
    df = spark.createDataFrame([("Red  red, RED.",), ("Red\nred\tx",), ("",)], "text string")
    plain = {r["word"]: r["n"] for r in count_words(space_words(df)).collect()}
    assert plain == {"Red": 2, "red,": 1, "RED.": 1, "red\tx": 1}
    norm = {r["word"]: r["n"] for r in count_words(normalized_words(df)).collect()}
    assert norm == {"red": 5, "x": 1}
    accented = spark.createDataFrame([("café Zoë İx",)], "text string")
    norm = {r["word"] for r in normalized_words(accented).collect()}
    assert norm == {"caf", "zo", "x"}
    # the extracted runs are exactly the non-empty pieces of a split
    assert {w.lower() for w in re.split("[^A-Za-z0-9_]+", "café Zoë İx") if w} == norm


def test_hashtags_keep_case_and_punctuation(spark):
    df = spark.createDataFrame([("#a #A #a, #a",), ("x\t#b  #Ünï!",)], "text string")
    assert sorted(r["tag"] for r in tag_rows(df).collect()) == ["#A", "#a", "#a", "#a,", "#Ünï!"]


def test_access_log_fields(spark):
    # made-up log lines, including damaged ones
    lines = [
        ("f", 1, '10.0.0.1 - bob [01/Mar/2024:06:35:23 +0100] "GET /a?x=1 HTTP/1.1" 304 -'),
        ("f", 2, '2001:db8::1 - - [29/Feb/2024:19:00:01 -0500] "HEAD /" 200 512'),
        ("f", 3, 'crawl-04.indexer.example - - [01/Mar/2024:00:00:00 +0000] "-" 400 0'),
        ("f", 4, "\x16\x03\x01 garbage 25305"),
        ("f", 5, ""),
        ("f", 6, "198.51.100.252 - lucorix ["),
        ("f", 7, 'h1 - - [01/Mar/2024:00:00:00 +0000] "-" 200 5 "http://ref.example/" "agent/1.0"'),
    ]
    df = spark.createDataFrame(lines, "log_file string, line_no long, line string")
    got = {r["line_no"]: r for r in parse_access_log(df).collect()}
    a = got[1]
    assert (a["host"], a["method"], a["endpoint"], a["protocol"]) == ("10.0.0.1", "GET", "/a?x=1", "HTTP/1.1")
    assert a["status"] == 304 and a["content_size"] is None
    assert a["event_time"] == dt.datetime(2024, 3, 1, 5, 35, 23)
    b = got[2]
    assert (b["host"], b["method"], b["endpoint"], b["protocol"]) == ("2001:db8::1", "HEAD", "/", "")
    assert b["event_time"] == dt.datetime(2024, 3, 1, 0, 0, 1) and b["content_size"] == 512
    c = got[3]
    assert (c["method"], c["status"], c["content_size"]) == ("", 400, 0)
    d = got[4]
    assert d["host"] == "\x16\x03\x01" and d["status"] is None and d["content_size"] == 25305
    e = got[5]
    assert (e["host"], e["timestamp"], e["event_time"], e["status"]) == ("", "", None, None)
    f = got[6]
    assert f["host"] == "198.51.100.252" and f["timestamp"] == "" and f["content_size"] is None
    g = got[7]
    assert (g["method"], g["endpoint"], g["protocol"], g["status"]) == ("", "", "", 200)


def test_search_through_a_hub(spark):
    edges = spark.createDataFrame([(0, i) for i in range(1, 500)] + [(i, 1000) for i in range(1, 500)], "src long, dst long")
    assert hop_distances(edges, 0).count() == 501
    assert separation(edges, 0, 1000) == (2, 499)


def test_words_are_counted_where_texts_are_read(spark):
    texts = spark.createDataFrame([(1, "en", "The cat, the CAT 2 the"), (2, None, "\u00c9t\u00e9 \u00e9t\u00e9"), (3, "en", " .,"), (4, "en", None)], "doc_id long, lang string, text string")
    counts = words_by_document(texts)
    assert {tuple(r) for r in counts.collect()} == {
        (1, "en", "the", 3), (1, "en", "cat", 2), (1, "en", "2", 1), (2, None, "\u00e9t\u00e9", 2)
    }
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Aggregate" not in plan
    again = words_by_document(texts.unionByName(texts.where("doc_id = 1")))
    assert {tuple(r) for r in again.where("doc_id = 1").collect()} == {(1, "en", "the", 6), (1, "en", "cat", 4), (1, "en", "2", 2)}


def test_clustering_reads_the_edges_once(spark):
    # a made-up graph with a hub, repeats, both directions, ids without a value and a vertex that only has a self loop
    rng = random.Random(4)
    rows = [(0, i) for i in range(1, 60)] + [(rng.randint(1, 40), rng.randint(1, 40)) for _ in range(200)]
    rows += [(b, a) for a, b in rows[:30]] + [(77, 77), (None, 3), (90, None)]
    read = spark.sparkContext.accumulator(0)

    def watch(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    edges = spark.createDataFrame(rows, "src long, dst long").mapInArrow(watch, "src long, dst long")
    got = {r["vertex"]: (r["partners"], r["triangles"], r["clustering"]) for r in clustering(edges).collect()}
    assert read.value == len(rows)

    circle = {v: set() for r in rows if None not in r for v in r}
    for a, b in rows:
        if None not in (a, b) and a != b:
            circle[a].add(b)
            circle[b].add(a)
    for v, own in circle.items():
        found = sum(len(circle[u] & own) for u in own) // 2
        assert got.pop(v) == (len(own), found, found / (len(own) * (len(own) - 1) / 2) if len(own) > 1 else None)
    assert not got
    assert clustering(spark.createDataFrame([], "src long, dst long")).count() == 0
