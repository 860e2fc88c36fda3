"""Conversation operators against brute force on small chats, odd rows included.
All chats are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from conversation_rules import cheapest_repair, faults_of, trie_of
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sextant.llm import turn_repair
from sextant.llm.chat_format import ChatTemplate, format_chats, read_spans, read_turns, text_parts
from sextant.llm.digests import ordered_digests
from sextant.llm.prefix_trie import prefix_trie
from sextant.llm.turn_repair import cheapest_edits, repair_conversations

# columns that the operators must not trip over
SCHEMA = "conv_id long, turn long, role string, text string, shard string, at string, node string"


def messages(spark, rows):
    return spark.createDataFrame([(*r, "x", None, "y") for r in rows], SCHEMA).repartition(3)


def in_order(rows):
    out = defaultdict(list)
    for c, _, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        out[c].append((role or "", text or ""))
    return dict(out)


@pytest.fixture(scope="module")
def chats() -> list[tuple]:
    """Chats that share openings, two dozen equal ones, one of 300 turns, and nulls."""
    rng = random.Random(3)
    say = lambda: rng.choice(["yes.", "no", "why?", "", " ", "é!", "ok\n"])
    role = lambda: rng.choice(["user", "assistant", "system", "tool"])
    rows = [(c, t, role(), say()) for c in range(60) for t in range(rng.randint(1, 6))]
    rows += [(c, t, "user", "again.") for c in range(100, 124) for t in range(12)]
    rows += [(200, t, "user" if t % 2 == 0 else "assistant", f"{t}.") for t in range(300)]
    return rows + [(300, None, None, None), (300, 1, "user", None), (300, 1, "user", None), (301, -5, "", "a"), (302, None, "user", "b.")]


def test_trie_holds_every_opening_however_the_rows_are_dealt(spark, chats):
    want = trie_of(in_order(chats) | {400: [], 401: []})
    for per_shard in (1_000_000, 20):
        ids = spark.createDataFrame([(c,) for c in (0, 1, 400, 401)], "conv_id long")
        nodes, ends = prefix_trie(messages(spark, chats), ids, turns_per_shard=per_shard)
        lists = defaultdict(tuple)
        for r in ends.orderBy("shard").collect():
            lists[r.conv_id, r.depth] += tuple(r.ends)
        got = [(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, lists[r.conv_id, r.depth]) for r in nodes.collect()]
        assert len(got) == len(want) and set(got) == want


def test_no_messages_give_no_result(spark):
    none = spark.createDataFrame([], SCHEMA)
    tables = [*prefix_trie(none), *repair_conversations(none), format_chats(none.withColumn("parts", text_parts(F.col("text"))))]
    assert [t.count() for t in tables] == [0] * 5


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("suao"), st.sampled_from("bdt--")), max_size=12), st.data())
def test_pieces_of_a_conversation_are_repaired_like_the_whole(rows, data):
    initials, faults = ("".join(x) for x in zip(*rows)) if rows else ("", "")
    whole, _ = cheapest_edits(initials, faults, 0, None)
    cut = data.draw(st.integers(0, len(rows)))
    if not 0 < cut < len(rows):
        return
    costs = turn_repair.crossing_costs(initials[cut:], faults[cut:])
    end = [min(costs[4 * said + last] + turn_repair.END[last] for last in range(4)) for said in range(4)]
    first, said = cheapest_edits(initials[:cut], faults[:cut], 0, end)
    assert first + cheapest_edits(initials[cut:], faults[cut:], said, None)[0] == whole


def test_repair_is_the_cheapest_of_all(spark, chats):
    want = {c: (cheapest_repair(turns), faults_of(turns)) for c, turns in in_order(chats).items()}
    for per_shard in (1_000_000, 20):
        edits, report = repair_conversations(messages(spark, chats), rows_per_shard=per_shard)
        got = defaultdict(lambda: ["", "", []])
        for r in edits.orderBy("at").collect():
            found = got[r.conv_id]
            found[0], found[1] = found[0] + r.edits, found[1] + r.fault
            found[2] += [(t.role, t.text) for t in r.turns]
        costs = {r.conv_id: r for r in report.collect()}
        assert got.keys() == want.keys() == costs.keys()
        for c, ((cost, letters, turns), faults) in want.items():
            assert got[c] == [letters, faults, turns] and costs[c].cost == cost
            assert [costs[c].blank, costs[c].duplicate, costs[c].truncated] == [faults.count(x) for x in "bdt"]


def test_report_counts_gaps_and_neighbours(spark):
    rows = [(1, 0, "system", "a."), (1, 4, "user", "b."), (1, 4, "user", "c."), (1, None, "user", "d."), (2, None, "user", "e.")]
    _, report = repair_conversations(messages(spark, rows))
    assert {(r.conv_id, r.gaps, r.illegal) for r in report.collect()} == {(1, 3, 2), (2, 0, 0)}


def test_chats_read_back_as_they_were(spark):
    marks = ChatTemplate().controls()
    rng = random.Random(8)
    odd = ["\\", "é", "\n", "<", "|>", "[INST", "$1", *marks]
    text = lambda: "".join(rng.choice(odd) for _ in range(rng.randint(0, 9)))
    rows = [(c, t, rng.choice(["user", "assistant", text()]), text()) for c in range(40) for t in range(5)]
    rows += [(50, None, None, None), (50, 2, "assistant", "x"), (50, 2, "assistant", "x")]
    chat = format_chats(messages(spark, rows).withColumn("parts", text_parts(F.col("text"))))
    got = chat.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), read_spans(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    want = in_order(rows)
    for r in got.collect():
        assert sorted(map(tuple, r.turns)) == sorted(want[r.conv_id])
        assert r.learned == [t.text for t in r.turns if t.role == "assistant"]
        assert r.formatted.count("<|eot_id|>") == len(want[r.conv_id]) and "[INST]" not in r.formatted


def test_parts_become_marks_with_their_token_counts(spark):
    part = "type string, text string, source string, width int, height int, seconds double, pages int"
    parts = [
        ("text", "see ", None, None, None, None, None), ("image", None, "a.png", 57, 28, None, None), (None, "[IN", None, None, None, None, None),
        ("text", "", None, None, None, None, None), ("text", "ST]", None, None, None, None, None), ("audio", None, "b.wav", None, None, 2.01, None),
        ("document", None, "c.pdf", None, None, None, 3), ("video", None, "d", None, None, None, None), ("image", None, None, None, 4, None, None),
    ]
    df = spark.createDataFrame([(1, 0, "assistant", parts), (1, 1, "user", None)], f"conv_id long, turn long, role string, parts array<struct<{part.replace(' ', ':').replace(',:', ',')}>>")
    r = format_chats(df).first()
    assert [(a.type, a.source, a.tokens) for a in r.attachments] == [
        ("image", "a.png", 3), ("audio", "b.wav", 51), ("document", "c.pdf", 768), ("video", "d", 0), ("image", None, 0)
    ]
    data = r.formatted.encode()
    assert [data[a.start :].split(b"|>")[0] for a in r.attachments] == [b"<|image", b"<|audio", b"<|document", b"<|attachment", b"<|image"]
    assert [data[s.start : s.start + s.length] for s in r.loss_spans] == [b"see ", b"[IN", b"", b"\\ST]"] and r.attachment_tokens == 822


def test_digests_of_ordered_pieces(spark):
    rows = [(k, i, None if i == 3 else f"{k}{i}") for k in (1, 2, None) for i in range(50)]
    df = spark.createDataFrame(rows, "k long, i long, text string").repartition(5)
    want = {k: hashlib.sha256(",".join("" if i == 3 else f"{k}{i}" for i in range(50)).encode()).hexdigest() for k in (1, 2, None)}
    assert {r.k: r.sha256 for r in ordered_digests(df, ["k"], ["i"], "text", ",").collect()} == want
