"""Conversations rebuilt from quoted messages, which are made up for the test."""

from __future__ import annotations

import random

import pytest

from paystar.llm import quotes

SCHEMA = "message_id string, sent_at long, text string"

MESSAGES = [
    ("a", 1, "Shall we meet on Monday?\n\nOr is Tuesday better?"),
    ("b", 2, "> Shall we meet on  monday?\n\nMonday is fine."),
    ("c", 3, ">> Shall we meet on Monday?\n> Monday is fine.\nGood, see you then."),
    ("d", 4, "> Or is Tuesday better?\nTuesday, please."),
    ("e", 5, "Monday is fine."),                       # says the same later, quoted by nobody
    ("f", 6, "> Monday is fine.\nWhich one?"),
    ("g", 7, "> Never said by anyone\nHello"),
    ("h", 0, "> Good, see you then.\nSent before what it quotes"),
    ("i", 8, None), (None, 9, "> Good, see you then."), ("j", None, "No date"),
]


def test_replies_form_conversations(spark):
    rows = quotes.conversations(spark.createDataFrame(MESSAGES, "message_id string, sent_at long, text string")).collect()
    got = {r["message_id"]: (r["conversation_id"], r["position"], r["parent_id"]) for r in rows}
    assert len(rows) == len(MESSAGES)
    assert got["a"] == ("a", 0, None) and got["b"] == ("a", 1, "a") and got["c"] == ("a", 2, "b")
    assert got["d"] == ("a", 1, "a") and got["f"] == ("a", 2, "b")
    assert all(got[m] == (m, 0, None) for m in ("e", "g", "h", "i", "j", None))
    texts = {r["message_id"]: r["text"] for r in rows}
    assert texts["c"] == "Good, see you then." and texts["b"] == "Monday is fine." and texts["i"] == ""


def test_long_chains_and_empty_tables(spark):
    chain = [(f"{i:03d}", i, f"> line {i - 1}\nline {i}") for i in range(70)]
    rows = quotes.conversations(spark.createDataFrame(chain, "message_id string, sent_at long, text string")).collect()
    assert {(r["conversation_id"], r["position"] == int(r["message_id"])) for r in rows} == {("000", True)}
    assert quotes.conversations(spark.createDataFrame([], "message_id string, sent_at long, text string")).count() == 0


def test_rows_of_one_message_do_not_answer_each_other_in_a_circle(spark):
    """Made-up messages: the second row of message 1 quotes a reply to its first."""
    rows = [("1", 1, "a plain question"), ("2", 2, "> a plain question\na short answer"), ("1", 3, "> a short answer\nthanks")]
    found = quotes.conversations(spark.createDataFrame(rows, "message_id string, sent_at long, text string")).collect()
    assert sorted((r["message_id"], r["conversation_id"], r["position"]) for r in found) == [("1", "1", 0), ("1", "1", 0), ("2", "1", 1)]


def test_all_quoted_passages_count_for_each_speaker(spark):
    """Made-up messages: an older one shares the long greeting with the one that is answered."""
    rows = [("x", 1, "Good morning everybody\n\nLunch?"), ("y", 2, "Good morning everybody\n\nTea?"),
            ("r", 3, "> Good morning everybody\n>\n> Tea?\nYes"), ("s", 4, "Good morning everybody"),
            ("t", 5, "> Good morning everybody\nHello")]
    found = quotes.conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["message_id"]: r["parent_id"] for r in found} == {"x": None, "y": None, "r": "y", "s": None, "t": "s"}


@pytest.mark.parametrize("common", [16, 1])
def test_best_of_all_earlier_speakers_is_answered(spark, monkeypatch, common):
    """Made-up messages of few different passages, against every pair."""
    monkeypatch.setattr(quotes, "COMMON", common)
    draw, rows, expected = random.Random(5), [], {}
    for i in range(120):
        own, quoted = (draw.sample(range(1, 9), draw.randint(1, 4)) for _ in range(2))
        shares = [(sum(p for p in quoted if p in said), said == quoted, -j) for j, (said, _) in enumerate(rows) if {*said} & {*quoted}]
        expected[f"{i:03d}"] = f"{-max(shares)[2]:03d}" if shares else None
        rows.append((own, quoted))
    texts = [(f"{i:03d}", i, "\n>\n".join("> " + "q" * p for p in quoted) + "\n" + "\n\n".join("q" * p for p in own))
             for i, (own, quoted) in enumerate(rows)]
    found = quotes.conversations(spark.createDataFrame(texts, SCHEMA)).collect()
    assert {r["message_id"]: r["parent_id"] for r in found} == expected


def test_deeper_quotes_bridge_missing_messages(spark):
    """Made-up messages: those that r, s and t answer are missing from the table."""
    rows = [("a", 1, "Where is the key?"), ("b", 2, "> Where is the key?\nUnder the mat."),
            ("r", 3, ">>> Where is the key?\n>> Under the mat.\n> Which mat?\nThe red one."),
            ("s", 4, ">>>> Where is the key?\n>>> Lost\n>> Lost as well\n> Lost too\nFound it."),
            ("t", 5, ">> Where is the key?\nNo idea.")]
    found = quotes.conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["message_id"]: (r["parent_id"], r["conversation_id"]) for r in found} == {
        "a": (None, "a"), "b": ("a", "a"), "r": ("b", "a"), "s": ("a", "a"), "t": ("a", "a")}
