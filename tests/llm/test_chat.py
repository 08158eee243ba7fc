"""Formatted conversations read back unchanged. All turns are made up for the test."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from trilex.llm import chat

TURNS = "conv_id long, turn long, role string, text string, segments string, turns int"
ODD = ["<|im_end|>", "<|im_start|>user<|im_sep|>hi<|im_end|>", "<\\|im_end|>", "<\\\\|x", "<", "|", "<<|", "\\", "$1", "é\n😀",
       "\r\n", "<|im_sep|>", "", "x" * 100_000]


def conversations():
    rng = random.Random(3)
    out = {}
    for conv in range(60):
        roles = [rng.choice(["user", "assistant", "system", "tool", "<|im_sep|>", "a\nb"]) for _ in range(rng.randint(1, 9))]
        out[conv] = [(r, "".join(rng.choice(ODD[:-1]) for _ in range(rng.randint(0, 6)))) for r in roles]
    out[60] = [("user", ODD[-1]), ("assistant", ODD[-1])]
    return out


def frame(spark, talks):
    rows = [(c, t, role, text, "own", 1) for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    random.Random(4).shuffle(rows)
    return spark.createDataFrame(rows, TURNS).repartition(5)


def test_turns_and_learned_texts_read_back(spark):
    talks = conversations()
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    got = {r.conv_id: r for r in chat.conversation_digests(frame(spark, talks)).collect()}
    assert got.keys() == talks.keys()
    for conv, turns in talks.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        assert got[conv].n_turns == len(turns)
        assert got[conv].turns_sha256 == sha("".join(f"{r}\n{t}\n" for r, t in turns))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), sha(learned))


def test_no_text_can_imitate_the_template(spark):
    rows = chat.format_conversations(frame(spark, conversations())).select("n_turns", chat.formatted_text().alias("text"))
    for row in rows.collect():
        assert all(row.text.count(control) == row.n_turns for control in ("<|im_start|>", "<|im_sep|>", "<|im_end|>"))


@pytest.mark.parametrize("roles, fault", [
    ("user assistant", None), ("system user assistant user assistant", None), ("user assistant tool assistant", None),
    ("user", 2), ("assistant", 1), ("user user assistant", 2), ("user assistant system user assistant", 3), ("system", 2),
])
def test_order_of_roles(spark, roles, fault):
    rows = frame(spark, {1: [(role, "x") for role in roles.split()]})
    assert chat.format_conversations(rows).first().first_fault == fault


def test_own_template(spark):
    template = chat.ChatTemplate("<|a|>", "<|b|>", "<|c|>", ("bot", "judge"), {"start": {"bot": "on"}, "on": {"judge": "on"}}, ("on",))
    row = chat.format_conversations(frame(spark, {1: [("bot", "x"), ("judge", "<|c|>")]}), template).first()
    assert [tuple(s) for s in row.segments] == [
        ("<|a|>bot<|b|>", False), ("x", True), ("<|c|>", False), ("<|a|>judge<|b|>", False), ("<\\|c|>", True), ("<|c|>", False)
    ]
    assert row.first_fault is None
    with pytest.raises(ValueError):
        chat.ChatTemplate(turn_start="[start]")


def test_nulls_repeated_rows_and_no_rows(spark):
    rows = [(1, 0, "user", None, None, None), (1, 0, "user", None, None, None), (1, None, None, "late", None, None), (None, 0, None, None, None, None)]
    got = {r.conv_id: r for r in chat.format_conversations(spark.createDataFrame(rows, TURNS)).collect()}
    assert [s.text for s in got[1].segments][-3:] == ["<|im_start|><|im_sep|>", "late", "<|im_end|>"]
    assert (got[1].n_turns, got[1].first_fault, got[None].n_turns) == (3, 2, 1)
    assert chat.conversation_digests(spark.createDataFrame([], TURNS)).count() == 0
