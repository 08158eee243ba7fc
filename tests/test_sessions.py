"""Spells of sessions from a stream that stops and goes on. All requests are made up for the test."""

import datetime
import random

from trilex.streaming import sessions
from trilex.streaming.jobs import REQUEST_SCHEMA

START = datetime.datetime(2026, 3, 1)
HOUR = datetime.timedelta(hours=1)
DAY = 24 * HOUR


def expected(rows):
    by_session, out = {}, []
    for request, session, text, word, made, received in set(rows):
        if received - made <= 3 * DAY:
            by_session.setdefault(session, []).append((made, word is not None, text == "a b" and word in ("x", "y")))
    for session, asked in by_session.items():
        asked.sort()
        spell = []
        for one, after in zip(asked, [*asked[1:], None]):
            spell.append(one)
            if after is None or after[0] - one[0] > DAY:
                out.append((session, spell[0][0], spell[-1][0], len(spell), sum(s[1] for s in spell), sum(s[2] for s in spell)))
                spell = []
    return sorted(out)


def made_up_requests():
    rng = random.Random(8)
    rows = []
    for request in range(250):
        made = START + rng.randint(0, 30 * 24) * HOUR
        delay = rng.choice([0, 0, 0, 1, 50, 72, 73, 200]) * HOUR
        rows.append((request, rng.randint(1, 9), rng.choice(["a b", "c", None]), rng.choice(["x", "y", "z", None]), made, made + delay))
    # exactly a day apart is one spell, a microsecond more is two, and a late request joins two
    edge = START + datetime.timedelta(minutes=7)
    for request, (session, after) in enumerate([(20, 0 * DAY), (20, DAY), (21, 0 * DAY), (21, DAY + datetime.timedelta(microseconds=1)), (22, 0 * DAY), (22, 2 * DAY)]):
        rows.append((1000 + request, session, "a b", "x", edge + after, edge + after))
    rows.append((1010, 22, "a b", "x", edge + DAY, edge + 3 * DAY))
    return sorted(rows, key=lambda r: r[5])


def test_spells_survive_stops_and_retries(spark, out_dir):
    rows = made_up_requests()
    retried = [(at + 60 if i % 9 == 0 else at, row) for at, row in enumerate(rows) for i in ([at, at + 1] if at % 7 == 0 else [1])]
    retried = [row for _, row in sorted(retried, key=lambda pair: pair[0])]
    suggestions = sessions.suggestion_lists(spark.createDataFrame([("a", "b", "x"), ("a", "b", "y")], "w1 string, w2 string, w3 string"))
    arrivals, out = f"{out_dir}/arrivals", f"{out_dir}/stream"
    before = 0
    for start in range(0, len(retried), 60):
        part = spark.createDataFrame(retried[start : start + 60], REQUEST_SCHEMA)
        part.coalesce(1).write.mode("append").parquet(arrivals)
        sessions.follow(spark, arrivals, suggestions, out).awaitTermination()  # stops at the end of what is there
        now = sessions.spells(spark, out).count()
        assert now >= before
        before = now
    assert 0 < before < len(expected(rows))
    got = sessions.finish(spark, arrivals, suggestions, out)
    assert sorted(tuple(r) for r in got.collect()) == expected(rows)


def test_no_requests(spark, out_dir):
    spark.createDataFrame([], REQUEST_SCHEMA).write.parquet(f"{out_dir}/arrivals")
    suggestions = spark.createDataFrame([], "w1 string, w2 string, words array<string>")
    assert sessions.finish(spark, f"{out_dir}/arrivals", suggestions, f"{out_dir}/stream").count() == 0
