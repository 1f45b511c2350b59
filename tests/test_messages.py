"""Message identity, strict decoding and empty boards. All messages are made up for the test."""

from __future__ import annotations

import json
import tempfile

import pytest

from ballotbox.operators.sketches import frequent_titles
from ballotbox.plans import observe
from ballotbox.sources import ratings as rating_source, votes as vote_source
from ballotbox.sources.boards import readable_boards

ARCHIVE = "seq long, kafka_partition int, kafka_offset long, ts timestamp, msg_key string, msg_value string"


def vote(title, rating=5):
    return json.dumps({"rating": rating, "titleId": title, "currentTotalVotesCounter": 0})


def rating(title, count, total):
    return json.dumps({"ratingAverage": 5.0, "voteCount": count, "titleId": title, "titleIdCount": 0, "currentTotalVotesCounter": total})


def save(spark, name, values, parts=3):
    """A table stored as a folder of part files."""
    folder = tempfile.mkdtemp()
    rows = [(i, 0, i, None, None, v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, ARCHIVE).repartition(parts).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize(("value", "reason"), [
    (vote("a"), None), (" " + vote("a") + "\n", None), (vote("a") + vote("b"), "malformed"), (vote("a") + " junk}", "malformed"),
    (vote("a") + "] junk}", "malformed"), ("{'rating': 5, 'titleId': 'a'}", "malformed"), ('{"rating": NaN, "titleId": "a"}', "malformed"),
    ('{"rating": 99999999999999999999, "titleId": "a"}', "bad_rating"), ('{"rating": 1e30, "titleId": "a"}', "bad_rating"),
])
def test_decoding_is_strict(spark, value, reason):
    rows = spark.createDataFrame([(1, 0, 1, None, None, value)], ARCHIVE)
    assert vote_source.classify_votes(rows).first()["reason"] == reason


def test_each_message_is_judged_once(spark):
    """The reason decides on several columns, and is worked out once for all of them."""
    messages = spark.createDataFrame([(1, 0, 1, None, None, vote("a"))], ARCHIVE)
    plan = vote_source.classify_votes(messages)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("THEN malformed") == 1 and plan.count("lengthOfJsonArray") == 2


@pytest.mark.parametrize(("value", "reason"), [
    ('null {"rating": 5, "titleId": "a"}', "malformed"), ('{"rating": 5, "titleId": "a}', "malformed"), ('{"rating": 5, "titleId": "}"}', None),
    ('[{"rating": 5, "titleId": "a"}', "malformed"), ('{"rating": " 7.9 ", "titleId": "a"}', None), ('{"rating": "7x", "titleId": "a"}', "bad_rating"),
])
def test_braces_and_numbers_in_odd_places(spark, value, reason):
    row = vote_source.classify_votes(spark.createDataFrame([(1, 0, 1, None, None, value)], ARCHIVE)).first()
    assert row["reason"] == reason and row["rating"] == (None if reason else 7 if "7.9" in value else 5)


@pytest.mark.parametrize("rest", [",0]", ",0] junk", "] junk", "]", ", 0], [1", ",", " 0", "}"])
def test_text_after_the_object_is_malformed_in_every_archive(spark, rest):
    archive = lambda *values: spark.createDataFrame([(i, 0, i, None, None, v) for i, v in enumerate(values)], ARCHIVE)
    assert [r.reason for r in vote_source.classify_votes(archive(vote("a") + rest)).collect()] == ["malformed"]
    assert [r.reason for r in rating_source.classify_ratings(archive(rating("a", 1, 1) + rest)).collect()] == ["malformed"]
    board = lambda inner: json.dumps({"top10RatedMoviesSorted": inner})
    entries = json.dumps([{"titleId": "a", "ranking": 1.0}])
    found = readable_boards(archive(board(entries), board(entries) + rest, board(entries + rest), board(entries + rest + "]")))
    assert [r.board_seq for r in found.collect()] == [0]


def test_metrics_without_boards(spark):
    folder = save(spark, "vote_messages", [vote("a")] * 5)
    found = {r[0]: r[1] for r in observe.observe_stage(spark, folder, min_votes=100).collect()}
    assert (found["votes"], found["titles"], found["boards"], found["qualifying_updates"]) == (5, 1, 0, 0)


def test_small_support_is_honoured(spark):
    votes = spark.range(30_000).selectExpr("CASE WHEN id < 3 THEN 'rare' ELSE concat('t', id % 10) END AS title_id")
    assert "rare" in {r.title_id for r in frequent_titles(votes, 1e-4 * 0.9).collect()}
