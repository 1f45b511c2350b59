"""Boards over time: sparse and bursty updates, reruns of sinks, archived boards and live publishing."""

from __future__ import annotations

import tempfile

import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from ballotbox.operators import history as boards_over_time
from ballotbox.operators.ordering import Buckets, ordered_scan, suggest_bucket_width
from ballotbox.plans import archived_boards, history, votes
from ballotbox.plans.partitioned import partition_local_entries

SCHEMA = "pos long, board_seq long, title_id string, score float, rating_average float, vote_count long, total_votes long, title_count long, qualifies boolean, can_emit boolean"


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


def entry(pos, title, score, qualifies=True, can_emit=True):
    return (pos, pos, title, float(score), 1.0, 1, 1, 1, qualifies, can_emit)


def plain_boards(rows, k):
    """Every board by replaying the updates one after the other."""
    now, out = {}, {}
    for r in sorted(rows):
        before = now.get(r[2])
        now[r[2]] = r
        if r[9] and (r[8] or (before and before[8])):
            best = sorted((x for x in now.values() if x[8]), key=lambda x: (-x[3], x[2]))[:k]
            out[r[0]] = [(i + 1, x[2]) for i, x in enumerate(best)]
    return out


@pytest.mark.parametrize("case", ["burst", "retractions", "carried"])
def test_boards_equal_a_replay(spark, case):
    if case == "burst":  # one early board, then many in a row after a long gap
        rows = [entry(1, "a", 5)] + [entry(1_000_000 + i, f"t{i * 7 % 13}", i * 31 % 17, i % 5 > 0) for i in range(150)]
    elif case == "retractions":  # a batch in which every title falls below the threshold
        rows = [entry(0, f"t{i}", i, can_emit=False) for i in range(80)] + [entry(i + 1, f"t{i}", i, False) for i in range(80)]
    else:
        rows = [entry(0, f"t{i}", i % 9, i % 3 > 0, False) for i in range(50)] + [entry(i + 1, f"t{i % 60}", i % 11, i % 4 > 0) for i in range(140)]
    got, emitted = boards_over_time.boards_at(spark.createDataFrame(rows, SCHEMA), k=3)
    want = plain_boards(rows, 3)
    assert {r.pos for r in emitted.collect()} == set(want)
    assert sorted((r.pos, r["rank"], r.title_id) for r in got.collect()) == sorted((p, *x) for p, board in want.items() for x in board)


def test_only_contenders_are_compared(spark):
    """Made-up entries of 60 titles, of which few ever reach the board; the rest is left out and the boards stay the same."""
    rows = [entry(i, f"t{i % 60:02}", i % 60 + i * 7919 % 5) for i in range(6000)]
    placed = boards_over_time.numbered_boards(spark.createDataFrame(rows, SCHEMA)).checkpoint()
    kept = boards_over_time.contenders(placed, 5999, k=3, block_boards=16)
    assert kept.count() < 1000
    got = boards_over_time.boards_of(placed, placed.filter("emits"), k=3, block_boards=16)
    want = plain_boards(rows, 3)
    assert sorted((r.pos, r["rank"], r.title_id) for r in got.collect()) == sorted((p, *x) for p, board in want.items() for x in board)


@pytest.mark.parametrize("query", ["top_rated_history", "title_rank_changes", "board_changes"])
def test_boards_are_not_shuffled(spark, data_dir, query):
    """Boards hold ten times the rows of the entries that they are made of, so only entries may move."""
    plan = getattr(history, query)(spark, data_dir, min_votes=20)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("Join")]


def test_rank_changes_cross_the_borders_of_blocks(spark):
    updates = [(i + 1, f"t{i * 7 % 13}", i * 31 % 17) for i in range(100)]
    later = {pos: next((p for p, t, _ in updates if t == title and p > pos), None) for pos, title, _ in updates}
    rows = [(*entry(*u), later[u[0]]) for u in updates]
    placed = boards_over_time.numbered_boards(spark.createDataFrame(rows, f"{SCHEMA}, next_pos long"), counts_rise=True)
    lists = boards_over_time.board_lists(placed, placed, k=3, block_boards=8, previous=True)
    boards = plain_boards([r[:10] for r in rows], 3)
    want = set()
    for pos in boards:
        now, before = ({t: rank for rank, t in boards.get(p, [])} for p in (pos, pos - 1))
        want |= {(pos, t, now.get(t), before.get(t)) for t in {*now, *before}}
    assert {tuple(r)[:4] for r in boards_over_time.title_rank_changes(lists).collect()} == want
    got = {tuple(r) for r in boards_over_time.board_changes(lists).collect()}
    assert got == {(p, t, "exit" if now is None else "enter") for p, t, now, before in want if now is None or before is None}


def test_a_rerun_of_a_sink_leaves_one_set(spark, data_dir):
    for write in (history.write_ratings, history.write_leaderboard):
        folder = f"{tempfile.mkdtemp(prefix='ballotbox-sink-')}/messages"
        first = sorted(map(tuple, write(spark, data_dir, location=folder).collect()))
        assert first and sorted(map(tuple, write(spark, data_dir, location=folder).collect())) == first


def test_boards_by_position_are_the_boards_as_of_it(spark, data_dir):
    seqs = sorted(r.seq for r in votes.read_votes(spark, data_dir).select("seq").collect())
    asked = [seqs[0] - 1, seqs[len(seqs) // 2], seqs[len(seqs) // 2], seqs[-1] + 5]
    positions = spark.createDataFrame(list(enumerate(asked)), "board_seq long, vote_seq long")
    got = archived_boards.boards_by_position(spark, data_dir, positions, 20, 10).collect()
    for board, seq in enumerate(asked):
        want = [tuple(r) for r in history.leaderboard_as_of(spark, data_dir, seq, 20, 10).collect()]
        assert sorted(tuple(r)[1:] for r in got if r.board_seq == board) == sorted(want)


def test_compared_boards_name_the_difference(spark):
    schema = "board_seq long, rank int, title_id string, score float, rating_average float, vote_count long, total_votes long, title_count long"
    row = lambda rank, title, votes=9, board=1: (board, rank, title, 1.0, 1.0, votes, 1, 1)
    archived = spark.createDataFrame([row(1, "a"), row(2, "b"), row(3, "d"), row(4, None), row(5, "e")], schema)
    job = spark.createDataFrame([row(1, "a"), row(2, "b", None), row(3, "e"), row(4, "x"), row(1, "z", board=2)], schema)
    got = {(r.board_seq, r["rank"]): (r.result, r.archived_title_job_rank) for r in archived_boards.compare_boards(archived, job).collect()}
    assert got == {(1, 1): ("equal", 1), (1, 2): ("values_differ", 2), (1, 3): ("title_differs", None), (1, 4): ("title_differs", None),
                   (1, 5): ("archive_only", 3), (2, 1): ("job_only", None)}


def test_counters_of_several_partitions_equal_a_count_by_hand(spark):
    rows = [(1, "a", 5), (2, "b", 7), (3, "a", 6), (4, "c", 8), (5, "b", 9), (6, "c", 2)]
    known = spark.createDataFrame([("a", 0), ("b", 1), ("c", 0)], "title_id string, processing_partition int")
    got = partition_local_entries(spark.createDataFrame(rows, "seq long, title_id string, rating long"), Buckets(0, 2), 1, known)
    assert {r.seq: (r.processing_partition, r.total_votes, r.title_count, r.vote_count) for r in got.collect()} == {
        1: (0, 1, 1, 1), 2: (1, 1, 1, 1), 3: (0, 2, 1, 2), 4: (0, 3, 2, 1), 5: (1, 2, 1, 2), 6: (0, 4, 2, 2)}


def test_votes_stamped_with_both_counters_are_shuffled_once(spark):
    votes = spark.range(60).selectExpr("id AS seq", "concat('t', id * id % 7) AS title_id", "id % 10 AS rating")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # a plan shows its reused shuffles only then
    try:
        entries = history.positioned_entries(votes, Buckets(0, 10), 0)
        plan = entries._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert plan.count("ReusedExchange [seq") == 1
    following = {r["pos"]: r["next_pos"] for r in entries.collect()}
    titles = [r["title_id"] for r in votes.orderBy("seq").collect()]
    assert following == {i + 1: next((j + 1 for j in range(i + 1, len(titles)) if titles[j] == t), None) for i, t in enumerate(titles)}


def test_large_scans_are_dealt_out_by_rows(spark):
    """Columns that compress well look small to Spark, which would give all these votes to four tasks."""
    votes = spark.range(20_000).selectExpr("id AS seq", "concat('t', id % 50) AS title_id").repartition(4)
    width = suggest_bucket_width(votes, "seq", rows_per_bucket=1000)
    for keys in ([], ["title_id"]):
        counted = ordered_scan(votes, ["seq"], width, keys=keys, sums={"n": F.lit(1)})
        per_task = [r["count"] for r in counted.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(per_task) == 20_000 and max(per_task) <= 4000
        assert counted.agg(F.max("n")).first()[0] == (400 if keys else 20_000)


def test_boards_of_a_block_are_read_in_parts():
    """More boards than are read off at a time, and one without entries; the reader is sent to workers as it is here."""
    names = boards_over_time.FIELDS
    offers = [dict(dict.fromkeys(names), title_id=t, start=a, end=b) for t, a, b in (("a", 0, 2000), ("b", 1000, 3000), ("c", 0, 3000))]
    batch = pa.RecordBatch.from_pylist([{"_boards": [{"board": i} for i in range(2500)], "_offers": offers}, {"_boards": [{"board": 7}], "_offers": offers[1:2]}])
    sent = cloudpickle.dumps(boards_over_time.board_reader(["board"], {"entries": 0}, 2))
    got = [r for out in cloudpickle.loads(sent)(iter([batch])) for r in out.to_pylist()]
    want = [(i, ["ac", "ab", "bc"][i // 1000]) for i in range(2500)] + [(7, "")]
    assert [(r["board"], "".join(e["title_id"] for e in r["entries"])) for r in got] == want
