"""Queries without a reference statement, checked by round trips and brute-force equivalents."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from ballotbox.operators import sketches as sketch_operators
from ballotbox.plans import boards, history, observe, partitioned, ratings, sketches, state, votes
from ballotbox.sources import boards as board_source
from tests.compare import duck, normalise

SF = "sf0.01"


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/{SF}"


def _rows(df, cols=None):
    cols = cols or list(df.columns)
    return normalise(df.select(*cols).toPandas(), cols)


def test_write_ratings_round_trip(spark, data_dir):
    msgs = history.write_ratings(spark, data_dir)
    parsed = msgs.select(
        "seq", "msg_key", F.from_json("msg_value", "ratingAverage float, voteCount long, titleId string, "
                                      "titleIdCount long, currentTotalVotesCounter long").alias("m")
    )
    back = parsed.select(
        "seq", F.col("m.titleId").alias("title_id"), F.col("m.ratingAverage").alias("rating_average"),
        F.col("m.voteCount").alias("vote_count"), F.col("m.currentTotalVotesCounter").alias("total_votes"),
    )
    assert msgs.filter(~F.col("msg_value").startswith('{"ratingAverage":')).count() == 0
    assert parsed.filter(F.col("m.titleIdCount") != 0).count() == 0
    d = votes.load_votes(spark, data_dir, "check")
    assert _rows(back).equals(_rows(history.rating_updates(d.rows, d.width)))


def test_write_leaderboard_round_trip(spark, data_dir):
    msgs = history.write_leaderboard(spark, data_dir).collect()
    hist = history.top_rated_history(spark, data_dir).toPandas()
    assert {m.msg_key for m in msgs} == {"COMMON-STATIC-KEY"}
    assert len(msgs) == hist["board_seq"].nunique()
    sample = {m.seq: m.msg_value for m in msgs[:50]}
    for seq, value in sample.items():
        entries = json.loads(json.loads(value)["top10RatedMoviesSorted"])
        assert list(entries[0]) == ["ratingAveragePerTitle", "voteCountPerTitle", "voteCountTotal", "titleId",
                                    "ranking", "titleIdCount"]
        want = hist[hist.board_seq == seq].sort_values("rank")
        assert [e["titleId"] for e in entries] == list(want.title_id)


def test_board_changes_and_tenure_follow_history(spark, data_dir):
    hist = history.top_rated_history(spark, data_dir).toPandas()
    boards_by_seq = {s: set(g.title_id) for s, g in hist.groupby("board_seq")}
    prev, expected = set(), set()
    for s in sorted(boards_by_seq):
        now = boards_by_seq[s]
        expected |= {(s, t, "enter") for t in now - prev} | {(s, t, "exit") for t in prev - now}
        prev = now
    got = {tuple(r) for r in history.board_changes(spark, data_dir).collect()}
    assert got == expected
    tenure = {r.title_id: r for r in history.title_board_tenure(spark, data_dir).collect()}
    for t, g in hist.groupby("title_id"):
        r = tenure[t]
        assert (r.boards, r.best_rank, r.first_board_seq, r.last_board_seq) == (
            len(g), g["rank"].min(), g.board_seq.min(), g.board_seq.max())


def test_leaderboard_as_of_is_last_board_before_cutoff(spark, data_dir):
    cutoff = history.default_cutoff(spark, data_dir)
    hist = history.top_rated_history(spark, data_dir).toPandas()
    last = hist[hist.board_seq <= cutoff].board_seq.max()
    want = hist[hist.board_seq == last].drop(columns="board_seq")
    got = history.leaderboard_as_of(spark, data_dir, cutoff)
    assert _rows(got).equals(normalise(want, list(got.columns)))


def test_partition_local_with_one_partition_is_global(spark, data_dir):
    local = partitioned.partition_local_ratings(spark, data_dir, partitions=1).drop("processing_partition")
    assert _rows(local).equals(_rows(votes.score_changelog(spark, data_dir), list(local.columns)))


def test_snapshot_merge_and_resume_agree(spark, data_dir):
    merged = state.merge_title_state(spark, data_dir).toPandas().set_index("title_id")
    old = duck(data_dir, "SELECT * FROM title_state").set_index("title_id")
    totals = votes.title_totals(spark, data_dir).toPandas().set_index("title_id")
    for t, row in merged.iterrows():
        before = old.loc[t] if t in old.index else None
        new = totals.loc[t] if t in totals.index else None
        base_sum = 0 if before is None else before.rating_sum
        base_count = 0 if before is None else before.vote_count
        assert row.rating_sum == base_sum + (0 if new is None else new.rating_sum)
        assert row.vote_count == base_count + (0 if new is None else new.vote_count)
        if new is None:
            assert row.total_votes == before.total_votes
    resumed = state.resume_ratings(spark, data_dir).toPandas()
    last = resumed.sort_values("seq").groupby("title_id").tail(1).set_index("title_id")
    for t, row in last.iterrows():
        assert (row.rating_sum, row.vote_count, row.total_votes) == (
            merged.loc[t].rating_sum, merged.loc[t].vote_count, merged.loc[t].total_votes)


def test_title_vote_snapshot_matches_totals(spark, data_dir):
    snap = state.title_vote_snapshot(spark, data_dir).drop("last_seq", "last_ts")
    assert _rows(snap).equals(_rows(votes.title_totals(spark, data_dir)))


def test_observe_stage_laws(spark, data_dir):
    m = {r.metric: r.value for r in observe.observe_stage(spark, data_dir).collect()}
    q = votes.vote_quarantine(spark, data_dir).groupBy("reason").count().collect()
    reasons = {r.reason: r["count"] for r in q}
    assert m["messages"] == m["votes"] + m["null_value"] + m["malformed"] + m["bad_rating"] + m["no_title"]
    assert all(m[r] == reasons.get(r, 0) for r in ["null_value", "malformed", "bad_rating", "no_title"])
    assert m["votes"] == votes.read_votes(spark, data_dir).count()
    assert m["titles"] == votes.title_totals(spark, data_dir).count()
    assert m["boards"] == history.top_rated_history(spark, data_dir).select("board_seq").distinct().count()
    assert m["archive_copies"] == m["rows"] - m["messages"]


def test_sketches_within_bounds(spark, data_dir):
    exact = votes.title_totals(spark, data_dir).toPandas()
    est = sketches.approx_distinct_titles(spark, data_dir).first().titles
    assert abs(est - len(exact)) <= 0.02 * len(exact)
    n = exact.vote_count.sum()
    heavy = {r.title_id: r.votes for r in sketches.approx_heavy_titles(spark, data_dir).collect()}
    counts = dict(zip(exact.title_id, exact.vote_count))
    assert {t for t, c in counts.items() if c >= 0.01 * n} <= set(heavy)
    assert all(counts[t] >= 0.009 * n and abs(v - counts[t]) <= 0.001 * n for t, v in heavy.items())


def test_read_leaderboard_resorts_and_caps(spark):
    # Boards made up for the test: out of order, over-long, a repeated entry, an inline array, cut-off text.
    def entry(t, s):
        return {"ratingAveragePerTitle": 5.0, "voteCountPerTitle": 600, "voteCountTotal": 6000,
                "titleId": t, "ranking": s, "titleIdCount": 10}
    long_board = [entry(f"t{i:02d}", float(i)) for i in range(12)] + [entry("t05", 5.0)]
    rows = [
        (1, json.dumps({"top10RatedMoviesSorted": json.dumps(long_board)})),
        (2, json.dumps({"top10RatedMoviesSorted": json.dumps([entry("b", 1.0), entry("a", 1.0)])})),
        (3, json.dumps({"top10RatedMoviesSorted": []})),
        (4, '{"top10RatedMoviesSorted":"[{\\"titleId'),
        (5, json.dumps({"top10RatedMoviesSorted": "[]"})),
    ]
    df = spark.createDataFrame([(s, 0, s, None, None, v) for s, v in rows],
                               "seq long, kafka_partition int, kafka_offset long, ts timestamp, msg_key string, msg_value string")
    readable = board_source.readable_boards(df)
    assert sorted(r.board_seq for r in readable.collect()) == [1, 2, 5]
    ranked = board_source.ranked_board_rows(readable).orderBy("board_seq", "rank").collect()
    assert [r.title_id for r in ranked if r.board_seq == 1] == [f"t{i:02d}" for i in range(11, 1, -1)]
    assert [r.title_id for r in ranked if r.board_seq == 2] == ["a", "b"]
    shape = {r.board_seq: r for r in board_source.board_shape(readable).collect()}
    assert (shape[1].entries, shape[1].out_of_order, shape[1].over_cap, shape[1].repeated_title) == (13, True, True, True)
    assert (shape[2].out_of_order, shape[5].empty) == (True, True)
    assert board_source.latest_board(readable).count() == 0
    check = board_source.board_score_check(readable).filter("board_seq = 2").collect()
    assert all(r.expected == 5.0 and not r.matches for r in check)


def test_compact_archive_keeps_one_row_per_seq(spark, data_dir):
    compacted = boards.compact_vote_archive(spark, data_dir)
    n = duck(data_dir, "SELECT count(DISTINCT seq) AS n FROM vote_messages").n[0]
    assert compacted.count() == n == compacted.select("seq").distinct().count()


def test_rating_audit_rules(spark, data_dir):
    got = {(r.seq, r.issue) for r in ratings.rating_stream_audit(spark, data_dir).collect()}
    want = duck(data_dir, """
      WITH m AS (SELECT seq, any_value(msg_key) AS msg_key, any_value(kafka_partition) AS p,
                        any_value(msg_value) AS v FROM rating_messages GROUP BY seq),
      u AS (SELECT seq, msg_key, p, v->>'$.titleId' AS t,
                   CAST(trunc(TRY_CAST(v->>'$.voteCount' AS DECIMAL(38,18))) AS BIGINT) AS vc,
                   CAST(trunc(TRY_CAST(v->>'$.currentTotalVotesCounter' AS DECIMAL(38,18))) AS BIGINT) AS tv
            FROM m WHERE v IS NOT NULL AND json_valid(v) AND v->>'$.titleId' IS NOT NULL),
      w AS (SELECT *, lag(coalesce(vc,0)) OVER (PARTITION BY t ORDER BY seq) AS pvc,
                   lag(coalesce(tv,0)) OVER (PARTITION BY p ORDER BY seq) AS ptv FROM u)
      SELECT seq, 'null_key' AS issue FROM w WHERE msg_key IS NULL
      UNION ALL SELECT seq, 'key_mismatch' FROM w WHERE msg_key IS NOT NULL AND msg_key <> t
      UNION ALL SELECT seq, 'count_step' FROM w WHERE pvc IS NOT NULL AND coalesce(vc,0) <> pvc + 1
      UNION ALL SELECT seq, 'counter_backwards' FROM w WHERE ptv IS NOT NULL AND coalesce(tv,0) <= ptv
    """)
    assert got == set(zip(want.seq, want.issue))


def test_approx_top_rated_equals_exact_board_when_all_candidates_are_frequent(spark, data_dir):
    approx = sketches.approx_top_rated(spark, data_dir)
    exact = votes.top_rated_current_totals(spark, data_dir)
    assert _rows(approx).equals(_rows(exact))


def test_collect_leaderboard_holds_top_k_in_order(spark, data_dir):
    board = ratings.collect_leaderboard(spark, data_dir).first()
    ranked = ratings.top_k(spark, data_dir).orderBy("rank").collect()
    assert board.size == len(ranked)
    assert [e.title_id for e in board.entries] == [r.title_id for r in ranked]


def test_leaderboard_as_of_edges(spark, data_dir):
    lo, hi = duck(data_dir, "SELECT min(seq) AS lo, max(seq) AS hi FROM vote_messages").iloc[0]
    assert history.leaderboard_as_of(spark, data_dir, int(lo) - 1).count() == 0
    above = history.leaderboard_as_of(spark, data_dir, int(hi) + 1)
    assert _rows(above).equals(_rows(votes.top_rated(spark, data_dir)))


def test_approx_top_rated_keeps_every_title_over_the_threshold(spark):
    """30,000 titles with one vote each hide one with four. All votes are made up for the test."""
    votes = spark.range(30_004).selectExpr("id AS seq", "if(id < 4, 'few', concat('t', id)) AS title_id", "5L AS rating")
    assert [r.title_id for r in sketch_operators.approx_top_rated(votes, min_votes=3).collect()] == ["few"]
