"""Reports against brute force over small tables. All votes, boards and ids are made up for the tests."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from pyspark.sql import functions as F

from ballotbox.functions.single import nearest_sum
from ballotbox.operators import board_lag, reports
from ballotbox.plans.reports import title_id_repair


def test_nearest_sum_is_exact(spark):
    draw = random.Random(2)
    pairs = [(0.5, 1), (-0.5, 1), (2.5, 3), (7.3333335, 3), (0.1, 5), (0.0, 7), (56.25, 2), (0.5, (1 << 50) + 1), (7.3333335, (1 << 40) + 12345)]
    pairs += [(draw.uniform(-10, 10), draw.randrange(1 << draw.randrange(1, 48))) for _ in range(200)]
    pairs = [(float(np.float32(a)), n) for a, n in pairs]
    rows = spark.createDataFrame([(i, a, n) for i, (a, n) in enumerate(pairs)], "i int, a float, n long")
    got = dict(rows.select("i", nearest_sum(F.col("a"), F.col("n"))).collect())
    assert got == {i: int((Decimal(a) * n).quantize(Decimal(1), ROUND_HALF_UP)) for i, (a, n) in enumerate(pairs)}


def test_missing_votes_with_clocks_far_apart(spark):
    draw = random.Random(5)
    votes = [(10 * i, 10 * i + draw.choice([0, 3, -900, 1500, draw.randrange(-3000, 3000)])) for i in range(400)]
    boards = [(i, draw.randrange(-20, 4100), draw.randrange(-500, 5000)) for i in range(150)]
    boards += [(1000 + i, *boards[0][1:]) for i in range(3)]
    line = board_lag.along_arrival(
        spark.createDataFrame(votes, "seq long, cast_at long"),
        spark.createDataFrame(boards, "board_seq long, seq long, published long")).checkpoint()
    got = {r.board_seq: (r.missing_votes, r.oldest_missing) for r in board_lag.missing_votes(line).collect()}
    late = {b: [at for s, at in votes if s > seq and at <= published] for b, seq, published in boards}
    assert got == {b: (len(x), min(x, default=None)) for b, x in late.items()}


def test_votes_in_time_carry_nothing_but_their_time(spark):
    votes = spark.createDataFrame([(10 * i, 10 * i) for i in range(200)] + [(2001, 9000)], "seq long, cast_at long")
    boards = spark.createDataFrame([(i, 100 * i, 100 * i + 25) for i in range(25)], "board_seq long, seq long, published long")
    line = board_lag.along_arrival(votes, boards).filter("board_seq IS NULL").drop("board_seq", "published").collect()
    filled = {r.cast_at: sum(x is not None for x in r) for r in line}
    assert len(filled) == 201 and filled.pop(9000) == 2 and set(filled.values()) == {1}


def test_votes_between_the_same_boards_are_one_row(spark):
    votes = spark.createDataFrame([(i // 100, 50 + i) for i in range(1000)], "place long, cast_at long")
    boards = spark.createDataFrame([(100,), (600,), (5000,)], "published long")
    got = {(r.place, r.published): r.votes for r in board_lag.published_before(votes, boards).collect()}
    want = {(i, 100 if i < 5 else 600): 100 for i in range(1, 10) if i != 5} | {(0, 100): 49, (5, 100): 51, (5, 600): 49}
    assert got == want


def test_thresholds_with_ties(spark):
    draw = random.Random(8)
    titles = [(f"t{i:03}", float(draw.randrange(12)), draw.randrange(1, 60)) for i in range(300)]
    scored = spark.createDataFrame(titles, "title_id string, score float, vote_count long").selectExpr(
        "*", "0F AS rating_average", "1L AS total_votes", "1L AS title_count")
    got = {r.title_id: (r.lowest_min_votes, r.highest_min_votes) for r in reports.board_by_threshold(scored, 3).collect()}
    want: dict[str, list[int]] = {}
    for m in range(60):
        for title, _, _ in sorted((t for t in titles if t[2] > m), key=lambda t: (-t[1], t[0]))[:3]:
            want.setdefault(title, []).append(m)
    assert got == {t: (min(m), max(m)) for t, m in want.items()}
