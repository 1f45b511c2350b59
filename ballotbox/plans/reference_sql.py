"""Reference SQL (DuckDB dialect) stating what several queries return.

Each constant is a self-contained query over the raw tables registered as
views under their own names (vote_messages, rating_messages, events, ...).
They use plain windows and inequality joins, which is fine for checking
small tables, and serve as independent tests of the Spark plans.
"""

# Votes decoded from vote_messages: one message per seq, reason of rejection.
VOTES_CTE = """
WITH msg AS (
  SELECT seq, any_value(kafka_partition) AS kafka_partition, any_value(kafka_offset) AS kafka_offset,
         any_value(ts) AS ts, any_value(msg_value) AS msg_value,
         CASE WHEN json_valid(any_value(msg_value)) THEN any_value(msg_value) END AS j
  FROM vote_messages GROUP BY seq
), parsed AS (
  SELECT *, CASE
      WHEN msg_value IS NULL THEN 'null_value'
      WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed'
      WHEN json_type(j, '$.rating') = 'VARCHAR'
           AND TRY_CAST(j->>'$.rating' AS DECIMAL(38,18)) IS NULL THEN 'bad_rating'
      WHEN json_type(j, '$.rating') NOT IN ('NULL', 'VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
           THEN 'bad_rating'
      WHEN j->>'$.titleId' IS NULL THEN 'no_title'
    END AS reason
  FROM msg
), votes AS (
  SELECT seq, j->>'$.titleId' AS title_id,
         COALESCE(CAST(trunc(TRY_CAST(j->>'$.rating' AS DECIMAL(38,18))) AS BIGINT), 0) AS rating,
         ts
  FROM parsed WHERE reason IS NULL
)
"""

READ_VOTES_SQL = VOTES_CTE + "SELECT seq, title_id, rating FROM votes"

KEY_BY_TITLE_SQL = VOTES_CTE + "SELECT title_id, seq, rating FROM votes"

STREAM_RATINGS_SQL = VOTES_CTE + """
SELECT seq, title_id,
       CAST(CAST(sum(rating) OVER w AS FLOAT) / CAST(count(*) OVER w AS FLOAT) AS FLOAT) AS rating_average,
       CAST(count(*) OVER w AS BIGINT) AS vote_count,
       CAST(row_number() OVER (ORDER BY seq) AS BIGINT) AS total_votes
FROM votes WINDOW w AS (PARTITION BY title_id ORDER BY seq)
"""

VOTE_QUARANTINE_SQL = VOTES_CTE + """
SELECT seq, kafka_partition, kafka_offset, msg_value, reason FROM parsed WHERE reason IS NOT NULL
"""

RUNNING_VOTE_TOTAL_SQL = VOTES_CTE + """
SELECT seq, title_id, CAST(row_number() OVER (ORDER BY seq) AS BIGINT) AS total_votes FROM votes
"""

RATING_CHANGELOG_SQL = VOTES_CTE + """
SELECT seq, title_id,
       CAST(sum(rating) OVER (PARTITION BY title_id ORDER BY seq) AS BIGINT) AS rating_sum,
       CAST(count(*) OVER (PARTITION BY title_id ORDER BY seq) AS BIGINT) AS vote_count,
       CAST(row_number() OVER (ORDER BY seq) AS BIGINT) AS total_votes
FROM votes
"""

# Per-title totals as of each title's last vote.
TITLE_TOTALS_SQL = VOTES_CTE + """
, numbered AS (SELECT *, row_number() OVER (ORDER BY seq) AS total_votes FROM votes)
SELECT title_id, CAST(sum(rating) AS BIGINT) AS rating_sum, CAST(count(*) AS BIGINT) AS vote_count,
       CAST(arg_max(total_votes, seq) AS BIGINT) AS total_votes
FROM numbered GROUP BY title_id
"""

RATING_AVERAGE_SQL = VOTES_CTE + """
, numbered AS (SELECT *, row_number() OVER (ORDER BY seq) AS total_votes FROM votes)
SELECT title_id,
       CAST(CAST(sum(rating) AS FLOAT) / CAST(count(*) AS FLOAT) AS FLOAT) AS rating_average,
       CAST(count(*) AS BIGINT) AS vote_count, CAST(arg_max(total_votes, seq) AS BIGINT) AS total_votes
FROM numbered GROUP BY title_id
"""

# Entry of every vote: the title's sums so far, votes so far, titles so far, score.
VOTE_ENTRIES_CTE = """
, numbered AS (
  SELECT seq, title_id,
         sum(rating) OVER (PARTITION BY title_id ORDER BY seq) AS rating_sum,
         count(*) OVER (PARTITION BY title_id ORDER BY seq) AS vote_count,
         row_number() OVER (ORDER BY seq) AS total_votes,
         CASE WHEN row_number() OVER (PARTITION BY title_id ORDER BY seq) = 1 THEN 1 ELSE 0 END AS first_vote
  FROM votes
), entries AS (
  SELECT seq, title_id, CAST(rating_sum AS BIGINT) AS rating_sum, CAST(vote_count AS BIGINT) AS vote_count,
         CAST(total_votes AS BIGINT) AS total_votes,
         CAST(sum(first_vote) OVER (ORDER BY seq) AS BIGINT) AS title_count,
         CAST(CAST(rating_sum AS FLOAT) / CAST(vote_count AS FLOAT) AS FLOAT) AS rating_average
  FROM numbered
), scored AS (
  SELECT *, CAST(CAST(CAST(vote_count AS FLOAT) /
              CAST(CAST(total_votes AS FLOAT) / CAST(title_count AS FLOAT) AS FLOAT) AS FLOAT)
              * rating_average AS FLOAT) AS score
  FROM entries
)
"""


def _top_rated(min_votes: int, k: int) -> str:
    return VOTES_CTE + VOTE_ENTRIES_CTE + f"""
, last AS (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY seq DESC) = 1)
SELECT CAST(row_number() OVER (ORDER BY score DESC, title_id) AS INTEGER) AS rank,
       title_id, score, rating_average, vote_count, total_votes, title_count
FROM last WHERE vote_count > {min_votes}
ORDER BY score DESC, title_id LIMIT {k}
"""


TOP_RATED_SQL = _top_rated(500, 10)

FULL_RANKING_SQL = VOTES_CTE + VOTE_ENTRIES_CTE + """
, last AS (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY seq DESC) = 1)
SELECT CAST(row_number() OVER (ORDER BY score DESC, title_id) AS INTEGER) AS rank,
       title_id, score, rating_average, vote_count, total_votes, title_count
FROM last WHERE vote_count > 500
"""

SCORE_CHANGELOG_SQL = VOTES_CTE + VOTE_ENTRIES_CTE + """
SELECT seq, title_id, rating_average, vote_count, total_votes, title_count, score, vote_count > 500 AS qualifies
FROM scored
"""

# Every board after each vote on a qualifying title: a plain inequality join.
VOTE_HISTORY_CTE = VOTES_CTE + VOTE_ENTRIES_CTE + """
, spans AS (
  SELECT *, lead(seq) OVER (PARTITION BY title_id ORDER BY seq) AS next_seq FROM scored
), emits AS (SELECT seq AS board_seq FROM scored WHERE vote_count > 500)
, hist AS (
  SELECT board_seq, CAST(rank AS INTEGER) AS rank, title_id, score, rating_average, vote_count, total_votes,
         title_count
  FROM (
    SELECT e.board_seq, s.*, row_number() OVER (PARTITION BY e.board_seq ORDER BY s.score DESC, s.title_id) AS rank
    FROM emits e JOIN spans s
      ON s.seq <= e.board_seq AND (s.next_seq IS NULL OR s.next_seq > e.board_seq) AND s.vote_count > 500
  ) WHERE rank <= 10
)
"""

TOP_RATED_HISTORY_SQL = VOTE_HISTORY_CTE + "SELECT * FROM hist"

TITLE_BOARD_TENURE_SQL = VOTE_HISTORY_CTE + """
SELECT title_id, CAST(count(*) AS BIGINT) AS boards, CAST(min(rank) AS INTEGER) AS best_rank,
       min(board_seq) AS first_board_seq, max(board_seq) AS last_board_seq
FROM hist GROUP BY title_id
"""

BOARD_CHANGES_SQL = VOTE_HISTORY_CTE + """
, boards AS (SELECT board_seq, lag(board_seq) OVER (ORDER BY board_seq) AS prev FROM (SELECT DISTINCT board_seq FROM hist))
, now AS (SELECT board_seq, title_id FROM hist)
, before AS (SELECT b.board_seq, h.title_id FROM boards b JOIN hist h ON h.board_seq = b.prev)
SELECT board_seq, title_id, 'enter' AS change FROM (SELECT * FROM now EXCEPT SELECT * FROM before)
UNION ALL
SELECT board_seq, title_id, 'exit' AS change FROM (SELECT * FROM before EXCEPT SELECT * FROM now)
"""

TITLE_RANK_CHANGES_SQL = VOTE_HISTORY_CTE + """
, boards AS (SELECT board_seq, lag(board_seq) OVER (ORDER BY board_seq) AS prev FROM (SELECT DISTINCT board_seq FROM hist))
, before AS (SELECT b.board_seq, h.title_id, h.rank FROM boards b JOIN hist h ON h.board_seq = b.prev)
SELECT board_seq, title_id, n.rank, b.rank AS previous_rank, b.rank - n.rank AS rank_change
FROM hist n FULL JOIN before b USING (board_seq, title_id)
"""

WEEKLY_TOP_RATED_SQL = VOTES_CTE + """
, dated AS (
  SELECT *, CAST(date_trunc('week', ts AT TIME ZONE 'UTC') AS DATE) AS week_start FROM votes
), numbered AS (
  SELECT week_start, seq, row_number() OVER (PARTITION BY week_start ORDER BY seq) AS total_votes FROM dated
), titles AS (
  SELECT week_start, title_id, min(seq) AS first_seq, max(seq) AS last_seq, sum(rating) AS rating_sum,
         count(*) AS vote_count
  FROM dated GROUP BY week_start, title_id
), entries AS (
  SELECT t.week_start, t.title_id, CAST(CAST(t.rating_sum AS FLOAT) / CAST(t.vote_count AS FLOAT) AS FLOAT) AS rating_average,
         CAST(t.vote_count AS BIGINT) AS vote_count, CAST(n.total_votes AS BIGINT) AS total_votes,
         CAST((SELECT count(*) FROM titles o WHERE o.week_start = t.week_start AND o.first_seq <= t.last_seq) AS BIGINT)
           AS title_count
  FROM titles t JOIN numbered n ON n.seq = t.last_seq
), scored AS (
  SELECT *, CAST(CAST(CAST(vote_count AS FLOAT) / CAST(CAST(total_votes AS FLOAT) / CAST(title_count AS FLOAT) AS FLOAT)
              AS FLOAT) * rating_average AS FLOAT) AS score
  FROM entries WHERE vote_count > 500
)
SELECT week_start, CAST(row_number() OVER (PARTITION BY week_start ORDER BY score DESC, title_id) AS INTEGER) AS rank,
       title_id, score, rating_average, vote_count, total_votes, title_count
FROM scored QUALIFY rank <= 10
"""

TOP_RATED_CURRENT_TOTALS_SQL = VOTES_CTE + """
, per AS (SELECT title_id, sum(rating) AS rs, count(*) AS vc FROM votes GROUP BY title_id)
, tot AS (SELECT sum(vc) AS n, count(*) AS t FROM per)
, scored AS (
  SELECT title_id, CAST(CAST(rs AS FLOAT) / CAST(vc AS FLOAT) AS FLOAT) AS rating_average,
         CAST(vc AS BIGINT) AS vote_count, CAST(n AS BIGINT) AS total_votes, CAST(t AS BIGINT) AS title_count
  FROM per, tot
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, title_id) AS INTEGER) AS rank, title_id, score,
       rating_average, vote_count, total_votes, title_count
FROM (SELECT *, CAST(CAST(CAST(vote_count AS FLOAT) / CAST(CAST(total_votes AS FLOAT) / CAST(title_count AS FLOAT)
             AS FLOAT) AS FLOAT) * rating_average AS FLOAT) AS score FROM scored)
WHERE vote_count > 500 ORDER BY score DESC, title_id LIMIT 10
"""

# Events read as votes; rows sharing an event id ordered by ts, user_id, value.
EVENT_VOTES_CTE = """
WITH raw AS (
  SELECT event_id AS seq, ts, user_id, value,
         'tt' || CASE WHEN length(CAST(user_id AS VARCHAR)) >= 7 THEN CAST(user_id AS VARCHAR)
                      ELSE lpad(CAST(user_id AS VARCHAR), 7, '0') END AS title_id,
         COALESCE(CAST(floor(value) AS BIGINT), 0) AS rating
  FROM events WHERE user_id IS NOT NULL
), votes AS (
  SELECT row_number() OVER (ORDER BY seq, ts NULLS FIRST, user_id NULLS FIRST, value NULLS FIRST) AS pos, *
  FROM raw
), numbered AS (
  SELECT pos, seq, title_id,
         sum(rating) OVER (PARTITION BY title_id ORDER BY pos) AS rating_sum,
         count(*) OVER (PARTITION BY title_id ORDER BY pos) AS vote_count,
         pos AS total_votes,
         CASE WHEN row_number() OVER (PARTITION BY title_id ORDER BY pos) = 1 THEN 1 ELSE 0 END AS first_vote
  FROM votes
), entries AS (
  SELECT pos, seq, title_id, CAST(rating_sum AS BIGINT) AS rating_sum, CAST(vote_count AS BIGINT) AS vote_count,
         CAST(total_votes AS BIGINT) AS total_votes,
         CAST(sum(first_vote) OVER (ORDER BY pos) AS BIGINT) AS title_count,
         CAST(CAST(rating_sum AS FLOAT) / CAST(vote_count AS FLOAT) AS FLOAT) AS rating_average
  FROM numbered
), scored AS (
  SELECT *, CAST(CAST(CAST(vote_count AS FLOAT) /
              CAST(CAST(total_votes AS FLOAT) / CAST(title_count AS FLOAT) AS FLOAT) AS FLOAT)
              * rating_average AS FLOAT) AS score
  FROM entries
)
"""

TOP_RATED_EVENTS_SQL = EVENT_VOTES_CTE + """
, last AS (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY pos DESC) = 1)
SELECT CAST(row_number() OVER (ORDER BY score DESC, title_id) AS INTEGER) AS rank,
       title_id, score, rating_average, vote_count, total_votes, title_count
FROM last WHERE vote_count > 60 ORDER BY score DESC, title_id LIMIT 10
"""

LEADERBOARD_HISTORY_EVENTS_SQL = EVENT_VOTES_CTE + """
, spans AS (SELECT *, lead(pos) OVER (PARTITION BY title_id ORDER BY pos) AS next_pos FROM scored)
, emits AS (
  SELECT pos AS e_pos, seq AS board_seq FROM scored WHERE vote_count > 60
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY pos DESC) = 1
)
SELECT board_seq, CAST(rank AS INTEGER) AS rank, title_id, score, rating_average, vote_count, total_votes, title_count
FROM (
  SELECT e.board_seq, s.*, row_number() OVER (PARTITION BY e.e_pos ORDER BY s.score DESC, s.title_id) AS rank
  FROM emits e JOIN spans s
    ON s.pos <= e.e_pos AND (s.next_pos IS NULL OR s.next_pos > e.e_pos) AND s.vote_count > 60
) WHERE rank <= 10
"""

TOP_RATED_LINEITEM_SQL = """
WITH votes AS (
  SELECT 'tt' || CASE WHEN length(CAST(l_suppkey AS VARCHAR)) >= 7 THEN CAST(l_suppkey AS VARCHAR)
                      ELSE lpad(CAST(l_suppkey AS VARCHAR), 7, '0') END AS title_id,
         COALESCE(CAST(floor(l_quantity) AS BIGINT), 0) AS rating
  FROM lineitem WHERE l_suppkey IS NOT NULL
), per AS (SELECT title_id, sum(rating) AS rs, count(*) AS vc FROM votes GROUP BY title_id)
, tot AS (SELECT sum(vc) AS n, count(*) AS t FROM per)
, scored AS (
  SELECT title_id, CAST(CAST(rs AS FLOAT) / CAST(vc AS FLOAT) AS FLOAT) AS rating_average,
         CAST(vc AS BIGINT) AS vote_count, CAST(n AS BIGINT) AS total_votes, CAST(t AS BIGINT) AS title_count
  FROM per, tot
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, title_id) AS INTEGER) AS rank, title_id, score,
       rating_average, vote_count, total_votes, title_count
FROM (SELECT *, CAST(CAST(CAST(vote_count AS FLOAT) / CAST(CAST(total_votes AS FLOAT) / CAST(title_count AS FLOAT)
             AS FLOAT) AS FLOAT) * rating_average AS FLOAT) AS score FROM scored)
WHERE vote_count > 500 ORDER BY score DESC, title_id LIMIT 10
"""

# Rating updates decoded from rating_messages.
UPDATES_CTE = """
WITH msg AS (
  SELECT seq, any_value(kafka_partition) AS kafka_partition, any_value(kafka_offset) AS kafka_offset,
         any_value(msg_key) AS msg_key, any_value(msg_value) AS msg_value,
         CASE WHEN json_valid(any_value(msg_value)) THEN any_value(msg_value) END AS j
  FROM rating_messages GROUP BY seq
), parsed AS (
  SELECT *, CASE
      WHEN msg_value IS NULL THEN 'null_value'
      WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed'
      WHEN j->>'$.titleId' IS NULL THEN 'no_title'
    END AS reason
  FROM msg
), updates AS (
  SELECT seq, j->>'$.titleId' AS title_id,
         COALESCE(TRY_CAST(j->>'$.ratingAverage' AS FLOAT), 0.0) AS rating_average,
         COALESCE(CAST(trunc(TRY_CAST(j->>'$.voteCount' AS DECIMAL(38,18))) AS BIGINT), 0) AS vote_count,
         COALESCE(CAST(trunc(TRY_CAST(j->>'$.currentTotalVotesCounter' AS DECIMAL(38,18))) AS BIGINT), 0)
           AS total_votes,
         msg_key, kafka_partition
  FROM parsed WHERE reason IS NULL
), stamped AS (
  SELECT *, CAST(sum(CASE WHEN first THEN 1 ELSE 0 END) OVER (ORDER BY seq) AS BIGINT) AS title_count
  FROM (SELECT *, row_number() OVER (PARTITION BY title_id ORDER BY seq) = 1 AS first FROM updates)
), scored AS (
  SELECT *, CAST(CAST(CAST(vote_count AS FLOAT) /
              CAST(CAST(total_votes AS FLOAT) / CAST(title_count AS FLOAT) AS FLOAT) AS FLOAT)
              * rating_average AS FLOAT) AS score
  FROM stamped
)
"""

READ_RATINGS_SQL = UPDATES_CTE + "SELECT seq, title_id, rating_average, vote_count, total_votes FROM updates"

RATING_QUARANTINE_SQL = UPDATES_CTE + """
SELECT seq, kafka_partition, kafka_offset, msg_value, reason FROM parsed WHERE reason IS NOT NULL
"""

RUNNING_TITLE_COUNT_SQL = UPDATES_CTE + "SELECT seq, title_id, title_count FROM stamped"

LATEST_RATINGS_SQL = UPDATES_CTE + """
SELECT title_id, seq, rating_average, vote_count, total_votes, title_count FROM stamped
QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY seq DESC) = 1
"""

WEIGHTED_SCORE_SQL = UPDATES_CTE + """
SELECT title_id, score, rating_average, vote_count, total_votes, title_count FROM scored
QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY seq DESC) = 1
"""

TOP_K_SQL = UPDATES_CTE + """
, latest AS (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY seq DESC) = 1)
SELECT CAST(row_number() OVER (ORDER BY score DESC, title_id) AS INTEGER) AS rank, title_id, score,
       rating_average, vote_count, total_votes, title_count
FROM latest WHERE vote_count > 500 ORDER BY score DESC, title_id LIMIT 10
"""

TOP_RATED_ACROSS_PARTITIONS_SQL = UPDATES_CTE + """
, latest AS (SELECT * FROM updates QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY seq DESC) = 1)
, totals AS (
  SELECT CAST(sum(n) AS BIGINT) AS total_votes, (SELECT count(*) FROM latest) AS title_count
  FROM (SELECT max(total_votes) AS n FROM updates GROUP BY kafka_partition)
), common AS (
  SELECT title_id, rating_average, vote_count, t.total_votes, t.title_count,
         CAST(CAST(CAST(vote_count AS FLOAT) / CAST(CAST(t.total_votes AS FLOAT) / CAST(t.title_count AS FLOAT) AS FLOAT)
              AS FLOAT) * rating_average AS FLOAT) AS score
  FROM latest, totals t WHERE vote_count > 500
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, title_id) AS INTEGER) AS rank, title_id, score,
       rating_average, vote_count, total_votes, title_count
FROM common ORDER BY score DESC, title_id LIMIT 10
"""

THRESHOLD_CROSSINGS_SQL = UPDATES_CTE + """
SELECT seq, title_id, CASE WHEN now THEN 'qualify' ELSE 'retract' END AS event, vote_count
FROM (
  SELECT seq, title_id, vote_count, vote_count > 500 AS now,
         COALESCE(lag(vote_count > 500) OVER (PARTITION BY title_id ORDER BY seq), false) AS before
  FROM updates
) WHERE now <> before
"""

LEADERBOARD_HISTORY_SQL = UPDATES_CTE + """
, spans AS (
  SELECT *, lead(seq) OVER (PARTITION BY title_id ORDER BY seq) AS next_seq,
         COALESCE(lag(vote_count > 500) OVER (PARTITION BY title_id ORDER BY seq), false) AS before
  FROM scored
), emits AS (SELECT seq AS board_seq FROM spans WHERE vote_count > 500 OR before)
SELECT board_seq, CAST(rank AS INTEGER) AS rank, title_id, score, rating_average, vote_count, total_votes, title_count
FROM (
  SELECT e.board_seq, s.*, row_number() OVER (PARTITION BY e.board_seq ORDER BY s.score DESC, s.title_id) AS rank
  FROM emits e JOIN spans s
    ON s.seq <= e.board_seq AND (s.next_seq IS NULL OR s.next_seq > e.board_seq) AND s.vote_count > 500
) WHERE rank <= 10
"""

ARCHIVE_OFFSET_GAPS_SQL = """
SELECT kafka_partition, min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset,
       CAST(count(DISTINCT kafka_offset) AS BIGINT) AS messages,
       CAST(max(kafka_offset) - min(kafka_offset) + 1 - count(DISTINCT kafka_offset) AS BIGINT) AS missing
FROM vote_messages GROUP BY kafka_partition
"""

STATE_RATINGS_SQL = """
SELECT title_id, CAST(CAST(rating_sum AS FLOAT) / CAST(vote_count AS FLOAT) AS FLOAT) AS rating_average,
       vote_count, total_votes
FROM title_state
"""

RATING_INGEST_STREAM_SQL = UPDATES_CTE + """
SELECT title_id, seq, rating_average, vote_count, total_votes FROM updates
QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY seq DESC) = 1
"""

RANKING_INPUTS_SQL = UPDATES_CTE + """
SELECT title_id, rating_average, vote_count, total_votes, title_count FROM stamped
QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY seq DESC) = 1
"""

AVG_VOTES_PER_TITLE_SQL = UPDATES_CTE + """
SELECT seq, title_id, CAST(CAST(total_votes AS FLOAT) / CAST(title_count AS FLOAT) AS FLOAT) AS avg_votes FROM stamped
"""

MIN_VOTES_FILTER_SQL = UPDATES_CTE + """
SELECT title_id, score, vote_count FROM scored WHERE vote_count > 500
QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY seq DESC) = 1
"""

# Snapshot of the vote archive, and its merge into the saved snapshot.
NEW_TITLE_TOTALS_CTE = """
, numbered AS (SELECT *, row_number() OVER (ORDER BY seq) AS running FROM votes)
, new_totals AS (
  SELECT title_id, sum(rating) AS rs, count(*) AS vc, max(seq) AS last_seq, arg_max(ts, seq) AS last_ts,
         arg_max(running, seq) AS running
  FROM numbered GROUP BY title_id
)
, base AS (SELECT COALESCE(sum(vote_count), 0) AS s FROM title_state)
"""

TITLE_VOTE_SNAPSHOT_SQL = VOTES_CTE + NEW_TITLE_TOTALS_CTE + """
SELECT title_id, CAST(rs AS BIGINT) AS rating_sum, CAST(vc AS BIGINT) AS vote_count,
       CAST(running AS BIGINT) AS total_votes, last_seq, last_ts
FROM new_totals
"""

MERGED_STATE_CTE = NEW_TITLE_TOTALS_CTE + """
, merged AS (
  SELECT COALESCE(t.title_id, n.title_id) AS title_id,
         CAST(COALESCE(t.rating_sum, 0) + COALESCE(n.rs, 0) AS BIGINT) AS rating_sum,
         CAST(COALESCE(t.vote_count, 0) + COALESCE(n.vc, 0) AS BIGINT) AS vote_count,
         CAST(CASE WHEN n.title_id IS NULL THEN t.total_votes ELSE base.s + n.running END AS BIGINT) AS total_votes,
         CASE WHEN n.title_id IS NULL THEN t.last_seq ELSE n.last_seq END AS last_seq,
         CASE WHEN n.title_id IS NULL THEN t.last_ts ELSE n.last_ts END AS last_ts
  FROM title_state t FULL OUTER JOIN new_totals n ON t.title_id = n.title_id CROSS JOIN base
)
"""

MERGE_TITLE_STATE_SQL = VOTES_CTE + MERGED_STATE_CTE + "SELECT * FROM merged"

RESUME_RATINGS_SQL = VOTES_CTE + """
, base AS (SELECT COALESCE(sum(vote_count), 0) AS s FROM title_state)
, c AS (
  SELECT seq, title_id, sum(rating) OVER w AS rs, count(*) OVER w AS vc, row_number() OVER (ORDER BY seq) AS running
  FROM votes WINDOW w AS (PARTITION BY title_id ORDER BY seq)
)
SELECT c.seq, c.title_id,
       CAST(COALESCE(t.rating_sum, 0) + c.rs AS BIGINT) AS rating_sum,
       CAST(COALESCE(t.vote_count, 0) + c.vc AS BIGINT) AS vote_count,
       CAST(CAST(COALESCE(t.rating_sum, 0) + c.rs AS FLOAT) / CAST(COALESCE(t.vote_count, 0) + c.vc AS FLOAT) AS FLOAT)
         AS rating_average,
       CAST(base.s + c.running AS BIGINT) AS total_votes
FROM c LEFT JOIN title_state t ON t.title_id = c.title_id CROSS JOIN base
"""

TOP_RATED_RESUMED_SQL = VOTES_CTE + MERGED_STATE_CTE + """
, tot AS (SELECT sum(vote_count) AS n, count(*) AS t FROM merged)
, scored AS (
  SELECT title_id, CAST(CAST(rating_sum AS FLOAT) / CAST(vote_count AS FLOAT) AS FLOAT) AS rating_average,
         vote_count, CAST(n AS BIGINT) AS total_votes, CAST(t AS BIGINT) AS title_count
  FROM merged CROSS JOIN tot
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, title_id) AS INTEGER) AS rank, title_id, score,
       rating_average, vote_count, total_votes, title_count
FROM (SELECT *, CAST(CAST(CAST(vote_count AS FLOAT) / CAST(CAST(total_votes AS FLOAT) / CAST(title_count AS FLOAT)
             AS FLOAT) AS FLOAT) * rating_average AS FLOAT) AS score FROM scored)
WHERE vote_count > 500 ORDER BY score DESC, title_id LIMIT 10
"""

# Readable archived boards: the inner board text is a JSON array of objects.
BOARD_ENTRIES_CTE = """
WITH m AS (
  SELECT seq, any_value(msg_value) AS v,
         CASE WHEN json_valid(any_value(msg_value)) THEN any_value(msg_value) END AS j
  FROM board_messages GROUP BY seq
), b AS (
  SELECT seq, j->>'$.top10RatedMoviesSorted' AS t FROM m
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.top10RatedMoviesSorted') = 'VARCHAR'
), arr AS (
  SELECT seq, CASE WHEN json_valid(t) THEN t END AS a FROM b
), lists AS (
  SELECT seq, json_extract(a, '$[*]') AS items FROM arr
  WHERE a IS NOT NULL AND json_type(a) = 'ARRAY'
    AND json_array_length(a) = len(list_filter(json_extract(a, '$[*]'), lambda x: json_type(x) = 'OBJECT'))
), entries AS (
  SELECT seq AS board_seq, generate_subscripts(items, 1) AS position, unnest(items) AS item FROM lists
), typed AS (
  SELECT board_seq, position, item->>'$.titleId' AS title_id,
         TRY_CAST(item->>'$.ranking' AS FLOAT) AS score,
         TRY_CAST(item->>'$.ratingAveragePerTitle' AS FLOAT) AS rating_average,
         CAST(trunc(TRY_CAST(item->>'$.voteCountPerTitle' AS DECIMAL(38,18))) AS BIGINT) AS vote_count,
         CAST(trunc(TRY_CAST(item->>'$.voteCountTotal' AS DECIMAL(38,18))) AS BIGINT) AS total_votes,
         CAST(trunc(TRY_CAST(item->>'$.titleIdCount' AS DECIMAL(38,18))) AS BIGINT) AS title_count
  FROM entries
)
"""

READ_LEADERBOARD_SQL = BOARD_ENTRIES_CTE + """
, once AS (
  SELECT * FROM typed
  QUALIFY row_number() OVER (PARTITION BY board_seq, title_id, score ORDER BY position) = 1
)
SELECT board_seq, CAST(rank AS INTEGER) AS rank, title_id, score, rating_average, vote_count, total_votes, title_count
FROM (SELECT *, row_number() OVER (PARTITION BY board_seq ORDER BY score DESC, title_id) AS rank FROM once)
WHERE rank <= 10
"""

LATEST_BOARD_SQL = BOARD_ENTRIES_CTE + """
, once AS (
  SELECT * FROM typed
  QUALIFY row_number() OVER (PARTITION BY board_seq, title_id, score ORDER BY position) = 1
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY board_seq ORDER BY score DESC, title_id) AS rank FROM once
)
SELECT board_seq, CAST(rank AS INTEGER) AS rank, title_id, score, rating_average, vote_count, total_votes, title_count
FROM ranked WHERE rank <= 10 AND board_seq = (SELECT max(seq) FROM lists)
"""

TITLE_ID_REPAIR_SQL = VOTES_CTE + """
, titles AS (
  SELECT title_id, count(*) AS n,
         translate(trim(title_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ０１２３４５６７８９', 'abcdefghijklmnopqrstuvwxyz0123456789') AS repaired
  FROM votes GROUP BY title_id
)
SELECT t.title_id, t.repaired AS repaired_title_id, CAST(t.n AS BIGINT) AS votes,
       CAST(COALESCE(r.n, 0) AS BIGINT) AS repaired_title_votes
FROM titles t LEFT JOIN titles r ON r.title_id = t.repaired WHERE t.title_id <> t.repaired
"""

VOTE_SURGES_SQL = VOTES_CTE + """
, dated AS (SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM votes)
, days AS (SELECT title_id, day, count(*) AS n, sum(rating) AS s FROM dated GROUP BY title_id, day)
, sums AS (
  SELECT *, sum(n) OVER (PARTITION BY title_id) AS tn, sum(s) OVER (PARTITION BY title_id) AS t_sum,
         sum(n) OVER (PARTITION BY day) AS dn, sum(n) OVER () AS total
  FROM days
), expected AS (SELECT *, CAST(tn AS DOUBLE) * CAST(dn AS DOUBLE) / CAST(total AS DOUBLE) AS e FROM sums)
SELECT title_id, day, CAST(n AS BIGINT) AS votes, e AS expected_votes, n / e AS surge,
       CAST(CAST(s AS FLOAT) / CAST(n AS FLOAT) AS FLOAT) AS rating_average,
       CASE WHEN tn > n THEN CAST(CAST(t_sum - s AS FLOAT) / CAST(tn - n AS FLOAT) AS FLOAT) END AS other_rating_average
FROM expected
"""

# The first ten titles for every threshold at which some title drops out, and for the one below it.
BOARD_BY_THRESHOLD_SQL = VOTES_CTE + VOTE_ENTRIES_CTE + """
, last AS (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY seq DESC) = 1)
, thresholds AS (SELECT 0 AS m UNION SELECT vote_count FROM last UNION SELECT vote_count - 1 FROM last)
, boards AS (
  SELECT m, title_id, score, vote_count FROM thresholds JOIN last ON vote_count > m
  QUALIFY row_number() OVER (PARTITION BY m ORDER BY score DESC, title_id) <= 10
)
SELECT title_id, score, vote_count, CAST(min(m) AS BIGINT) AS lowest_min_votes, CAST(max(m) AS BIGINT) AS highest_min_votes
FROM boards GROUP BY title_id, score, vote_count
"""

BOARD_VOTE_LIFT_SQL = VOTE_HISTORY_CTE + """
, before AS (
  SELECT v.seq, v.title_id, b.board_seq FROM votes v ASOF LEFT JOIN emits b ON v.seq > b.board_seq
), listed AS (
  SELECT h.title_id, count(*) AS lt, count(*) FILTER (h.title_id = v.title_id) AS lv
  FROM before v JOIN hist h USING (board_seq) GROUP BY h.title_id
), counts AS (
  SELECT title_id, lv, lt, (SELECT count(*) FROM votes v WHERE v.title_id = l.title_id) - lv AS uv,
         (SELECT count(*) FROM votes) - lt AS ut
  FROM listed l
)
SELECT title_id, CAST(lv AS BIGINT) AS listed_votes, CAST(lt AS BIGINT) AS listed_total, CAST(uv AS BIGINT) AS unlisted_votes,
       CAST(ut AS BIGINT) AS unlisted_total, (lv / lt) / (uv / ut) AS lift
FROM counts
"""

BOARD_MISSING_VOTES_SQL = VOTES_CTE + """
, published AS (
  SELECT p.board_seq, p.vote_seq, any_value(b.ts) AS published
  FROM board_positions p JOIN board_messages b ON b.seq = p.board_seq GROUP BY p.board_seq, p.vote_seq
)
SELECT board_seq, published, CAST(count(v.seq) AS BIGINT) AS missing_votes, min(v.ts) AS oldest_missing
FROM published LEFT JOIN votes v ON v.ts <= published AND v.seq > vote_seq
GROUP BY board_seq, published
"""

TAKE_OVER_DEPLOYMENT_SQL = f"""
WITH old AS (
  {UPDATES_CTE}
  SELECT title_id, CAST(round(CAST(rating_average AS DOUBLE) * vote_count) AS BIGINT) AS s, vote_count AS n
  FROM updates QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY seq DESC) = 1
), new AS (
  {VOTES_CTE}
  SELECT title_id, sum(rating) AS s, count(*) AS n FROM votes GROUP BY title_id
), titles AS (
  SELECT title_id, CAST(sum(s) AS BIGINT) AS rating_sum, CAST(sum(n) AS BIGINT) AS vote_count
  FROM (SELECT * FROM old UNION ALL SELECT * FROM new) GROUP BY title_id
), baseline AS (
  SELECT CAST(CAST(sum(vote_count) AS FLOAT) / CAST(count(*) AS FLOAT) AS FLOAT) AS votes_per_title FROM titles
), rated AS (
  SELECT *, CASE WHEN vote_count <> 0 THEN CAST(CAST(rating_sum AS FLOAT) / CAST(vote_count AS FLOAT) AS FLOAT) END
              AS rating_average
  FROM titles
), ranked AS (
  SELECT title_id, CAST(CAST(CAST(vote_count AS FLOAT) / votes_per_title AS FLOAT) * rating_average AS FLOAT) AS score
  FROM rated, baseline WHERE vote_count > 500
)
SELECT title_id, rating_sum, vote_count, rating_average, score,
       CASE WHEN score IS NOT NULL THEN CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, title_id) AS INTEGER) END AS rank
FROM rated LEFT JOIN ranked USING (title_id)
"""
