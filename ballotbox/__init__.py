"""ballotbox: votes to ratings to leaderboards, as Spark DataFrame jobs.

The library turns an archive (or a live stream) of individual title votes into
per-title rating updates, scores every title by its mean rating weighted by its
relative popularity, keeps the titles above a vote threshold and publishes the
ten best as a leaderboard, together with the full history of that leaderboard.

Sub-packages:

* ``sources``   - decode message archives (votes, rating updates, boards) into
                  typed rows plus a quarantine of unreadable messages.
* ``functions`` - column expressions: single-precision scoring, JSON text.
* ``operators`` - DataFrame-to-DataFrame steps of the two stages.
* ``plans``     - whole queries over a folder of tables.
* ``streaming`` - restartable Structured Streaming jobs.
"""

DEFAULT_MIN_VOTES = 500
DEFAULT_K = 10
BOARD_KEY = "COMMON-STATIC-KEY"
