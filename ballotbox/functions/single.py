"""Single-precision arithmetic of the scoring formula.

Every operand and every intermediate result is rounded to FLOAT, so scores
equal those of a ranking stage computing in 32-bit floats. Spark divides
and multiplies in double; rounding a double result of two floats back to
float gives the correctly rounded float result, so casting after each step
reproduces float arithmetic exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def f32(c: Column) -> Column:
    """Round to the nearest single-precision value."""
    return c.cast("float")


def mean_rating(rating_sum: Column, vote_count: Column) -> Column:
    """f(f(rating_sum) / f(vote_count))."""
    return f32(f32(rating_sum) / f32(vote_count))


def nearest_sum(rating_average: Column, vote_count: Column) -> Column:
    """The whole number nearest to ``rating_average * vote_count``, halves away from zero.

    The product is taken in parts that a double holds exactly: the whole part of
    the average, and its fraction (24 bits) times two halves of the count.
    """
    average, count = F.abs(rating_average.cast("double")), F.abs(vote_count)
    whole = F.floor(average)
    low = count % F.lit(1 << 26)
    parts = [(average - whole) * n.cast("double") for n in (count - low, low)]
    rest = sum((p - F.floor(p) for p in parts), F.lit(0.5))
    nearest = whole * count + F.floor(parts[0]) + F.floor(parts[1]) + F.floor(rest)
    return nearest * (F.signum(rating_average.cast("double")) * F.signum(vote_count.cast("double"))).cast("long")


def avg_votes(total_votes: Column, title_count: Column) -> Column:
    """Popularity baseline f(f(total_votes) / f(title_count))."""
    return f32(f32(total_votes) / f32(title_count))


def weighted_score(vote_count: Column, avg: Column, rating_average: Column) -> Column:
    """f(f(f(vote_count) / avg) * rating_average); a zero baseline raises under ANSI."""
    return f32(f32(f32(vote_count) / avg) * rating_average)


def score(rating_average: Column, vote_count: Column, total_votes: Column, title_count: Column) -> Column:
    """The full score of one entry from its four inputs."""
    return weighted_score(vote_count, avg_votes(total_votes, title_count), rating_average)


def title_code(number: Column) -> Column:
    """'tt' followed by the number in decimal, zero-padded to at least seven digits."""
    return F.format_string("tt%07d", number.cast("long"))
