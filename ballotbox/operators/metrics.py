"""Per-stage row counts collected while a job runs.

``DataFrame.observe`` attaches named aggregates to a plan node; Spark fills
them in during the action that runs the plan, so the counts cost no extra pass.
A ``Taps`` object hands out one observation per stage boundary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


class Taps:
    """Named observations of stage outputs; read them after the job's action."""

    def __init__(self) -> None:
        self._observations: dict[str, Observation] = {}

    def tap(self, name: str, df: DataFrame, **metrics: Column) -> DataFrame:
        """Pass ``df`` through unchanged while counting its rows (and any extra ``metrics``)."""
        obs = Observation(name)
        self._observations[name] = obs
        exprs = [F.count(F.lit(1)).alias("rows")] + [c.alias(n) for n, c in metrics.items()]
        return df.observe(obs, *exprs)

    def values(self) -> dict[str, dict[str, int]]:
        return {name: dict(obs.get) for name, obs in self._observations.items()}


def maybe_tap(taps: Taps | None, name: str, df: DataFrame, **metrics: Column) -> DataFrame:
    return df if taps is None else taps.tap(name, df, **metrics)
