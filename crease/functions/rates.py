"""Batting and bowling rates and the per-match role of a player.

The rates follow the warehouse's own scoring: every delivery counts as a ball
(wides included) and economy ignores all extras. Rounding is half-up on the
double value, in the order written, so 23 runs from 160 balls gives 14.37.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strike_rate(runs: Column, balls: Column) -> Column:
    """Runs per hundred balls, two decimals; 0.0 when no ball was faced."""
    return F.when(balls > 0, F.round(runs / balls * 100, 2)).otherwise(F.lit(0.0))


def economy_rate(runs: Column, balls: Column) -> Column:
    """Runs per six balls, two decimals; 0.0 when no ball was bowled."""
    return F.when(balls > 0, F.round(runs / (balls / 6), 2)).otherwise(F.lit(0.0))


def player_role(batted: Column, bowled: Column) -> Column:
    """'All-rounder' when both flags hold, 'Batsman' or 'Bowler' for one, else NULL."""
    return (
        F.when(batted & bowled, F.lit("All-rounder"))
        .when(batted, F.lit("Batsman"))
        .when(bowled, F.lit("Bowler"))
    )
