"""Builders of the warehouse's text keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def state_code(state: Column) -> Column:
    """Short code of a state for venue keys.

    The first character of every whitespace-separated word of the upper-cased
    state, joined in order ('Tamil Nadu' -> 'TN'). When that yields fewer than
    two characters, the first two characters of the upper-cased state as
    given, untrimmed ('Delhi' -> 'DE', ' Delhi' -> ' D', '' -> '').
    """
    upper = F.upper(state)
    words = F.filter(F.split(upper, r"\s+"), lambda w: F.length(w) > 0)
    initials = F.array_join(F.transform(words, lambda w: F.substring(w, 1, 1)), "")
    return F.when(F.length(initials) < 2, F.substring(upper, 1, 2)).otherwise(initials)


def venue_key(code: Column, sequence: Column) -> Column:
    """State code followed by a sequence number of at least two digits: MA02, MA100."""
    return F.format_string("%s%02d", code, sequence)


def season_key(season: Column, ranking: Column) -> Column:
    """'S', the first four characters of the season, '-', then the ranking: S2023-3.

    NULL when either part is NULL; callers decide whether a missing ranking
    becomes 0 first.
    """
    return F.concat(F.lit("S"), F.substring(season, 1, 4), F.lit("-"), ranking.cast("string"))


def match_key(season_id: Column, match_number: Column) -> Column:
    """Composite match key: season key, '-M', then the unpadded match number."""
    return F.concat(season_id, F.lit("-M"), match_number.cast("string"))
