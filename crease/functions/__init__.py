"""Column-level functions: each takes and returns ``Column`` expressions."""

from crease.functions.keys import match_key, season_key, state_code, venue_key
from crease.functions.rates import economy_rate, player_role, strike_rate
from crease.functions.text import is_blank, is_padded, none_if_blank

__all__ = [
    "economy_rate",
    "is_blank",
    "is_padded",
    "match_key",
    "none_if_blank",
    "player_role",
    "season_key",
    "state_code",
    "strike_rate",
    "venue_key",
]
