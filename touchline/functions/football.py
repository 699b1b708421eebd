"""Football domain definitions shared by all reports, as SQL predicates and expressions."""

from __future__ import annotations

EDITION_KEY = ("tournament_id", "match_season_year")
# The same columns in clustering order, since updates are concentrated in the current season.
SEASON_FIRST_EDITION_KEY = EDITION_KEY[::-1]

# Matches.
IS_COMPLETE = (
    "is_finished AND home_team_goals IS NOT NULL AND away_team_goals IS NOT NULL"
)
IS_VALID_RESULT = f"{IS_COMPLETE} AND home_team_id <> away_team_id"
OUTCOME_SQL = """CASE WHEN home_team_goals > away_team_goals THEN 'home'
                  WHEN home_team_goals = away_team_goals THEN 'draw'
                  WHEN home_team_goals < away_team_goals THEN 'away' END"""

# Events. The feed records a missed penalty with type 'Goal'. An own goal is credited to the
# benefiting team but references the opposing player who scored it.
IS_GOAL = "(event_type = 'Goal' AND event_detail IS DISTINCT FROM 'Missed Penalty')"
IS_SCORED_GOAL = f"({IS_GOAL} AND event_detail IS DISTINCT FROM 'Own Goal')"
IS_OWN_GOAL = "(event_type = 'Goal' AND event_detail = 'Own Goal')"
IS_PENALTY = "(event_type = 'Goal' AND event_detail IN ('Penalty', 'Missed Penalty'))"
IS_CARD = "(event_type = 'Card')"
IS_YELLOW_CARD = f"({IS_CARD} AND event_detail = 'Yellow Card')"
IS_RED_CARD = f"({IS_CARD} AND event_detail = 'Red Card')"
IS_SUBSTITUTION = "(event_type = 'Subst')"

# Requires events joined to their matches.
SIDE_SQL = (
    "CASE team_id WHEN home_team_id THEN 'home' WHEN away_team_id THEN 'away' END"
)

UNIDENTIFIED_PLAYER_ID = "0"


def is_identified(column: str = "player_id") -> str:
    """Return a SQL predicate that excludes null player ids and the feed's placeholder id."""
    return f"{column} <> '{UNIDENTIFIED_PLAYER_ID}'"
