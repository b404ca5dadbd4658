"""Column rules of the cricket reports: how a ball is classified and credited."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorebook.schemas import BOWLER_KINDS, ORDINARY_EXTRA_MARKERS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extra_kind(extra_type: Column | str = "extra_type") -> Column:
    """The extra of a ball, NULL for an ordinary ball (raw NULL, empty text or 'NA')."""
    c = _col(extra_type)
    return F.when(c.isin(*ORDINARY_EXTRA_MARKERS), F.lit(None).cast("string")).otherwise(c)


def is_ball_faced(extra: Column | str = "extra_type") -> Column:
    """True when the striker faced the ball: anything but a wide or a penalty."""
    c = extra_kind(extra)
    return c.isNull() | ~c.isin("wides", "penalty")


def is_not_wide(extra: Column | str = "extra_type") -> Column:
    """True for every ball except a wide, the rule of the milestone reports."""
    c = extra_kind(extra)
    return c.isNull() | (c != "wides")


def is_credited_wicket(kind: Column | str = "dismissal_kind") -> Column:
    """True when the dismissal is credited to the bowler (run outs are not)."""
    return F.coalesce(_col(kind).isin(*BOWLER_KINDS), F.lit(False))


def is_batter_out(player_out: Column | str = "player_out", batter: Column | str = "batter") -> Column:
    """True when the striker is the one dismissed; a non-striker run out is not."""
    return F.coalesce(_col(player_out) == _col(batter), F.lit(False))


def opponent(batting_team: Column | str, team1: Column | str, team2: Column | str) -> Column:
    """The fielding side: team1 unless team1 is the batting side, else team2 (exact text)."""
    return F.when(_col(team1) == _col(batting_team), _col(team2)).otherwise(_col(team1))


def season_year(match_date: Column | str = "match_date") -> Column:
    """Calendar year of a match date; seasons are ranked by it, not by their label."""
    return F.year(_col(match_date))


def count_where(condition: Column) -> Column:
    """Number of rows in the group where ``condition`` holds (NULL counts as false)."""
    return F.count_if(F.coalesce(condition, F.lit(False)))
