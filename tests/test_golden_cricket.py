"""Season reports on a hand-built three-match input."""

import golden

from scorebook.plans import cricket


def rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy(*cols[:2]).collect()]


def test_fastest_centuries(spark):
    d, m, t = golden.frames(spark)
    got = [tuple(r) for r in cricket.fastest_centuries(d, m, t).orderBy("season_year", "pos").collect()]
    assert got == [
        (2008, 1, "A", 102, 17, 0, 17, "DC", "Ground A", "18-Apr-08"),
        (2008, 2, "B", 104, 25, 26, 0, "MI", "Ground A", "18-Apr-08"),
        (2008, 3, "C", 100, 26, 25, 0, "MI", "Ground B", "01-May-08"),
        (2009, 1, "D", 106, 18, 0, 16, "Unlisted XI", "Ground C", "20-Apr-09"),
    ]


def test_strict_threshold_drops_exact_hundred(spark):
    d, m, t = golden.frames(spark)
    got = cricket.fastest_centuries(d, m, t, min_runs=101).select("player").collect()
    assert sorted(r[0] for r in got) == ["A", "B", "D"]


def test_batting_leaderboard(spark):
    d, m, _ = golden.frames(spark)
    got = [tuple(r) for r in cricket.season_leaderboard(d, m).orderBy("season_year", "pos").collect()]
    assert got == [
        (2008, 1, "A", 2, 2, 0, 152, 102, 76.0, 40, 380.0, 1, 1, 10, 17),
        (2008, 2, "B", 1, 1, 1, 104, 104, None, 26, 400.0, 1, 0, 26, 0),
        (2008, 3, "C", 1, 1, 1, 100, 100, None, 25, 400.0, 1, 0, 25, 0),
        (2009, 1, "D", 1, 1, 0, 106, 106, 106.0, 19, 557.89, 1, 0, 0, 16),
        (2009, 2, "E", 1, 1, 1, 0, 0, None, 0, None, 0, 0, 0, 0),
    ]


def test_not_out_average_basis(spark):
    d, m, _ = golden.frames(spark)
    got = {r["player"]: r["average"] for r in cricket.season_leaderboard(d, m, avg_basis="not_outs").collect()}
    assert got["B"] == 104.0 and got["A"] is None


def test_most_counts(spark):
    d, m, _ = golden.frames(spark)
    assert rows(cricket.most_sixes(d, m), ["season_year", "pos", "player", "sixes"]) == [
        (2008, 1, "A", 17), (2009, 1, "D", 16)]
    assert rows(cricket.most_fours(d, m), ["season_year", "pos", "player", "fours"]) == [
        (2008, 1, "B", 26), (2008, 2, "C", 25), (2008, 3, "A", 10)]
    assert rows(cricket.most_wickets(d, m), ["season_year", "pos", "player", "wickets"]) == [
        (2008, 1, "X", 1), (2009, 1, "Y", 1)]


def test_label_filter_is_not_a_year_filter(spark):
    d, m, _ = golden.frames(spark)
    assert cricket.season_label_leaderboard(d, m, "2008").count() == 0
    assert cricket.season_label_leaderboard(d, m, "2007/08").count() == 3


def test_two_centuries_in_one_match_give_two_rows(spark):
    d, m, t = golden.frames(spark)
    got = cricket.fastest_centuries(d, m, t).filter("venue = 'Ground A'").count()
    assert got == 2


def test_progression_is_monotone_and_ends_at_innings_total(spark):
    d, m, _ = golden.frames(spark)
    prog = cricket.ball_progression(d, m).orderBy("match_id", "innings", "batter", "ball_index").collect()
    last = {}
    for r in prog:
        key = (r["match_id"], r["innings"], r["batter"])
        assert r["running_runs"] >= last.get(key, 0)
        last[key] = r["running_runs"]
    totals = {(r["match_id"], r["innings"], r["batter"]): r["runs"] for r in cricket.innings_scorecard(d, m).collect()}
    assert last == {k: v for k, v in totals.items() if k in last}
