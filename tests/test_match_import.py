"""Ball and match files under the source's own headers."""

import os

import pytest

from scorebook.jobs import cricket
from scorebook.plans.match_import import MissingColumnError, import_match_files
from scorebook.sources.tables import read_table

MATCHES = (
    "Date,ID,season,city,venue,team1,team2,toss_winner,toss_decision,winning_team,won_by,margin,player_of_match\n"
    '2008-04-18,7,2007/08,NA,"Park, North",Reds,Blues,Reds,bat,Reds,Runs,3,\n'
)
# Made up for the test: odd names, an empty field and both kinds of missing extras.
BALLS = (
    "BATSMAN_RUN,id,innings,overs,ballnumber,battingteam,bowler,batter,non_striker,extra_type,extra_runs,total_runs,"
    "player_out,dismissal_kind,fielder\n"
    '4,7,1,0,1,Reds,Bo,"Ann ""Ace"" Ö, jr ",Cy,NA,0,4,,,NA\n'
    '6,7,1,0,2,Reds,Bo,"two\r\nlines\\",Cy,"",0,6,,,\n'
    "0,7,1,0,3,Reds,Bo, Cy,Ann,wides,1,1,,,\n"
)


def deliver(folder, balls=BALLS):
    for name, text in (("balls.csv", balls), ("matches.csv", MATCHES)):
        (folder / name).write_bytes(text.encode())
    return f"file:{folder}/balls.csv", f"file:{folder}/matches.csv", f"file:{folder}/tables"


def test_columns_are_found_by_header_and_values_stay(spark, tmp_path):
    *files, out = deliver(tmp_path)
    import_match_files(spark, *files, out)
    rows = read_table(spark, out, "deliveries").orderBy("ball_no").collect()
    assert [tuple(row) for row in rows] == [
        (7, 1, 0, 1, "Reds", 'Ann "Ace" Ö, jr ', "Bo", "Cy", None, 4, 0, 4, None, None, "NA"),
        (7, 1, 0, 2, "Reds", "two\r\nlines\\", "Bo", "Cy", None, 6, 0, 6, None, None, None),
        (7, 1, 0, 3, "Reds", " Cy", "Bo", "Ann", "wides", 0, 1, 1, None, None, None),
    ]
    match = read_table(spark, out, "matches").first()
    assert (str(match.match_date), match.city, match.venue, match.player_of_match) == ("2008-04-18", "NA", "Park, North", None)
    sixes = cricket.most_sixes(spark, out).first()
    assert (sixes.season_year, sixes.player) == (2008, "two\r\nlines\\")


def test_a_missing_column_is_named_before_anything_is_written(spark, tmp_path):
    *files, out = deliver(tmp_path, BALLS.replace("overs", "something"))
    with pytest.raises(MissingColumnError, match="overs"):
        import_match_files(spark, *files, out)
    assert not os.path.exists(tmp_path / "tables")
