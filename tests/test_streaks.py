"""Longest streaks against a plain loop, ties included."""

import datetime as dt
import random

from scorebook.plans.streaks import longest_streaks


def test_streaks_equal_a_plain_loop(spark):
    pick = random.Random(4)
    card = [(name, k, 1 + k % 2, dt.date(2020, 1, 1 + k // 3), pick.choice([10, 49, 50, 70, 120])) for name in "abcdef" for k in range(40)]
    card += [("never", 1, 1, dt.date(2020, 1, 1), 49)]
    want = []
    for name in sorted({row[0] for row in card}):
        streaks, open_streak = [], None
        for _, match, innings, date, runs in sorted((row for row in card if row[0] == name), key=lambda row: (row[3], row[1], row[2])):
            if runs < 50:
                open_streak = None
                continue
            if open_streak is None:
                open_streak = [name, match, innings, date, date, 0, 0]
                streaks.append(open_streak)
            open_streak[4:] = [date, open_streak[5] + 1, open_streak[6] + runs]
        want += [tuple(one) for one in streaks if one[5] == max(other[5] for other in streaks)]
    df = spark.createDataFrame(card, "batter string, match_id long, innings int, match_date date, runs long").repartition(4)
    assert sorted(map(tuple, longest_streaks(df).collect())) == sorted(want)
