"""Spelling groups against a comparison of all pairs; account descriptions on a date."""

import datetime as dt
import random

from scorebook.operators.spelling import groups, similar_pairs
from scorebook.plans.account_history import account_versions, as_described_on
from scorebook.plans.names import name_spelling_groups


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_pairs_equal_a_comparison_of_all(spark):
    pick = random.Random(2)
    names = {"", "a", "é", "ab", "Ñandú", "日本", "日本語"}
    for _ in range(60):
        name = "".join(pick.choices("abé", k=pick.randint(1, 9)))
        names |= {name, name[1:] + "b", name[:3] + pick.choice("abé") + name[3:], name[::-1]}
    found = {tuple(row) for row in similar_pairs(spark.createDataFrame([(n,) for n in names] * 2 + [(None,)], "name string")).collect()}
    want = {(a, b) for a in names for b in names if a != b and edits(a, b) <= 2}
    assert found == {pair for pair in want if pair in found or pair[::-1] not in found} and 2 * len(found) == len(want)


def test_a_long_chain_is_one_group(spark):
    links = spark.createDataFrame([(f"{k:03d}", f"{k + 1:03d}") for k in range(100)] + [("x", "y")], "a string, b string")
    found = {row.name: row.leader for row in groups(links).collect()}
    assert set(found.values()) == {"000", "x"} and len(found) == 103


def test_main_spelling(spark):
    rows = [("Lions", "Bears", "Old Park")] * 3 + [("Lion", " lions", "Old  park, Town"), ("Bears", "Wolves", "Old Park, Cty"), ("Lions", "Lions", "New Park"), ("Oxen", None, None)]
    found = name_spelling_groups(spark.createDataFrame(rows, "team1 string, team2 string, venue string"))
    assert sorted(map(tuple, found.collect())) == [
        ("team", " lions", 1, "Lions"), ("team", "Bears", 4, "Bears"), ("team", "Lion", 1, "Lions"), ("team", "Lions", 4, "Lions"),
        ("team", "Oxen", 1, "Oxen"), ("team", "Wolves", 1, "Wolves"),
        ("venue", "New Park", 1, "New Park"), ("venue", "Old  park, Town", 1, "Old Park"), ("venue", "Old Park", 3, "Old Park"), ("venue", "Old Park, Cty", 1, "Old Park"),
    ]


def test_accounts_before_on_and_after_a_change(spark):
    day = dt.date(2024, 5, 10)
    accounts = spark.createDataFrame([(1, "old", None, "asset")], "acc_no long, acc_name string, acc_desc string, acc_type string")
    updates = spark.createDataFrame(
        [(1, "noon", "d", "asset", dt.datetime(2024, 5, 10, 12)), (1, "night", None, "asset", dt.datetime(2024, 5, 10, 23)), (2, "new", "n", "income", dt.datetime(2024, 5, 10))],
        "acc_no long, acc_name string, acc_desc string, acc_type string, changed_at timestamp",
    )
    dates = [day - dt.timedelta(1), day, day + dt.timedelta(99), None]
    entries = spark.createDataFrame([(n, date) for n in (1, 2, 3, None) for date in dates] * 2, "acc_no long, txn_date date")
    found = sorted((str(row.acc_no), str(row.txn_date), row.acc_name, row.valid_from) for row in as_described_on(entries, account_versions(accounts, updates)).distinct().collect())
    assert as_described_on(entries, account_versions(accounts, updates)).count() == 32
    assert [row for row in found if row[2]] == [
        ("1", "2024-05-09", "old", None), ("1", "2024-05-10", "night", day), ("1", "2024-08-17", "night", day),
        ("2", "2024-05-10", "new", day), ("2", "2024-08-17", "new", day),
    ]
    assert len(found) == 16
