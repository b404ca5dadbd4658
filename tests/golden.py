"""Small hand-built inputs with known results (names and teams are made up for the tests)."""

import datetime as dt
from decimal import Decimal

from scorebook import schemas

TEAM_CODES = list(schemas.TEAM_CODES)

MATCHES = [
    (1, dt.date(2008, 4, 18), "2007/08", "Mumbai Indians", "Deccan Chargers", "Ground A"),
    (2, dt.date(2008, 5, 1), "2007/08", "Unlisted XI", "Mumbai Indians", "Ground B"),
    (3, dt.date(2009, 4, 20), "2009", "Delhi Capitals", "Unlisted XI", "Ground C"),
]

# (match, innings, batter, bowler, balls); a ball is (runs, extra_type, dismissal_kind)
_ORDINARY = [None, "", "NA"]


def _innings():
    six, four, one = (6, None, None), (4, None, None), (1, None, None)
    return [
        (1, 1, "A", "X", [six] * 17 + [(0, None, None), (0, None, "bowled")]),
        (1, 2, "B", "Y", [(0, "wides", None)] + [four] * 26),
        (2, 1, "C", "Y", [(0, "penalty", None)] + [four] * 25),
        (2, 2, "A", "Z", [four] * 10 + [one] * 10 + [(0, None, "run out")]),
        (3, 1, "D", "Y", [six] * 16 + [(3, None, None), (7, None, None), (0, None, "caught")]),
        (3, 2, "E", "W", [(0, "wides", None)]),
    ]


def deliveries_rows():
    teams = {m[0]: (m[3], m[4]) for m in MATCHES}
    rows = []
    for match_id, innings, batter, bowler, balls in _innings():
        batting = teams[match_id][innings - 1]
        for n, (runs, extra, kind) in enumerate(balls):
            if extra is None:
                extra = _ORDINARY[n % 3]
            rows.append(
                (
                    match_id, innings, n // 6, n % 6 + 1, batting, batter, bowler, "N", extra,
                    runs, 1 if extra in ("wides", "penalty") else 0, runs,
                    batter if kind else None, kind, "F" if kind in ("caught", "run out") else None,
                )
            )
    return rows


def frames(spark):
    deliveries = spark.createDataFrame(deliveries_rows(), schemas.DELIVERIES)
    matches = spark.createDataFrame(
        [(m[0], m[1], m[2], None, m[5], m[3], m[4], m[3], "bat", None, "Runs", None, None) for m in MATCHES],
        schemas.MATCHES,
    )
    teams = spark.createDataFrame(TEAM_CODES, schemas.TEAMS)
    return deliveries, matches, teams


ACCOUNTS = list(schemas.SEED_ACCOUNTS)


def D(x):
    return None if x is None else Decimal(x)


SALES = [
    ("T1", "V1", "02-Jan-24", D("100.00"), D("5.00"), D("2.00")),
    ("T2", "V2", "01-JAN-24", D("50.00"), None, D("0.00")),
    ("T3", "V3", None, D("10.00"), D("1.00"), D("1.00")),
    ("T4", "V4", "03-Jan-24", None, D("1.00"), D("1.00")),
    ("T4", "V4", "03-Jan-24", None, D("1.00"), D("1.00")),
    ("T5", "V5", "03-Jan-24", D("0.00"), D("1.00"), D("1.00")),
    ("T6", "V6", "31-Feb-24", D("10.00"), D("1.00"), D("1.00")),
]


def ledger_frames(spark):
    accounts = spark.createDataFrame(ACCOUNTS, schemas.ACCOUNTS)
    sales = spark.createDataFrame(SALES, schemas.SALES)
    ledger = spark.createDataFrame(
        [(i, f"OLD{i}", "V0", "C", dt.date(2023, 1, 1), 1, D("1.00"), 2) for i in range(1, 11)], schemas.LEDGER
    )
    return accounts, sales, ledger
