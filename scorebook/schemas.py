"""Declared schemas of every input and stored table, and the fixed business rules.

Every reader in :mod:`scorebook.sources` applies these schemas instead of
inferring types, so a job never pays for an inference pass and never changes
meaning when a file happens to hold unusual values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

DELIVERIES = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("innings", T.IntegerType()),
        T.StructField("over_no", T.IntegerType()),
        T.StructField("ball_no", T.IntegerType()),
        T.StructField("batting_team", T.StringType()),
        T.StructField("batter", T.StringType()),
        T.StructField("bowler", T.StringType()),
        T.StructField("non_striker", T.StringType()),
        T.StructField("extra_type", T.StringType()),
        T.StructField("batter_runs", T.IntegerType()),
        T.StructField("extra_runs", T.IntegerType()),
        T.StructField("total_runs", T.IntegerType()),
        T.StructField("player_out", T.StringType()),
        T.StructField("dismissal_kind", T.StringType()),
        T.StructField("fielder", T.StringType()),
    ]
)

MATCHES = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("match_date", T.DateType()),
        T.StructField("season", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("venue", T.StringType()),
        T.StructField("team1", T.StringType()),
        T.StructField("team2", T.StringType()),
        T.StructField("toss_winner", T.StringType()),
        T.StructField("toss_decision", T.StringType()),
        T.StructField("winning_team", T.StringType()),
        T.StructField("won_by", T.StringType()),
        T.StructField("margin", T.IntegerType()),
        T.StructField("player_of_match", T.StringType()),
    ]
)

TEAMS = T.StructType(
    [
        T.StructField("team_name", T.StringType()),
        T.StructField("team_code", T.StringType()),
    ]
)

SALES = T.StructType(
    [
        T.StructField("trn_ref_id", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("tdate", T.StringType()),
        T.StructField("trn_amount", MONEY),
        T.StructField("vat", MONEY),
        T.StructField("excise_duty", MONEY),
    ]
)

SALES_FEED = T.StructType(
    SALES.fields
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

ARRIVAL_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

LEDGER = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("source_system_txn_id", T.StringType()),
        T.StructField("voucher_code", T.StringType()),
        T.StructField("txn_type", T.StringType()),
        T.StructField("txn_date", T.DateType()),
        T.StructField("acc_no", T.LongType()),
        T.StructField("txn_amt", MONEY),
        T.StructField("source_system_id", T.LongType()),
    ]
)

LEDGER_STORE = T.StructType([T.StructField("batch_id", T.LongType()), *LEDGER.fields])

LEDGER_COLUMNS = [f.name for f in LEDGER.fields]

ACCOUNTS = T.StructType(
    [
        T.StructField("acc_no", T.LongType()),
        T.StructField("acc_name", T.StringType()),
        T.StructField("acc_desc", T.StringType()),
        T.StructField("acc_type", T.StringType()),
    ]
)

ACCOUNT_UPDATES = T.StructType(
    ACCOUNTS.fields + [T.StructField("changed_at", T.TimestampType())]
)

SOURCE_SYSTEMS = T.StructType(
    [
        T.StructField("system_id", T.LongType()),
        T.StructField("system_name", T.StringType()),
    ]
)

# Every table the jobs read, by the name of its file under a data root.
TABLES = {
    "deliveries": DELIVERIES,
    "matches": MATCHES,
    "teams": TEAMS,
    "sales_feed": SALES_FEED,
    "arrival_events": ARRIVAL_EVENTS,
    "ledger": LEDGER,
    "ledger_store": LEDGER_STORE,
    "accounts": ACCOUNTS,
    "account_updates": ACCOUNT_UPDATES,
    "source_systems": SOURCE_SYSTEMS,
}

# Short codes of the league's franchise names, for data sets without a teams table;
# two franchises share DC.  Names not listed keep their full name in reports.
TEAM_CODES = (
    ("Mumbai Indians", "MI"),
    ("Chennai Super Kings", "CSK"),
    ("Royal Challengers Bangalore", "RCB"),
    ("Kolkata Knight Riders", "KKR"),
    ("Sunrisers Hyderabad", "SRH"),
    ("Deccan Chargers", "DC"),
    ("Punjab Kings", "PBKS"),
    ("Rajasthan Royals", "RR"),
    ("Gujarat Titans", "GT"),
    ("Lucknow Super Giants", "LSG"),
    ("Kings XI Punjab", "KXIP"),
    ("Delhi Daredevils", "DD"),
    ("Kochi Tuskers Kerala", "KTK"),
    ("Gujarat Lions", "GL"),
    ("Pune Warriors", "PW"),
    ("Rising Pune Supergiants", "RPS"),
    ("Delhi Capitals", "DC"),
)

# Raw extra_type values that mean an ordinary ball (besides NULL).
ORDINARY_EXTRA_MARKERS = ("", "NA")

# Dismissal kinds credited to the bowler as a wicket.
BOWLER_KINDS = ("bowled", "caught", "caught and bowled", "lbw", "stumped", "hit wicket")

# Reject reasons of a posting run, in the order the rules are tried.
REJECT_REASONS = ("missing_date", "bad_date", "missing_amount", "non_positive_amount")


@dataclass(frozen=True)
class PostingRule:
    """One ledger entry made from each valid sale: which amount goes to which account."""

    leg: int
    amount_column: str
    acc_name: str


# The furniture shop's posting rules: sale amount, VAT and excise, in leg order.
FURNITURE_RULES = (
    PostingRule(1, "trn_amount", "furniture_sale_amt"),
    PostingRule(2, "vat", "gst"),
    PostingRule(3, "excise_duty", "custom_duty"),
)

# Every posted entry is a credit from the furniture shop.
FURNITURE_TXN_TYPE = "C"
FURNITURE_SYSTEM_ID = 2


# Starting chart of accounts of a new ledger: acc_no, acc_name, acc_desc, acc_type.
SEED_ACCOUNTS = (
    (1, "furniture_sale_amt", "furniture sales", "income"),
    (2, "tools_sale_amt", "tools sales", "income"),
    (3, "gst", "goods and services tax", "expense"),
    (4, "vat", "vat", "expense"),
    (5, "custom_duty", "custom duty", "expense"),
    (6, "excise_duty", "excise duties", "expense"),
)

# Systems that send sales to a new ledger: system_id, system_name.
SEED_SOURCE_SYSTEMS = (
    (1, "Power Tools Shop"),
    (2, "Furniture Shop"),
    (3, "Back Office System"),
    (4, "E-Commerce Website"),
)


@dataclass(frozen=True)
class KeyedTableSpec:
    """A stored table with a fixed schema and one declared key column."""

    name: str
    key: str
    schema: T.StructType


ACCOUNTS_TABLE = KeyedTableSpec("accounts", "acc_no", ACCOUNTS)
SOURCE_SYSTEMS_TABLE = KeyedTableSpec("source_systems", "system_id", SOURCE_SYSTEMS)
LEDGER_TABLE = KeyedTableSpec("ledger", "txn_id", LEDGER)
