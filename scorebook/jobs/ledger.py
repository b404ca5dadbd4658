"""Ledger jobs over ``sales_feed``, ``ledger``, ``accounts`` and friends under a data folder.

Jobs that write (posting, seeding, upserts) put their output in a fresh folder
under the session's shared work folder unless an output folder is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.plans import ledger as L
from scorebook.plans import ledger_reports as R
from scorebook.plans.account_history import account_versions, as_described_on
from scorebook.plans.code_summaries import distinct_codes_by_period, store_daily_summaries
from scorebook.plans.ledger_repair import repair_store
from scorebook.plans.posting import ledger_after_posting as post_beside
from scorebook.plans.setup import seed_reference_tables as seed_tables
from scorebook.schemas import ACCOUNTS_TABLE
from scorebook.session import new_work_dir
from scorebook.sources.keyed import KeyedTable
from scorebook.sources.sinks import write_rejects
from scorebook.sources.tables import read_table


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sales_feed")


def sales_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows a posting run sets aside, with the first rule each fails."""
    return L.sales_rejects(_feed(spark, root))


def distinct_invalid_sales(spark: SparkSession, root: str) -> DataFrame:
    """Distinct invalid six-column sale rows (the set-difference reject set)."""
    return L.invalid_distinct(_feed(spark, root))


def expand_ledger_legs(spark: SparkSession, root: str) -> DataFrame:
    """Each valid sale as its three ledger entries, before numbering."""
    accounts = read_table(spark, root, "accounts")
    numbers = L.posting_accounts(accounts, require=False)
    legs = L.expand_legs(L.valid_sales(_feed(spark, root)), numbers)
    return legs.select(
        "source_system_txn_id", "voucher_code", "txn_type", "txn_date", "acc_no", "txn_amt", "source_system_id", "leg"
    )


def post_ledger(spark: SparkSession, root: str, rejects_path: str | None = None) -> DataFrame:
    """The whole feed posted as one batch, numbered after the ledger's highest id.

    Rejected rows are written with their ``reject_reason`` as header CSV to
    ``rejects_path`` (by default a new folder under the session's work folder)."""
    accounts = read_table(spark, root, "accounts")
    start = L.high_water_mark(read_table(spark, root, "ledger"))
    entries, rejects = L.post(_feed(spark, root), L.posting_accounts(accounts), start)
    write_rejects(rejects, rejects_path or new_work_dir(spark, "rejects"))
    return entries


def ledger_after_posting(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The ledger as stored after posting the whole feed once as a new batch."""
    batches = out or new_work_dir(spark, "ledger_batches")
    return post_beside(
        read_table(spark, root, "ledger"), _feed(spark, root), read_table(spark, root, "accounts"), batches
    )


def ledger_high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """Highest ledger id (0 when empty) and the entry count."""
    return L.high_water_mark_report(read_table(spark, root, "ledger"))


def posting_rule_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The three posting rules with their resolved account numbers."""
    return L.posting_rule_accounts(read_table(spark, root, "accounts"))


def voucher_code_hash(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct sale id with its ten-character MD5 voucher hash."""
    return R.voucher_hashes(_feed(spark, root))


def reject_counts_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Rejected feed rows per arrived file and reason."""
    return R.reject_counts_by_file(_feed(spark, root))


def posting_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per arrived file: input, valid and rejected rows, entries and posted amount."""
    return R.posting_reconciliation(_feed(spark, root))


def sales_totals_by_code(spark: SparkSession, root: str) -> DataFrame:
    """Valid sales per voucher code: count and amount, VAT and excise totals."""
    return R.sales_totals_by_code(_feed(spark, root))


def duplicate_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sale ids that arrive in more than one feed row."""
    return R.duplicate_sales(_feed(spark, root))


def backdated_sales(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Feed rows that arrived ``days`` (30) or more after their sale date."""
    return R.backdated_sales(_feed(spark, root), days)


def unsupported_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Arrived files the posting job cannot read, with row counts."""
    return R.unsupported_files(_feed(spark, root))


def approx_sale_amount_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of sale amounts per arrival month."""
    return R.sale_amount_percentiles(_feed(spark, root))


def approx_daily_distinct_codes(spark: SparkSession, root: str) -> DataFrame:
    """Rows and approximate distinct voucher codes per arrival day."""
    return R.daily_distinct_codes(_feed(spark, root))


def ledger_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Ledger entries with account name and type and the sending system's name."""
    return R.ledger_enriched(
        read_table(spark, root, "ledger"), read_table(spark, root, "accounts"), read_table(spark, root, "source_systems")
    )


def ledger_account_balances(spark: SparkSession, root: str) -> DataFrame:
    """Entries, posted total and null amounts per ledger account."""
    return R.account_balances(read_table(spark, root, "ledger"), read_table(spark, root, "accounts"))


def ledger_monthly_account_totals(spark: SparkSession, root: str) -> DataFrame:
    """Posted entries and total per calendar month and account."""
    return R.monthly_account_totals(read_table(spark, root, "ledger"))


def ledger_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Sales posted, entries and total per day and source system."""
    return R.daily_totals(read_table(spark, root, "ledger"))


def ledger_id_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Every run of missing ledger ids between the lowest and the highest."""
    return R.id_gaps(read_table(spark, root, "ledger"))


def ledger_batch_audit(spark: SparkSession, root: str) -> DataFrame:
    """Entries, id range, total, replays and gaps of every posting batch."""
    return R.batch_audit(read_table(spark, root, "ledger_store"))


def reposted_sales(spark: SparkSession, root: str) -> DataFrame:
    """Source transactions that hold more than three ledger entries."""
    return R.reposted_sales(read_table(spark, root, "ledger"))


def upsert_accounts(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge account changes by key, newest whole row wins, and store the result as a
    new version of the keyed accounts table (the previous version stays readable)."""
    table = KeyedTable(spark, store or new_work_dir(spark, "keyed_tables"), ACCOUNTS_TABLE)
    current = table.read() if table.versions() else read_table(spark, root, "accounts")
    merged = R.merge_updates(current, read_table(spark, root, "account_updates"), "acc_no")
    version = table.write(merged)
    return table.read(version)


def seed_reference_tables(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Create the keyed accounts, source-system and (empty) ledger tables and load
    the given accounts and source systems as seeds; rerunning leaves the same tables."""
    return seed_tables(
        spark,
        store or new_work_dir(spark, "keyed_tables"),
        read_table(spark, root, "accounts"),
        read_table(spark, root, "source_systems"),
    )


def ledger_accounts_as_posted(spark: SparkSession, root: str) -> DataFrame:
    """The whole ledger, stored batches included, with each account as it was described on the posting date."""
    stored = read_table(spark, root, "ledger_store")
    entries = read_table(spark, root, "ledger").withColumn("batch_id", F.lit(None).cast("long")).select(*stored.columns)
    versions = account_versions(read_table(spark, root, "accounts"), read_table(spark, root, "account_updates"))
    return as_described_on(entries.unionByName(stored), versions)


def ledger_totals_all_levels(spark: SparkSession, root: str) -> DataFrame:
    """Entries and amounts per month, account and source system, with every subtotal up to the grand total."""
    return R.totals_at_all_levels(read_table(spark, root, "ledger"))


def distinct_codes_any_period(spark: SparkSession, root: str, summaries: str | None = None) -> DataFrame:
    """Store the feed's daily summaries and answer every span of months from them."""
    path = summaries or new_work_dir(spark, "code_summaries")
    store_daily_summaries(_feed(spark, root), path)
    return distinct_codes_by_period(spark, path)


def repair_ledger_store(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write a repaired version of the stored batches, every entry once and numbered on from the ledger; return its entries."""
    start = L.high_water_mark(read_table(spark, root, "ledger"))
    return repair_store(read_table(spark, root, "ledger_store"), start, out or new_work_dir(spark, "repaired_ledger"))
