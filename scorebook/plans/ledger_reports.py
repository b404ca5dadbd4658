"""Reports over the sales feed and the ledger: data checks, reconciliations and totals.

All are single-pass aggregations (combined map-side before the shuffle), so a
hot voucher code or a heavy day never gathers in one task.  Small fixed
dimension tables (accounts, source systems) are joined after aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.functions.dates import parse_sale_date, utc_date, utc_month
from scorebook.functions.files import file_format, file_suffix
from scorebook.functions.hashing import voucher_hash
from scorebook.plans.ledger import classify, reject_reason

# Target feed rows per task where rows are gathered by sale id.
SALES_PER_TASK = 1_000_000


def reject_counts_by_file(sales_feed: DataFrame) -> DataFrame:
    """Rejected rows per arrived file and reason."""
    return (
        sales_feed.select("source_file", reject_reason().alias("reject_reason"))
        .filter(F.col("reject_reason").isNotNull())
        .groupBy("source_file", "reject_reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def posting_reconciliation(sales_feed: DataFrame) -> DataFrame:
    """Per arrived file: input, valid and rejected rows, entries and posted amount."""
    tagged = classify(sales_feed)
    valid = F.col("reject_reason").isNull()
    per_file = tagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(valid).alias("valid_rows"),
        F.sum(F.when(valid, F.col("trn_amount"))).alias("posted_amount"),
    )
    return per_file.select(
        "source_file",
        file_format("source_file").isNotNull().alias("accepted"),
        "input_rows",
        "valid_rows",
        (F.col("input_rows") - F.col("valid_rows")).alias("rejected_rows"),
        (F.col("valid_rows") * 3).alias("entries"),
        F.col("posted_amount").cast("decimal(28,2)").alias("posted_amount"),
    )


def sales_totals_by_code(sales_feed: DataFrame) -> DataFrame:
    """Valid sales per voucher code (exact text, NULL its own group): count and totals."""
    valid = classify(sales_feed).filter(F.col("reject_reason").isNull())
    return valid.groupBy("code").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("trn_amount").cast("decimal(28,2)").alias("total_amount"),
        F.sum("vat").cast("decimal(28,2)").alias("total_vat"),
        F.sum("excise_duty").cast("decimal(28,2)").alias("total_excise"),
    )


def duplicate_sales(sales_feed: DataFrame) -> DataFrame:
    """Sale ids seen in more than one feed row, with their file and amount variety.

    The rows are dealt by sale id once, to as many tasks as they need, and sorted there: no task
    keeps more with a longer feed.  Files and amounts are counted where they first occur."""
    sales = sales_feed.filter(F.col("trn_ref_id").isNotNull()).select("trn_ref_id", "source_file", "trn_amount")
    width = int(sales_feed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(width, -(-sales_feed.count() // SALES_PER_TASK))
    copies = F.count(F.lit(1)).over(Window.partitionBy("trn_ref_id"))
    repeated = sales.repartition(tasks, "trn_ref_id").withColumn("copies", copies).filter(F.col("copies") > 1)

    def first(c: str) -> Column:
        place = F.row_number().over(Window.partitionBy("trn_ref_id", c).orderBy(c))
        return F.col(c).isNotNull() & (place == 1)

    return repeated.select("trn_ref_id", first("source_file").alias("file"), first("trn_amount").alias("amount")).groupBy(
        "trn_ref_id"
    ).agg(F.count(F.lit(1)).alias("rows"), F.count_if("file").alias("files"), F.count_if("amount").alias("amounts"))


def backdated_sales(sales_feed: DataFrame, days: int = 30) -> DataFrame:
    """Rows that arrived ``days`` or more after their (parseable) sale date."""
    rows = sales_feed.select(
        "trn_ref_id",
        "source_file",
        parse_sale_date("tdate").alias("sale_date"),
        utc_date("arrived_at").alias("arrival_date"),
    ).withColumn("days_late", F.datediff("arrival_date", "sale_date").cast("int"))
    return rows.filter(F.col("sale_date").isNotNull() & (F.col("days_late") >= days))


def unsupported_files(sales_feed: DataFrame) -> DataFrame:
    """Arrived files whose suffix the posting job cannot read, with row counts."""
    return (
        sales_feed.filter(file_format("source_file").isNull())
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("arrived_at").alias("arrived_at"))
        .select("source_file", file_suffix("source_file").alias("suffix"), "rows", "arrived_at")
    )


def voucher_hashes(sales_feed: DataFrame) -> DataFrame:
    """Each distinct sale id with its derived ten-character voucher hash."""
    ids = sales_feed.select("trn_ref_id").filter(F.col("trn_ref_id").isNotNull()).distinct()
    return ids.select("trn_ref_id", voucher_hash("trn_ref_id").alias("voucher_hash"))


def sale_amount_percentiles(sales_feed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per UTC arrival month.

    ``percentile_approx`` keeps a fixed-size mergeable sketch per month; its
    rank error is at most ``rows / accuracy``."""
    q = F.percentile_approx("trn_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        sales_feed.filter(F.col("trn_amount").isNotNull())
        .groupBy(utc_month("arrived_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("__q"))
        .select(
            "month",
            "rows",
            F.col("__q")[0].cast("decimal(18,2)").alias("p50"),
            F.col("__q")[1].cast("decimal(18,2)").alias("p90"),
            F.col("__q")[2].cast("decimal(18,2)").alias("p99"),
        )
    )


def daily_distinct_codes(sales_feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct voucher codes per UTC arrival day (HyperLogLog++,
    a fixed-size sketch per day with relative standard deviation ``rsd``)."""
    return sales_feed.groupBy(utc_date("arrived_at").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("code", rsd).alias("distinct_codes"),
    )


def ledger_enriched(ledger: DataFrame, accounts: DataFrame, source_systems: DataFrame) -> DataFrame:
    """Ledger rows with account name and type and the sending system's name."""
    acc = accounts.select("acc_no", "acc_name", "acc_type")
    sys = source_systems.select(F.col("system_id").alias("source_system_id"), "system_name")
    return ledger.join(acc, "acc_no", "left").join(sys, "source_system_id", "left").select(
        *ledger.columns, "acc_name", "acc_type", "system_name"
    )


def account_balances(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Entries, total and null amounts per ledger account (NULL account its own row)."""
    per_acc = ledger.groupBy("acc_no").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("txn_amt").cast("decimal(28,2)").alias("total_amt"),
        F.count_if(F.col("txn_amt").isNull()).alias("null_amounts"),
    )
    names = accounts.select("acc_no", "acc_name")
    return per_acc.join(names, "acc_no", "left").select("acc_no", "acc_name", "entries", "total_amt", "null_amounts")


def monthly_account_totals(ledger: DataFrame) -> DataFrame:
    """Entries and posted total per calendar month and account."""
    return (
        ledger.filter(F.col("txn_date").isNotNull() & F.col("acc_no").isNotNull())
        .groupBy(F.date_format("txn_date", "yyyy-MM").alias("month"), "acc_no")
        .agg(F.count(F.lit(1)).alias("entries"), F.sum("txn_amt").cast("decimal(28,2)").alias("total_amt"))
    )


def daily_totals(ledger: DataFrame) -> DataFrame:
    """Sales posted, entries and total per day and source system."""
    return (
        ledger.filter(F.col("txn_date").isNotNull())
        .groupBy("txn_date", "source_system_id")
        .agg(
            F.count_distinct("source_system_txn_id").alias("sales"),
            F.count(F.lit(1)).alias("entries"),
            F.sum("txn_amt").cast("decimal(28,2)").alias("total_amt"),
        )
    )


#: Ids compared in one window; a bucket holds no more distinct ids than this.
IDS_PER_BUCKET = 1_000_000


def id_gaps(ledger: DataFrame, key: str = "txn_id") -> DataFrame:
    """Every run of missing ids between the lowest and the highest.

    Neighbours are compared inside fixed id ranges; what lies between two ranges
    follows from their ends, one row per million ids."""
    ids = ledger.select(F.col(key).alias("id")).filter(F.col("id").isNotNull()).distinct()
    ids = ids.withColumn("bucket", F.floor(F.col("id") / IDS_PER_BUCKET))
    inside = ids.select("id", F.lead("id").over(Window.partitionBy("bucket").orderBy("id")).alias("next_id"))
    ends = ids.groupBy("bucket").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    between = ends.select(F.col("last").alias("id"), F.lead("first").over(Window.orderBy("bucket")).alias("next_id"))
    return inside.unionByName(between).filter(F.col("next_id") > F.col("id") + 1).select(
        (F.col("id") + 1).alias("gap_start"),
        (F.col("next_id") - 1).alias("gap_end"),
        (F.col("next_id") - F.col("id") - 1).alias("missing"),
    )


def batch_audit(store: DataFrame) -> DataFrame:
    """Per posting batch: entries, id range, total, copies and gaps, and what earlier batches also hold."""
    order = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)  # one row per batch

    def held_before(keys: list[str]) -> Column:
        return F.col("batch_id") > F.min("batch_id").over(Window.partitionBy(*keys))

    ids = store.groupBy("batch_id", "txn_id").agg(F.count(F.lit(1)).alias("copies"), F.sum("txn_amt").alias("amt"))
    per_batch = (
        ids.withColumn("again", held_before(["txn_id"]))
        .groupBy("batch_id")
        .agg(
            F.sum("copies").alias("entries"),
            F.count(F.lit(1)).alias("ids"),
            F.min("txn_id").alias("first_txn_id"),
            F.max("txn_id").alias("last_txn_id"),
            F.sum("amt").cast("decimal(28,2)").alias("posted_total"),
            F.count_if("again").alias("replayed_ids"),
        )
    )
    sale = ["source_system_id", "source_system_txn_id"]
    sales = store.filter(F.col("source_system_txn_id").isNotNull()).select("batch_id", *sale).distinct()
    reposted = sales.withColumn("again", held_before(sale)).groupBy("batch_id").agg(
        F.count_if("again").alias("reposted_sales")
    )
    gap = F.col("first_txn_id") - F.max("last_txn_id").over(order) - 1
    return per_batch.join(reposted, "batch_id", "left").select(
        "batch_id",
        "entries",
        "first_txn_id",
        "last_txn_id",
        "posted_total",
        (F.col("entries") - F.col("ids")).alias("extra_copies"),
        (F.col("last_txn_id") - F.col("first_txn_id") + 1 - F.col("ids")).alias("missing_ids"),
        F.when(gap < 0, 0).otherwise(gap).alias("gap_before"),
        "replayed_ids",
        F.coalesce("reposted_sales", F.lit(0)).cast("long").alias("reposted_sales"),
    )


def reposted_sales(ledger: DataFrame) -> DataFrame:
    """Source transactions holding more than three ledger entries."""
    return (
        ledger.filter(F.col("source_system_txn_id").isNotNull())
        .groupBy("source_system_id", "source_system_txn_id")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.min("txn_id").alias("first_txn_id"),
            F.max("txn_id").alias("last_txn_id"),
        )
        .filter(F.col("entries") > 3)
    )


class ConflictingUpdateError(ValueError):
    """Two different updates of one key carry the same latest change time."""


def latest_updates(updates: DataFrame, key: str, changed_at: str = "changed_at") -> DataFrame:
    """The newest version of each key among whole-row updates.

    Versions are compared by ``changed_at`` with a max aggregate (partial,
    so a key with many updates does not gather in one task).  Two differing
    rows at the newest time of a key raise ConflictingUpdateError.
    """
    value_cols = [c for c in updates.columns if c not in (key, changed_at)]
    distinct = updates.dropDuplicates()
    newest = distinct.groupBy(key).agg(F.max(changed_at).alias("__newest"))
    at_newest = distinct.join(newest, key).filter(F.col(changed_at) == F.col("__newest")).drop("__newest")
    conflicts = at_newest.groupBy(key).count().filter(F.col("count") > 1).limit(5).collect()
    if conflicts:
        raise ConflictingUpdateError(f"conflicting latest updates for {key} {[r[0] for r in conflicts]}")
    return at_newest.select(key, *value_cols)


def merge_updates(current: DataFrame, updates: DataFrame, key: str, changed_at: str = "changed_at") -> DataFrame:
    """Current rows with the newest update of each key applied as a whole-row
    replacement; keys only in the updates are added."""
    newest = latest_updates(updates, key, changed_at)
    kept = current.join(newest.select(key), key, "left_anti")
    return kept.unionByName(newest.select(*current.columns))


def totals_at_all_levels(ledger: DataFrame) -> DataFrame:
    """Entries and amounts by month, account and source system, by any of them together, and in all.

    ``by_month``, ``by_account`` and ``by_system`` tell a subtotal, whose column is null,
    from the group of entries that have no month or account.  An empty ledger has no rows.
    """
    levels = {"by_month": "month", "by_account": "acc_no", "by_system": "source_system_id"}
    entries = ledger.select(F.date_format("txn_date", "yyyy-MM").alias("month"), "acc_no", "source_system_id", "txn_amt")
    totals = entries.cube(*levels.values()).agg(
        *[(F.grouping(column) == 0).alias(name) for name, column in levels.items()],
        F.count(F.lit(1)).alias("entries"),
        F.sum("txn_amt").cast("decimal(28,2)").alias("total_amt"),
    )
    return totals.where("entries > 0").select(*levels, *levels.values(), "entries", "total_amt")
