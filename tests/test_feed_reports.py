"""Reports over the sales feed."""

from scorebook.plans import ledger_reports as R


def test_a_longer_feed_is_dealt_to_more_tasks(spark, monkeypatch):
    """Sales made up for the test: every third id comes twice, one comes often, some have none."""
    rows = [(f"s{k % 60}", f"{k}.parquet", k // 60) for k in range(80)]
    rows += [("often", f"{k % 3}.parquet", None if k % 2 else 7) for k in range(30)] + [(None, "a.parquet", 1)] * 4
    feed = spark.createDataFrame(rows, "trn_ref_id string, source_file string, trn_amount int")
    want = sorted([(f"s{k}", 2, 2, 2) for k in range(20)] + [("often", 30, 3, 1)])
    monkeypatch.setattr(R, "SALES_PER_TASK", 2)
    with_more = R.duplicate_sales(feed)
    assert sorted(map(tuple, with_more.collect())) == want
    assert with_more.rdd.getNumPartitions() == 57
