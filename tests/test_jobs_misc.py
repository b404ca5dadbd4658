"""Set-up jobs, the command line and delimited ball input."""


from oracle import data_dir
from scorebook.cli import jobs, main
from scorebook.jobs import ledger as LJ


def test_seeding_twice_leaves_the_same_tables(spark, workdir):
    root = data_dir("sf0.001")
    first = sorted(map(tuple, LJ.seed_reference_tables(spark, root, store=workdir).collect()))
    second = sorted(map(tuple, LJ.seed_reference_tables(spark, root, store=workdir).collect()))
    assert first == second
    assert dict((r[0], r[2]) for r in first)["ledger"] == 0


def test_upsert_job_writes_new_versions_and_is_idempotent(spark, workdir):
    root = data_dir("sf0.001")
    once = sorted(map(tuple, LJ.upsert_accounts(spark, root, store=workdir).collect()), key=str)
    twice = sorted(map(tuple, LJ.upsert_accounts(spark, root, store=workdir).collect()), key=str)
    assert once == twice


def test_cli_lists_and_runs_jobs(spark, workdir, capsys):
    assert "fastest_centuries" in jobs() and "post_ledger" in jobs()
    out = workdir.replace("file:", "") + "/cli_out"
    main(["run", "most_sixes", "--data", data_dir("sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() > 0


def test_default_seeds_create_a_usable_store(spark, workdir):
    from scorebook.plans.setup import default_seeds, seed_reference_tables

    accounts, systems = default_seeds(spark)
    got = {r.table_name: r.rows for r in seed_reference_tables(spark, workdir, accounts, systems).collect()}
    assert got == {"accounts": 6, "source_systems": 4, "ledger": 0}
