"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "deliveries", "matches", "teams", "sales_feed", "arrival_events",
    "ledger", "ledger_store", "accounts", "account_updates", "source_systems",
]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_result(root: str, sql: str) -> tuple[list[str], list[dict]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [dict(zip(cols, row)) for row in cur.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return format(v.quantize(decimal.Decimal("0.01")), "f")
    if isinstance(v, dt.datetime):
        if v.tzinfo:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalized_rows(rows, columns):
    out = []
    for r in rows:
        out.append(tuple(_norm(r[c]) for c in columns))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df):
    cols = df.columns
    return cols, [r.asDict() for r in df.collect()]


def assert_same(spark_df, root: str, sql: str, check_names: bool = True):
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_result(root, sql)
    if check_names:
        assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    a = normalized_rows(s_rows, s_cols)
    b = normalized_rows([dict(zip(s_cols, [r[c] for c in d_cols])) for r in d_rows], s_cols)
    if a != b:
        sa, sb = set(a), set(b)
        only_s = [r for r in a if r not in sb][:5]
        only_d = [r for r in b if r not in sa][:5]
        raise AssertionError(
            f"rows differ: spark={len(a)} duckdb={len(b)}\n only spark: {only_s}\n only duckdb: {only_d}"
        )
