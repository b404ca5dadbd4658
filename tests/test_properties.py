"""Column rules against plain-Python versions on generated inputs."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scorebook.functions.dates import parse_sale_date
from scorebook.functions.ratios import rounded_ratio

MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]


def python_parse(text):
    if text is None or not re.fullmatch(r"[0-9]{2}-[A-Za-z]{3}-[0-9]{2}", text):
        return None
    day, mon, yy = text.split("-")
    if mon.upper() not in MONTHS:
        return None
    try:
        return dt.date(2000 + int(yy), MONTHS.index(mon.upper()) + 1, int(day))
    except ValueError:
        return None


def mixed_case(s, flips):
    return "".join(c.lower() if f else c for c, f in zip(s, flips))


date_texts = st.one_of(
    st.builds(
        lambda d, m, y, flips, pad: f"{pad[0]}{d:02d}-{mixed_case(m, flips)}-{y:02d}{pad[1]}",
        st.integers(0, 35),
        st.sampled_from(MONTHS + ["MRZ", "SEPT", "JU"]),
        st.integers(0, 99),
        st.lists(st.booleans(), min_size=4, max_size=4),
        st.sampled_from([("", ""), (" ", ""), ("", " ")]),
    ),
    st.text(alphabet="0123456789-/JanFebTBC ", max_size=12),
    st.none(),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(date_texts, min_size=1, max_size=60))
def test_sale_dates_parse_like_the_plain_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_sale_date("t")).collect()]
    assert got == [python_parse(t) for t in texts]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(0, 5000), st.sampled_from([1, 100])), min_size=1, max_size=60))
def test_rounded_ratio_matches_decimal_half_up(spark, triples):
    df = spark.createDataFrame([(n, d) for n, d, _ in triples], "n long, d long")
    exprs = [rounded_ratio(F.lit(n), F.lit(d), s) for n, d, s in triples]
    got = list(df.limit(1).select(*exprs).first())
    want = [
        None if d == 0 else float((Decimal(s * n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        for n, d, s in triples
    ]
    assert got == want
