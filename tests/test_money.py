"""Money rounding and exact ratios against Python's Decimal."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordermart.functions.money import rounded_ratio, to_line_revenue, to_price


def _cents(x: float) -> Decimal:
    return Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_known_cases(spark):
    row = spark.range(1).select(
        to_price(F.lit(1.005)).alias("p"), to_line_revenue(F.lit(1.005), F.lit(3)).alias("r"),
        to_price(F.lit(1e12)).alias("big"), to_price(F.lit(float("nan"))).alias("nan")).first()
    assert (row.p, row.r, row.big, row.nan) == (Decimal("1.01"), Decimal("3.01"), None, None)


def test_mean_is_rounded_once(spark):
    df = spark.createDataFrame([(Decimal("100.00"), 20001)], "s decimal(22,2), n long")
    assert df.select(rounded_ratio(F.col("s"), F.col("n"), 2)).first()[0] == Decimal("0.00")
    zero = spark.createDataFrame([(Decimal("1.00"), 0)], "s decimal(22,2), n long")
    assert zero.select(rounded_ratio(F.col("s"), F.col("n"), 2)).first()[0] is None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
                          st.integers(min_value=-50, max_value=50)), min_size=1, max_size=40))
def test_prices_and_revenue_match_decimal(spark, rows):
    df = spark.createDataFrame(rows, "price double, quantity int")
    got = df.select(to_price(F.col("price")).alias("p"),
                    to_line_revenue(F.col("price"), F.col("quantity")).alias("r")).collect()
    for (price, qty), g in zip(rows, got):
        assert g.p == _cents(price)
        assert g.r == _cents(price * float(qty))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(min_value=-10**12, max_value=10**12),
                          st.integers(min_value=-10**6, max_value=10**6)), min_size=1, max_size=40))
def test_rounded_ratio_matches_decimal(spark, rows):
    df = spark.createDataFrame([(Decimal(c) / 100, n) for c, n in rows], "s decimal(22,2), n long")
    got = [r[0] for r in df.select(rounded_ratio(F.col("s"), F.col("n"), 2)).collect()]
    for (cents, n), g in zip(rows, got):
        if n == 0:
            assert g is None
            continue
        want = (Decimal(cents) / 100 / Decimal(n)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        exact = Decimal(cents) / Decimal(n)  # in cents
        want = (abs(exact).quantize(Decimal("1"), rounding=ROUND_HALF_UP) * (1 if exact >= 0 else -1)) / 100
        assert g == want, (cents, n)
