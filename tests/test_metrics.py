"""Rounding of rates and quotients: exact half-up on decimal and integer operands."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.functions import metrics as M


def _expected_pct(a: Decimal, b: Decimal):
    if b == 0:
        return None
    return (Decimal(100) * a / b).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_pct_known_ties(spark):
    rows = [(Decimal("23.00"), Decimal("160.00")), (Decimal("-1.00"), Decimal("8.00")), (Decimal("5.00"), Decimal("0.00")),
            (Decimal("383049.99"), Decimal("1000000.00")), (Decimal("0.00"), Decimal("-3.00"))]
    df = spark.createDataFrame(rows, "a decimal(24,2), b decimal(24,2)")
    got = [r[0] for r in df.select(M.pct("a", "b")).collect()]
    assert [str(g) if g is not None else None for g in got] == ["14.38", "-12.50", None, "38.30", "0.00"]


money = st.decimals(min_value=Decimal("-99999999999.99"), max_value=Decimal("99999999999.99"), places=2)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(money, money), min_size=1, max_size=40))
def test_pct_matches_decimal_half_up(spark, pairs):
    df = spark.createDataFrame(pairs, "a decimal(24,2), b decimal(24,2)")
    got = [r[0] for r in df.select(M.pct("a", "b")).collect()]
    assert got == [_expected_pct(a, b) for a, b in pairs]


def test_money_quotient_and_mean(spark):
    df = spark.createDataFrame([(Decimal("10.01"), 2, 7, 4)], "r decimal(24,2), n bigint, s bigint, k bigint")
    r = df.select(M.money_quotient("r", "n"), M.mean_half_up("s", "k")).collect()[0]
    assert (str(r[0]), str(r[1])) == ("5.01", "1.75")


def test_discount_band_edges(spark):
    df = spark.createDataFrame([(v,) for v in [0, 1, 10, 11, 20, 21, -5, None, 100]], "d int")
    got = [r[0] for r in df.select(M.discount_band(F.col("d"))).collect()]
    assert got == ["0%", "1-10%", "1-10%", "11-20%", "11-20%", "21%+", "21%+", "21%+", "21%+"]


def test_row_number_within_matches_window(spark):
    from pyspark.sql import Window

    from tillroll.operators.ranking import row_number_within

    # One large group and several small ones, with NULL group keys and tied values.
    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 10 < 7, F.lit("big")).when(F.col("id") % 10 == 7, F.lit(None)).otherwise(
            F.concat(F.lit("g"), (F.col("id") % 3).cast("string"))
        ).alias("g"),
        (F.col("id") % 17).alias("v"),
        F.col("id"),
    )
    order = [F.desc_nulls_last("v"), F.asc("id")]
    got = row_number_within(df, ["g"], order, "rn", partitions=7)
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(map(tuple, got.select("g", "id", "rn").collect()), key=str) == sorted(
        map(tuple, want.select("g", "id", "rn").collect()), key=str
    )
