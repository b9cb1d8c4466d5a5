"""Sales from every side, and what to expect of them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Weeks of the past that a forecast averages, and days that it looks ahead.
WEEKS, AHEAD = 12, 28


#: What the sales cube keeps or sums over.
SIDES = ["month", "category", "city"]


def sales_cube(fact: DataFrame, dim_product: DataFrame, dim_user: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Orders, customers, units and revenue at every level of month, category and city.

    Distinct counts can't be added up, but marks can: each order and each
    customer is marked once per level and combination of its values.  The marks
    are added up per combination of all three values, and the eight levels are
    then built from these few rows and not from the lines.
    """
    date = F.broadcast(dim_date.select("date_id", F.trunc("full_date", "month").alias("month")))
    category, city = dim_product.select("product_id", "category"), dim_user.select("user_id", F.col("address_city").alias("city"))
    sold = fact.join(date, "date_id", "left").join(category, "product_id", "left")
    orders = (sold.join(city, "user_id", "left").repartition("order_id").groupBy("order_id", *SIDES)
              .agg(F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue")))
    # A customer with many lines is reduced to months and categories before the city is looked up.
    customers = sold.where("user_id IS NOT NULL").select("user_id", "month", "category").distinct().join(city, "user_id", "left")
    cells = _marks(orders, "order_id", "orders", "units", "revenue").unionByName(
        _marks(customers.distinct(), "user_id", "customers"), allowMissingColumns=True)

    def marked(name: str) -> Column:
        """The marks of the level that a row belongs to."""
        sums = F.array(*[F.sum(f"{name}_{level}") for level in range(2 ** len(SIDES))])
        return F.coalesce(F.get(sums, F.grouping_id().cast("int")), F.lit(0)).alias(name)

    return cells.cube(*SIDES).agg(
        *[(F.grouping(c) == 0).alias(f"by_{c}") for c in SIDES], marked("orders"), marked("customers"),
        F.sum("units").cast("long").alias("units"), F.sum("revenue").cast("decimal(22,2)").alias("revenue")).select(
        *[f"by_{c}" for c in SIDES], *SIDES, "orders", "customers", "units", "revenue")


def _marks(rows: DataFrame, counted: str, name: str, *sums: str) -> DataFrame:
    """Per combination of ``SIDES``: how many ``counted`` values are marked there at each level, and ``sums``.

    ``rows`` has each value and combination once.  ``<name>_<level>`` belongs to
    the level with that ``grouping_id``, whose bits stand for what is summed over.
    """
    first = {0: F.lit(1)}
    # In these orders, three sorts serve all levels.
    for turn in range(len(SIDES)):
        order = SIDES[turn:] + SIDES[:turn]
        for n in range(1 if turn else 0, len(SIDES)):
            level = sum(1 << (len(SIDES) - 1 - SIDES.index(c)) for c in order[n:])
            first[level] = (F.row_number().over(Window.partitionBy(counted, *order[:n]).orderBy(*order[n:])) == 1).cast("int")
    marked = rows.select(*SIDES, *sums, *[mark.alias(f"{name}_{level}") for level, mark in first.items()])
    return marked.groupBy(*SIDES).agg(*[F.sum(c).alias(c) for c in marked.columns[len(SIDES):]])


def revenue_forecast(fact: DataFrame, dim_product: DataFrame, dim_date: DataFrame, weeks: int = WEEKS) -> DataFrame:
    """Daily revenue per category: four weeks ahead, and the last four weeks as
    they would have been forecast.

    A day is expected to bring what its weekday brought on average in the
    ``weeks`` weeks before the forecast began, days without sales included.
    Sales are added up per category and day first; what follows has as many
    rows as a report.
    """
    date = F.broadcast(dim_date.select("date_id", "full_date"))
    per_product = fact.join(date, "date_id").groupBy("product_id", "full_date").agg(F.sum("revenue").alias("revenue"))
    daily = (per_product.join(dim_product.select("product_id", "category"), "product_id")
             .groupBy("category", "full_date").agg(F.sum("revenue").cast("decimal(22,2)").alias("revenue")))
    first, last = daily.agg(F.min("full_date"), F.max("full_date")).first()
    if last is None:
        first = last = dt.date(1970, 1, 1)  # no category, so no rows either
    start = last - dt.timedelta(days=AHEAD)

    def span(name: str, begin: dt.date) -> DataFrame:
        """The 28 days after ``begin``, forecast from the days up to it."""
        known = max(1, min(7 * weeks, (begin - first).days + 1))
        past = daily.where(F.col("full_date").between(begin - dt.timedelta(days=known - 1), begin))
        mean = past.groupBy("category", F.weekday("full_date").alias("weekday")).agg(F.sum("revenue").cast("double").alias("total"))
        days = daily.select("category").distinct().select("category", F.explode(F.sequence(
            F.lit(begin + dt.timedelta(days=1)), F.lit(begin + dt.timedelta(days=AHEAD)))).alias("full_date")).withColumn("weekday", F.weekday("full_date"))
        # How often the weekday occurs in the days that were averaged.
        often = F.floor((F.lit(known - 1) - F.pmod(F.lit(begin.weekday()) - F.col("weekday"), F.lit(7))) / 7) + 1
        expected = F.greatest(F.coalesce(F.col("total") / F.greatest(often, F.lit(1)), F.lit(0.0)), F.lit(0.0))
        return days.join(mean, ["category", "weekday"], "left").select("category", "full_date", F.lit(name).alias("span"), expected.alias("forecast_revenue"))

    spans = span("backtest", start).unionByName(span("forecast", last))
    actual = F.when(F.col("span") == "backtest", F.coalesce("revenue", F.lit(0).cast("decimal(22,2)")))
    return spans.join(daily, ["category", "full_date"], "left").select("category", "full_date", "span", actual.alias("actual_revenue"), "forecast_revenue")
