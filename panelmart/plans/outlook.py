"""Consumption projected from its recent trend, beside the error that the same projection made before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _log_line(kg: Column, age: Column, base: int, years: int, least: int) -> list[Column]:
    """Slope and height at ``base`` of the line through the logarithms of the ``years`` up to it; NULL below ``least`` of them."""
    log = F.when((kg > 0) & age.between(base - years + 1, base), F.ln(kg))
    enough = F.count(log) >= least
    return [F.when(enough, f(log, (age - base).cast("double"))) for f in (F.regr_slope, F.regr_intercept)]


def consumption_outlook(fact: DataFrame, ahead: int = 5, years: int = 10, least: int = 5) -> DataFrame:
    """Per entity and horizon up to ``ahead``: consumption that far after its last year, and how far off such a forecast was.

    A forecast continues the straight line through the logarithms of up to ``years`` years. The past one is made from
    the data ``ahead`` years before the last and compared with what followed; ``past_error`` 0.1 means it was 10 % too high.
    Years without consumption are left out. Both lines and what followed come from one aggregation per entity.
    """
    last = F.max("market_year").over(Window.partitionBy("iso3")).cast("int")
    rows = fact.select("iso3", last.alias("last"), (F.col("market_year") - last).alias("age"), F.col("domestic_consumption_kg").cast("double").alias("kg"))
    kg, age = F.col("kg"), F.col("age")
    (slope, height), (past_slope, past_height) = (_log_line(kg, age, base, years, least) for base in (0, -ahead))
    followed = [F.max(F.when((age == h - ahead) & (kg > 0), kg)).alias(f"followed_{h}") for h in range(1, ahead + 1)]
    lines = rows.groupBy("iso3", "last").agg(
        slope.alias("slope"), height.alias("height"), past_slope.alias("past_slope"), past_height.alias("past_height"), *followed)
    return lines.select("iso3", F.inline(F.array(*[
        F.struct(
            F.lit(h).alias("horizon"), (F.col("last") + h).alias("year"),
            F.exp(F.col("height") + F.col("slope") * h).alias("forecast_kg"),
            (F.exp(F.col("past_height") + F.col("past_slope") * h) / F.col(f"followed_{h}") - 1).alias("past_error"))
        for h in range(1, ahead + 1)])))
