"""Sales and finance calendars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.config import DEFAULT, RetailConfig
from tillbook.functions import iso_weekday


def calendar_attributes(date: str, cfg: RetailConfig = DEFAULT) -> dict[str, Column]:
    """Year, month, day, weekday (1 Monday to 7 Sunday), prior-year date and year-to-date flags of a date column.

    The prior-year date is 364 days earlier, which keeps the weekday.  ``ytd``
    is true when (month, day) is before ``as_of``'s and ``ytt`` also on it;
    both ignore the year, so years compare over the same span.
    """
    md = F.month(date) * 100 + F.dayofmonth(date)
    as_of_md = cfg.as_of.month * 100 + cfg.as_of.day
    return {"year": F.year(date), "month": F.month(date), "day": F.dayofmonth(date), "weekday": iso_weekday(date),
            "prior_year_date": F.date_sub(date, 364), "ytd": md < as_of_md, "ytt": md <= as_of_md}


def sales_calendar(sale_times: list[DataFrame], cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Every date with a sale, plus ``as_of``; gaps are not filled and NULL dates left out.

    ``sale_times`` are one-column frames of sale timestamps.  Dates are
    deduplicated per map task before the shuffle, so the shuffle carries at
    most one row per date and task.
    """
    frames = [df.select(F.to_date(df.columns[0]).alias("date")) for df in sale_times]
    spark = frames[0].sparkSession
    frames.append(spark.range(1).select(F.lit(cfg.as_of).alias("date")))
    dates = frames[0]
    for f in frames[1:]:
        dates = dates.unionByName(f)
    dates = dates.filter(F.col("date").isNotNull()).distinct()
    return dates.select("date", *(c.alias(name) for name, c in calendar_attributes("date", cfg).items()))


def finance_calendar(budget: DataFrame) -> DataFrame:
    """The distinct months of the expense budget."""
    return budget.select("month").distinct()
