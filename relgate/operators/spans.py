"""Spans of days after a reference date: what holds when, merged and turned into changes.

A span is a row with the numbers of its first and last day, counted from the reference date (day 0)
up to a horizon.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relgate.functions.predicates import as_date


def span_of_dates(as_of, days: int) -> tuple[Column, Column]:
    """The first and last day on which start_date and end_date allow a row, within the horizon. The
    first is greater than the last where no such day is left."""
    start = as_date(as_of)
    first = F.greatest(F.coalesce(F.datediff("start_date", start), F.lit(0)), F.lit(0))
    last = F.least(F.coalesce(F.datediff("end_date", start), F.lit(days)), F.lit(days))
    return first.alias("first"), last.alias("last")


def merged_spans(spans: DataFrame, key: list[str]) -> DataFrame:
    """The days covered by the spans (first, last) of each key, as few spans with gaps between them.

    Of spans that begin on one day only the longest counts, so a key has at most one row for each
    day however many relationships are behind it.
    """
    longest = spans.groupBy(*key, "first").agg(F.max("last").alias("last"))
    by_day = Window.partitionBy(*key).orderBy("first")
    covered = F.max("last").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first") > covered + 1, F.lit(True)).cast("int")
    numbered = longest.withColumn("begins", begins).withColumn("span", F.sum("begins").over(by_day))
    return numbered.groupBy(*key, "span").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("span")


def span_changes(spans: DataFrame, key: list[str], as_of, days: int) -> DataFrame:
    """(key, change_date, change): 'gained' where a merged span begins after the reference date, and
    'lost' on the day after one that ends before the horizon."""
    changes = F.array(
        F.when(F.col("first") > 0, F.struct(F.col("first").alias("day"), F.lit("gained").alias("change"))),
        F.when(F.col("last") < days, F.struct((F.col("last") + 1).alias("day"), F.lit("lost").alias("change"))),
    )
    found = spans.select(*key, F.inline(F.filter(changes, lambda c: c.isNotNull())))
    return found.select(*key, F.date_add(as_date(as_of), F.col("day")).alias("change_date"), "change")
