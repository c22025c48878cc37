"""Consecutive numbers for distinct rows, given out in many tasks at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTS = 4096


def number_rows(rows: DataFrame, by: list[str], name: str) -> DataFrame:
    """Number distinct ``rows`` 0, 1, 2, ... without gaps, in a column ``name``.

    Rows are dealt into parts by the hash of the columns ``by``, which must tell them apart.
    Each part is numbered on its own, after the rows of the parts before it; only the
    counts of the parts are put in one order.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*by), F.lit(PARTS)))
    earlier = F.sum("n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    counts = dealt.groupBy("_part").agg(F.count("*").alias("n"))
    starts = counts.select("_part", F.coalesce(earlier, F.lit(0)).alias("_start"))
    in_part = F.row_number().over(Window.partitionBy("_part").orderBy(*by))
    placed = dealt.withColumn("_in_part", in_part).join(F.broadcast(starts), "_part")  # one row per part
    return placed.withColumn(name, F.col("_start") + F.col("_in_part") - 1).drop("_part", "_in_part", "_start")
