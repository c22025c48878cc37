"""Names that mean one vendor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidsift.operators import cleaning


def name_core(name: Column) -> Column:
    """What is left of a cleaned name without brackets, signs, legal-form spellings and a closing 'UNDER PMA'.

    'X PRIVATE LIMITED(MSE) UNDER PMA' and 'X PVT. LTD.' both give 'X PVT LTD'.
    """
    plain = F.regexp_replace(F.regexp_replace(name, r"\([^)]*\)", " "), r"[^\p{L}\p{M}\p{Nd}]+", " ")
    spelt = F.transform(
        F.split(F.trim(plain), " "),
        lambda word: F.when(word == "PRIVATE", "PVT").when(word == "LIMITED", "LTD").otherwise(word),
    )
    return F.regexp_replace(F.array_join(spelt, " "), r"(^| )UNDER PMA$", "")


def vendor_aliases(records: DataFrame) -> DataFrame:
    """One row per cleaned vendor or winner name: the name its vendor goes by, that vendor's names, and its own offers.

    Names with the same core are one vendor, which goes by the name with the most
    offers (of equals, the first in binary order).  A name without a core stands alone.
    """
    entries = cleaning.clean_vendor_names(records).select(
        F.inline(F.array(
            F.struct(F.col("vendor_name").alias("name"), F.lit(1).alias("offer")),
            F.struct(F.col("winner_name").alias("name"), F.lit(0).alias("offer")),
        ))
    )
    names = entries.where("name is not null").groupBy("name").agg(F.sum("offer").alias("offers"))
    core = name_core(F.col("name"))
    names = names.withColumn("core", core).withColumn("alone", F.when(F.col("core") == "", F.col("name")).otherwise(""))
    vendors = names.groupBy("core", "alone").agg(
        F.min(F.struct(-F.col("offers"), "name"))["name"].alias("vendor"), F.count("*").alias("names")
    )
    return names.join(vendors, ["core", "alone"]).select("name", "vendor", "names", "offers")
