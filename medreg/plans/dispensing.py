"""What pharmacy sales cost, priced with the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medreg.functions.columns import strict_price

RATE_FORM = r"^([0-9]+) *%\z"


def dispensing_costs(sales: DataFrame, presentations: DataFrame) -> DataFrame:
    """Packs sold, packs without a price, spending and reimbursed spending per product and year.

    ``sales``: ``cip13``, ``sold_on`` (a date) and ``packs``. Sales are summed per pack and year
    before they meet the registry, so a pack that everyone buys is one row a year in the join."""
    sold = (sales.groupBy("cip13", F.year("sold_on").alias("year")).agg(F.sum("packs").alias("packs")))
    rate = F.coalesce(F.regexp_extract("taux_remboursement", RATE_FORM, 1).try_cast("double"), F.lit(0.0)) / 100
    packs = presentations.select("cip13", "cis", strict_price("prix_sans_honoraires").cast("double").alias("price"), rate.alias("rate"))
    spending = F.col("packs") * F.coalesce("price", F.lit(0.0))
    return (sold.join(packs, "cip13").groupBy("cis", "year")
            .agg(F.sum("packs").alias("packs"), F.sum(F.when(F.col("price").isNull(), F.col("packs")).otherwise(0.0)).alias("unpriced_packs"),
                 F.sum(spending).alias("spending"), F.sum(spending * F.col("rate")).alias("reimbursed")))
