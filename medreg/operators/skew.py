"""Joins that stay balanced when one key holds a large share of the rows.

``salted_lookup`` joins a large frame to a frame with one row per key (a
lookup: token frequencies, group labels). Rows of the large side get a salt
from a hash of another column; the lookup rows are copied once per salt value.
A hot key is then spread over ``salts`` tasks instead of one, at the cost of
``salts`` copies of the lookup side. That pays where the lookup has few keys. One that
grows with the data is better joined plainly: adaptive execution splits large keys then,
and Spark's estimate of the lookup's size, which leaves copies out, stays true.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SALTS = 16


def salted_lookup(large: DataFrame, lookup: DataFrame, key: str, spread_by: str,
                  salts: int = DEFAULT_SALTS, how: str = "inner") -> DataFrame:
    """``large`` joined to ``lookup`` (unique on ``key``) on ``key``; the salt of
    a large row is a hash of ``spread_by``."""
    salted = large.withColumn("_salt", F.pmod(F.xxhash64(F.col(spread_by)), F.lit(salts)))
    copies = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"),
                                                             F.lit(salts - 1).cast("long"))))
    return salted.join(copies, [key, "_salt"], how).drop("_salt")
