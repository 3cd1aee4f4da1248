"""One flat analysis row per product, from all seven tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medreg.functions.columns import present, price_summary, price_sums
from medreg.plans.reports import PRICE_VALUE_SQL, priced_packs

_COUNTS = ("packs", "reimbursed_packs", "substances", "generic_groups", "notices")


def _latest(value: str) -> Column:
    """Order of ratings: date text (a missing date is oldest), then id."""
    return F.struct("date_avis_commission", "id", F.col(value).alias("value"))


def product_profiles(specialites: DataFrame, children: dict[str, DataFrame]) -> DataFrame:
    """Packs, reimbursed packs, price range, substances, generic groups, notices and
    latest ratings of every product. Child rows without a known product change nothing.

    Each child table is reduced on its own to one row per product, combined where the rows
    lie, so a product with many child rows doesn't multiply them with each other. The results
    already lie by product, so joining them moves and sorts no rows again."""
    packs = children["presentations"].groupBy("cis").agg(
        F.count(F.lit(1)).alias("packs"), F.count_if(present("taux_remboursement")).alias("reimbursed_packs"))
    prices = (priced_packs(children["presentations"]).groupBy("cis").agg(*price_sums("prix", "valeur"))
              .select("cis", "lo", "hi", "lo_value", "hi_value"))
    parts = [
        packs, prices,
        children["compositions"].groupBy("cis").agg(F.count_distinct("code_substance").alias("substances")),
        children["generiques"].groupBy("cis").agg(F.count_distinct("id_groupe").alias("generic_groups")),
        children["alertes"].groupBy("cis").agg(F.count(F.lit(1)).alias("notices")),
        children["smr"].groupBy("cis").agg(F.max(_latest("valeur_smr")).alias("smr")),
        children["asmr"].groupBy("cis").agg(F.max(_latest("valeur_asmr")).alias("asmr")),
    ]
    _, low, high = price_summary()
    products = specialites.select("cis", "denomination", "titulaire", "etat_commercialisation")
    return (reduce(lambda rows, part: rows.join(part, "cis", "left"), parts, products)
            .select("cis", "denomination", "titulaire", "etat_commercialisation",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in _COUNTS[:2]],
                    low.alias("prix_min"), high.alias("prix_max"),
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in _COUNTS[2:]],
                    F.col("smr.value").alias("last_smr"), F.col("asmr.value").alias("last_asmr")))


PRODUCT_PROFILES_SQL = f"""
WITH v AS (
  SELECT cis, {PRICE_VALUE_SQL} AS prix
  FROM presentations WHERE prix_sans_honoraires IS NOT NULL AND prix_sans_honoraires <> ''
)
SELECT s.cis, s.denomination, s.titulaire, s.etat_commercialisation,
  (SELECT count(*) FROM presentations p WHERE p.cis = s.cis) AS packs,
  (SELECT count(*) FROM presentations p WHERE p.cis = s.cis AND p.taux_remboursement <> '') AS reimbursed_packs,
  (SELECT CAST(round(min(prix), 2) AS DOUBLE) FROM v WHERE v.cis = s.cis) AS prix_min,
  (SELECT CAST(round(max(prix), 2) AS DOUBLE) FROM v WHERE v.cis = s.cis) AS prix_max,
  (SELECT count(DISTINCT code_substance) FROM compositions c WHERE c.cis = s.cis) AS substances,
  (SELECT count(DISTINCT id_groupe) FROM generiques g WHERE g.cis = s.cis) AS generic_groups,
  (SELECT count(*) FROM alertes a WHERE a.cis = s.cis) AS notices,
  r.v AS last_smr, q.v AS last_asmr
FROM specialites s
LEFT JOIN (SELECT cis, valeur_smr AS v, row_number() OVER (
    PARTITION BY cis ORDER BY date_avis_commission DESC NULLS LAST, id DESC) AS n FROM smr) r ON r.cis = s.cis AND r.n = 1
LEFT JOIN (SELECT cis, valeur_asmr AS v, row_number() OVER (
    PARTITION BY cis ORDER BY date_avis_commission DESC NULLS LAST, id DESC) AS n FROM asmr) q ON q.cis = s.cis AND q.n = 1
"""
