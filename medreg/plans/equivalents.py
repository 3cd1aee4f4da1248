"""Products that can stand in for each other: equal compositions, cheaper packs of a
generic group, and how many laboratories a substance depends on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medreg.functions.columns import holder_key, strict_price

MARKETED = "Commercialisée"
ACTIVE = "SA"


# --------------------------------------------------------------------------- equal compositions
def composition_signatures(compositions: DataFrame) -> DataFrame:
    """``cis`` and ``signature`` of every product with active lines that all name their
    substance. Equal signatures mean equal sets of (substance, dose, reference dose):
    the distinct lines are sorted and written as JSON, where NULL differs from any text,
    and the SHA-256 of that keeps the keys of later steps short."""
    line = F.struct("code_substance", "dosage", "ref_dosage")
    return (compositions.filter((F.col("nature_composant") == ACTIVE) & F.col("cis").isNotNull())
            .groupBy("cis").agg(F.array_sort(F.collect_set(line)).alias("lines"),
                                F.bool_and(F.col("code_substance").isNotNull()).alias("known"))
            .filter("known")
            .select("cis", F.sha2(F.to_json("lines", {"ignoreNullFields": "false"}), 256).alias("signature")))


def composition_equivalents(compositions: DataFrame, generiques: DataFrame) -> DataFrame:
    """For every product with a known composition: the smallest code among those with the
    same one, how many they are, and whether a generic group covers the product."""
    products = composition_signatures(compositions)
    groups = products.groupBy("signature").agg(F.min("cis").alias("equivalent_to"), F.count(F.lit(1)).alias("products"))
    covered = (generiques.filter(F.col("id_groupe").isNotNull() & F.col("cis").isNotNull())
               .select("cis").distinct().withColumn("covered", F.lit(True)))
    return (products.join(groups, "signature").join(covered, "cis", "left")
            .select("cis", "equivalent_to", "products", F.coalesce("covered", F.lit(False)).alias("in_generic_group")))


COMPOSITION_EQUIVALENTS_SQL = """
WITH c AS (
  SELECT cis, list_sort(list(DISTINCT {'s': code_substance, 'd': dosage, 'r': ref_dosage})) AS lines
  FROM compositions WHERE nature_composant = 'SA' AND cis IS NOT NULL
  GROUP BY cis HAVING count(*) = count(code_substance)
)
SELECT cis, min(cis) OVER w AS equivalent_to, count(*) OVER w AS products,
       cis IN (SELECT cis FROM generiques WHERE id_groupe IS NOT NULL AND cis IS NOT NULL) AS in_generic_group
FROM c WINDOW w AS (PARTITION BY lines)
"""


# --------------------------------------------------------------------------- cheaper packs
# The number after the last " de " that a digit follows, and the unit behind it.
UNITS_FORM = r"(?s)^.* de ([0-9]+(?:,[0-9]+)?)(.*)\z"


def unit_prices(presentations: DataFrame) -> DataFrame:
    """``cip13``, ``cis``, ``unit``, ``unit_price`` and ``exact`` (the same price, in an order
    without rounding errors) of every pack whose price and number of units are known and not 0.

    Seventeen decimals tell any two such quotients apart while packs hold fewer than
    10,000 units, given to four decimals at most."""
    units = F.replace(F.regexp_extract("libelle", UNITS_FORM, 1), F.lit(","), F.lit(".")).try_cast("decimal(14,4)")
    return (presentations.select("cip13", "cis", strict_price("prix_sans_honoraires").alias("price"), units.alias("units"),
                                 F.regexp_extract("libelle", UNITS_FORM, 2).alias("unit"))
            .filter("price > 0 and units > 0")
            .select("cip13", "cis", "unit", (F.col("price").cast("double") / F.col("units").cast("double")).alias("unit_price"),
                    (F.col("price") / F.col("units")).alias("exact")))


def cheapest_equivalent_packs(presentations: DataFrame, generiques: DataFrame, specialites: DataFrame) -> DataFrame:
    """For every pack in a generic group, the pack of another marketed product of the group
    that has the same unit and costs least per unit, where that is less than its own price.

    The cheapest pack of a group serves all products but its own; those take the cheapest
    pack of any other product. So each group needs two packs, and no pairs are formed."""
    members = generiques.filter(F.col("id_groupe").isNotNull() & F.col("cis").isNotNull()).select("id_groupe", "cis").distinct()
    marketed = specialites.filter(F.col("etat_commercialisation") == MARKETED).select("cis").distinct().withColumn("marketed", F.lit(True))
    packs = (members.join(unit_prices(presentations), "cis").join(marketed, "cis", "left")
             .withColumn("pool", F.struct("id_groupe", "unit")))
    offers = packs.filter("marketed").withColumn("offer", F.struct("exact", "cip13", "cis", "unit_price"))
    first = offers.groupBy("pool").agg(F.min("offer").alias("first"))
    second = (offers.join(first, "pool").filter(F.col("cis") != F.col("first.cis"))
              .groupBy("pool").agg(F.min("offer").alias("second")))
    best = F.when(F.col("first.cis") != F.col("cis"), F.col("first")).otherwise(F.col("second"))
    return (packs.join(first.join(second, "pool", "left"), "pool")
            .withColumn("best", best).filter(F.col("best.exact") < F.col("exact"))
            .select("cip13", "id_groupe", "unit_price", F.col("best.cip13").alias("best_cip13"),
                    F.col("best.unit_price").alias("best_unit_price")))


# --------------------------------------------------------------------------- supply of substances
def substance_supply(compositions: DataFrame, specialites: DataFrame, alertes: DataFrame) -> DataFrame:
    """Per active substance: marketed products with it, their holders, the holder of most of
    them with its share, and how many have a safety notice. Holders are told apart by
    ``holder_key``; products without a holder name still count as products."""
    lines = (compositions.filter((F.col("nature_composant") == ACTIVE) & F.col("code_substance").isNotNull())
             .select("code_substance", "cis").distinct())
    noticed = alertes.filter(F.col("cis").isNotNull()).select("cis").distinct().withColumn("noticed", F.lit(True))
    supply = (specialites.filter(F.col("etat_commercialisation") == MARKETED)
              .select("cis", F.nullif(holder_key("titulaire"), F.lit("")).alias("holder"))
              .join(noticed, "cis", "left").withColumn("supplied", F.lit(True)))
    by_holder = (lines.join(supply, "cis", "left").groupBy("code_substance", "holder")
                 .agg(F.count("supplied").alias("n"), F.count("noticed").alias("noticed")))
    # most products first, then the smallest name
    main = F.min(F.when(F.col("holder").isNotNull(), F.struct((-F.col("n")).alias("n"), "holder")))
    return (by_holder.groupBy("code_substance")
            .agg(F.sum("n").alias("products"), F.count("holder").alias("holders"), main.alias("main"),
                 F.sum("noticed").alias("noticed_products"))
            .select("code_substance", "products", "holders", F.col("main.holder").alias("main_holder"),
                    (-F.col("main.n") / F.col("products")).alias("main_share"), "noticed_products"))


SUBSTANCE_SUPPLY_SQL = """
WITH h AS (
  SELECT cis, nullif(upper(regexp_replace(trim(titulaire, ' '), ' +', ' ', 'g')), '') AS holder
  FROM specialites WHERE etat_commercialisation = 'Commercialisée'
), l AS (
  SELECT DISTINCT code_substance, cis FROM compositions WHERE nature_composant = 'SA' AND code_substance IS NOT NULL
), n AS (
  SELECT code_substance, holder, count(h.cis) AS n, count(h.cis) FILTER (WHERE h.cis IN (SELECT cis FROM alertes)) AS noticed
  FROM l LEFT JOIN h ON l.cis = h.cis GROUP BY 1, 2
)
SELECT code_substance, CAST(sum(n) AS BIGINT) AS products, count(holder) AS holders,
       first(holder ORDER BY n DESC, holder) FILTER (WHERE holder IS NOT NULL) AS main_holder,
       max(n) FILTER (WHERE holder IS NOT NULL) / sum(n) AS main_share,
       CAST(sum(noticed) AS BIGINT) AS noticed_products
FROM n GROUP BY 1
"""
