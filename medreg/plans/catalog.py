"""Product-catalogue queries: nested product records, substances, ratings,
notices per holder, group prices, substitutes, holder spellings and store
consistency checks.

As in ``reports``, every function is a pure DataFrame plan and a ``*_SQL``
constant states the result in DuckDB SQL where that is possible.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medreg.functions.columns import holder_key, like_contains, price_summary, price_sums
from medreg.operators.skew import salted_lookup
from medreg.plans.reports import PRICE_VALUE_SQL, SPECIALITES_COLUMNS, priced_packs
from medreg.schemas import CHILD_TABLES, STORED_SCHEMAS

# --------------------------------------------------------------------------- nested records
_CHILD_SORT_FIRST = {"presentations": "cip13"}


def _keys_frame(spark, cis: str | Iterable[str] | DataFrame | None) -> DataFrame | None:
    if cis is None:
        return None
    if isinstance(cis, DataFrame):
        return cis.select("cis").distinct()
    values = [cis] if isinstance(cis, str) else list(cis)
    return spark.createDataFrame([(v,) for v in values], "cis string").distinct()


def product_detail(specialites: DataFrame, children: dict[str, DataFrame],
                   cis: str | Iterable[str] | DataFrame | None = None) -> DataFrame:
    """One row per product: ``cis``, the product as a struct ``specialite`` and its
    rows of the six child tables as arrays of structs (empty when none).

    Children are filtered by the requested keys before they are grouped, then
    grouped by ``cis`` first and joined after, so they never multiply each other.
    Packs are ordered by ``cip13``, the other children by ``id``. ``cis`` is one
    code, a list of codes, a frame with a ``cis`` column, or None for all."""
    spark = specialites.sparkSession
    keys = _keys_frame(spark, cis)
    products = specialites.select(*SPECIALITES_COLUMNS)
    if keys is not None:
        products = products.join(F.broadcast(keys) if not isinstance(cis, DataFrame) else keys,
                                 "cis", "left_semi")
    out = products.select("cis", F.struct(*SPECIALITES_COLUMNS).alias("specialite"))
    for name in CHILD_TABLES:
        child = children[name]
        cols = [f.name for f in STORED_SCHEMAS[name].fields]
        first = _CHILD_SORT_FIRST.get(name, "id")
        ordered = [first] + [c for c in cols if c != first]
        rows = child.filter(F.col("cis").isNotNull())
        if keys is not None:
            rows = rows.join(F.broadcast(keys) if not isinstance(cis, DataFrame) else keys,
                             "cis", "left_semi")
        # sort on the struct whose first field is the unique order key, then
        # restore the table's own column order
        grouped = (rows.groupBy("cis")
                   .agg(F.array_sort(F.collect_list(F.struct(*ordered))).alias("_rows"))
                   .select("cis", F.transform("_rows", lambda r: F.struct(
                       *[r[c].alias(c) for c in cols])).alias(name)))
        out = out.join(grouped, "cis", "left")
    return out.select("cis", "specialite", *[
        F.coalesce(F.col(n), F.array().cast(_array_type(n))).alias(n) for n in CHILD_TABLES])


def _array_type(table: str) -> str:
    return "array<struct<" + ",".join(
        f"{f.name}:{f.dataType.simpleString()}" for f in STORED_SCHEMAS[table].fields) + ">>"


def export_product_records(specialites: DataFrame, children: dict[str, DataFrame],
                           cis: str | Iterable[str] | DataFrame | None = None) -> DataFrame:
    """``cis`` and the product's full nested record as one JSON text, with every
    key present (null for NULL), for all products or those of ``cis``."""
    detail = product_detail(specialites, children, cis)
    record = F.to_json(F.struct("specialite", *CHILD_TABLES), {"ignoreNullFields": "false"})
    return detail.select("cis", record.alias("record"))


def write_product_records(records: DataFrame, path: str) -> None:
    """Publish records as a folder of JSON-lines files (one object per product), compressed
    with gzip, since every record repeats the names of its fields."""
    records.select(F.col("record").alias("value")).write.mode("errorifexists").text(path, compression="gzip")


# --------------------------------------------------------------------------- store checks
def stale_products(specialites: DataFrame) -> DataFrame:
    """Products whose stamp is older than the newest stamp: kept by the upsert
    although recent product loads no longer carried them."""
    newest = specialites.agg(F.max("updated_at")).scalar()
    return (specialites.filter(F.col("updated_at") < newest)
            .select("cis", "denomination", "titulaire", "updated_at"))


STALE_PRODUCTS_SQL = """
SELECT cis, denomination, titulaire, updated_at FROM specialites
WHERE updated_at < (SELECT max(updated_at) FROM specialites)
"""


def orphan_child_rows(specialites: DataFrame, children: dict[str, DataFrame]) -> DataFrame:
    """Per child table: rows, rows pointing at an unknown product, distinct such
    codes, and rows without a product code.

    Each child is first reduced to one row per code (with its row count), then
    the six are stacked and joined to the product keys once; a child with no
    rows still gets a row of zeros."""
    stacked = None
    for name in CHILD_TABLES:
        # one row per (table, code) before the join: a hot code is combined map-side
        part = (children[name].groupBy(F.lit(name).alias("table_name"), "cis")
                .agg(F.count(F.lit(1)).alias("n")))
        stacked = part if stacked is None else stacked.unionByName(part)
    known = specialites.select("cis").distinct().withColumn("known", F.lit(True))
    flagged = stacked.join(known, "cis", "left")
    orphan = F.col("cis").isNotNull() & F.col("known").isNull()
    zero = F.lit(0).cast("long")
    counts = flagged.groupBy("table_name").agg(
        F.sum("n").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("n"))), zero).cast("long").alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_keys"),
        F.coalesce(F.sum(F.when(F.col("cis").isNull(), F.col("n"))), zero).cast("long")
        .alias("null_cis_rows"))
    names = specialites.sparkSession.createDataFrame([(n,) for n in CHILD_TABLES], "table_name string")
    return (names.join(counts, "table_name", "left")
            .select("table_name", *[F.coalesce(c, F.lit(0).cast("long")).alias(c)
                                    for c in ("rows", "orphan_rows", "orphan_keys",
                                              "null_cis_rows")]))


ORPHAN_CHILD_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE c.cis IS NOT NULL AND c.cis NOT IN (SELECT cis FROM specialites)) AS orphan_rows,
       count(DISTINCT c.cis) FILTER (WHERE c.cis IS NOT NULL AND c.cis NOT IN (SELECT cis FROM specialites)) AS orphan_keys,
       count(*) FILTER (WHERE c.cis IS NULL) AS null_cis_rows
FROM {t} c""" for t in CHILD_TABLES)


# --------------------------------------------------------------------------- substances
def products_by_substance(compositions: DataFrame) -> DataFrame:
    """Products and composition lines per substance code, most used first."""
    return (compositions.filter(F.col("code_substance").isNotNull())
            .groupBy("code_substance")
            .agg(F.min("denomination_substance").alias("substance"),
                 F.count_distinct("cis").alias("products"),
                 F.count(F.lit(1)).alias("lines"))
            .orderBy(F.desc("products"), "code_substance"))


PRODUCTS_BY_SUBSTANCE_SQL = """
SELECT code_substance, min(denomination_substance) AS substance,
       count(DISTINCT cis) AS products, count(*) AS lines
FROM compositions WHERE code_substance IS NOT NULL
GROUP BY 1 ORDER BY products DESC, code_substance
"""


def products_with_substance(compositions: DataFrame, specialites: DataFrame, q: str) -> DataFrame:
    """Products containing a substance given by exact code or by part of its name."""
    if not q:
        raise ValueError("q is required")
    matches = (compositions
               .filter((F.col("code_substance") == F.lit(q))
                       | like_contains("denomination_substance", q))
               .filter(F.col("cis").isNotNull())
               .groupBy("cis").agg(F.count(F.lit(1)).alias("lines")))
    return (specialites.select("cis", "denomination", "titulaire").join(matches, "cis")
            .select("cis", "denomination", "titulaire", "lines")
            .orderBy(F.asc_nulls_first("denomination"), "cis"))


def products_with_substance_sql(q: str) -> str:
    """DuckDB statement of ``products_with_substance`` for a plain-text ``q``
    (no wildcard or quote characters)."""
    return f"""
SELECT s.cis, s.denomination, s.titulaire, count(*) AS lines
FROM compositions c JOIN specialites s ON c.cis = s.cis
WHERE c.code_substance = '{q}'
   OR translate(c.denomination_substance, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
      LIKE '%{q.upper()}%'
GROUP BY 1, 2, 3 ORDER BY 2 NULLS FIRST, 1
"""


# Products containing the store's most used substance code (most products, ties
# by code), searched by code or by name part as products_with_substance does.
TOP_SUBSTANCE_PRODUCTS_SQL = """
WITH top AS (
  SELECT code_substance AS q FROM compositions WHERE code_substance IS NOT NULL
  GROUP BY 1 ORDER BY count(DISTINCT cis) DESC, code_substance LIMIT 1
)
SELECT s.cis, s.denomination, s.titulaire, count(*) AS lines
FROM compositions c JOIN specialites s ON c.cis = s.cis, top
WHERE c.code_substance = top.q
   OR translate(c.denomination_substance, 'abcdefghijklmnopqrstuvwxyz',
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ') LIKE '%' || upper(top.q) || '%'
GROUP BY 1, 2, 3
"""


# --------------------------------------------------------------------------- ratings, notices
def ratings_by_value(smr: DataFrame, asmr: DataFrame) -> DataFrame:
    """Ratings and rated products per rating value, for both kinds of rating."""
    def per_value(df: DataFrame, kind: str, column: str) -> DataFrame:
        return (df.filter(F.col(column).isNotNull())
                .groupBy(F.col(column).alias("value"))
                .agg(F.count(F.lit(1)).alias("ratings"), F.count_distinct("cis").alias("products"))
                .select(F.lit(kind).alias("kind"), "value", "ratings", "products"))
    return (per_value(smr, "smr", "valeur_smr").unionByName(per_value(asmr, "asmr", "valeur_asmr"))
            .orderBy("kind", F.desc("ratings"), "value"))


RATINGS_BY_VALUE_SQL = """
SELECT * FROM (
  SELECT 'smr' AS kind, valeur_smr AS value, count(*) AS ratings, count(DISTINCT cis) AS products
  FROM smr WHERE valeur_smr IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'asmr', valeur_asmr, count(*), count(DISTINCT cis)
  FROM asmr WHERE valeur_asmr IS NOT NULL GROUP BY 2
) ORDER BY kind, ratings DESC, value
"""


def lab_alert_counts(alertes: DataFrame, specialites: DataFrame) -> DataFrame:
    """Notices and products with notices per holder; orphan notices drop out."""
    holders = specialites.filter(F.col("titulaire").isNotNull()).select("cis", "titulaire")
    # one row per product before the join, so a product with many notices is
    # combined map-side instead of loading one join task
    per_product = alertes.groupBy("cis").agg(F.count(F.lit(1)).alias("n"))
    return (per_product.join(holders, "cis")
            .groupBy("titulaire")
            .agg(F.sum("n").cast("long").alias("notices"),
                 F.count(F.lit(1)).alias("products_with_notices"))
            .orderBy(F.desc("notices"), "titulaire"))


LAB_ALERT_COUNTS_SQL = """
SELECT s.titulaire, count(*) AS notices, count(DISTINCT a.cis) AS products_with_notices
FROM alertes a JOIN specialites s ON a.cis = s.cis WHERE s.titulaire IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1
"""


# --------------------------------------------------------------------------- groups
def group_memberships(generiques: DataFrame) -> DataFrame:
    """Distinct (id_groupe, cis) with both present, with the smallest type."""
    return (generiques.filter(F.col("id_groupe").isNotNull() & F.col("cis").isNotNull())
            .groupBy("id_groupe", "cis")
            .agg(F.min("type_generique").alias("type_generique")))


def generic_group_prices(generiques: DataFrame, presentations: DataFrame) -> DataFrame:
    """Pack price spread (count, min, max, mean) within each generic group."""
    members = group_memberships(generiques).select("id_groupe", "cis")
    # pack figures per product first: one row per product enters the join
    per_product = (priced_packs(presentations)
                   .groupBy("cis")
                   .agg(*price_sums("prix", "valeur")))
    mean, low, high = price_summary()
    return (members.join(per_product, "cis")
            .groupBy("id_groupe")
            .agg(*[F.sum(c).alias(c) for c in ("priced", "total", "total_value")],
                 *[F.min(c).alias(c) for c in ("lo", "lo_value")],
                 *[F.max(c).alias(c) for c in ("hi", "hi_value")])
            .select("id_groupe", F.col("priced").cast("long").alias("packs"), low.alias("prix_min"),
                    high.alias("prix_max"), mean.alias("prix_moyen"))
            .orderBy("id_groupe"))


def generic_substitutes(generiques: DataFrame, specialites: DataFrame,
                        cis: str | Iterable[str] | DataFrame | None = None) -> DataFrame:
    """For the requested products (or all), the other members of their groups.

    The output is by definition every ordered pair of distinct members within a
    group, so its size is the sum of squared group sizes; the requested keys are
    applied before the self-join on the group. That join spreads the products of a
    group over several tasks, each with a copy of the group's members."""
    members = group_memberships(generiques)
    keys = _keys_frame(generiques.sparkSession, cis)
    left = members.select("id_groupe", "cis")
    if keys is not None:
        left = left.join(keys, "cis", "left_semi")
    right = members.select("id_groupe", F.col("cis").alias("substitute_cis"),
                           F.col("type_generique").alias("substitute_type"))
    names = specialites.select(F.col("cis").alias("substitute_cis"),
                               F.col("denomination").alias("substitute_denomination"))
    pairs = salted_lookup(left, right, "id_groupe", spread_by="cis").filter(F.col("cis") != F.col("substitute_cis"))
    return (pairs.join(names, "substitute_cis", "left")
            .select("cis", "id_groupe", "substitute_cis", "substitute_type",
                    "substitute_denomination"))


GENERIC_SUBSTITUTES_SQL = """
WITH m AS (
  SELECT id_groupe, cis, min(type_generique) AS t FROM generiques
  WHERE id_groupe IS NOT NULL AND cis IS NOT NULL GROUP BY 1, 2
)
SELECT a.cis, a.id_groupe, b.cis AS substitute_cis, b.t AS substitute_type,
       s.denomination AS substitute_denomination
FROM m a JOIN m b ON a.id_groupe = b.id_groupe AND a.cis <> b.cis
LEFT JOIN specialites s ON s.cis = b.cis
"""

GENERIC_GROUP_PRICES_SQL = f"""
WITH m AS (SELECT DISTINCT id_groupe, cis FROM generiques
           WHERE id_groupe IS NOT NULL AND cis IS NOT NULL),
p AS (SELECT cis, {PRICE_VALUE_SQL} AS prix FROM presentations
      WHERE prix_sans_honoraires IS NOT NULL AND prix_sans_honoraires <> ''),
a AS (SELECT m.id_groupe, count(*) AS packs, min(prix) AS lo, max(prix) AS hi,
             CAST(sum(prix) * 1000000000000 AS HUGEINT) AS t
      FROM m JOIN p ON m.cis = p.cis GROUP BY 1)
SELECT id_groupe, packs, CAST(round(lo, 2) AS DOUBLE) AS prix_min,
       CAST(round(hi, 2) AS DOUBLE) AS prix_max,
       CAST((t * 200 + packs * 1000000000000) // (packs * 2000000000000) AS DOUBLE) / 100 AS prix_moyen
FROM a ORDER BY id_groupe
"""


# --------------------------------------------------------------------------- holders
def holder_name_variants(specialites: DataFrame) -> DataFrame:
    """Holders written in several ways that differ only by case or spaces."""
    named = (specialites.filter(F.col("titulaire").isNotNull())
             .withColumn("holder_key", holder_key("titulaire"))
             .filter(F.col("holder_key") != F.lit("")))
    return (named.groupBy("holder_key")
            .agg(F.array_sort(F.collect_set("titulaire")).alias("spellings"),
                 F.count(F.lit(1)).alias("products"))
            .filter(F.size("spellings") >= 2))



def read_product_records(spark, path: str) -> DataFrame:
    """Records published by ``write_product_records``, keyed by the product code
    carried inside each record."""
    lines = spark.read.schema("value string").text(path)
    return lines.select(F.get_json_object("value", "$.specialite.cis").alias("cis"),
                        F.col("value").alias("record"))
