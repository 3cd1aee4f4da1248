"""Headline reports over the stored registry tables.

Each report is a pure function from DataFrames to a DataFrame: it declares the
plan and leaves the physical strategy to Catalyst and adaptive execution. Where
a report has a statement of its result in plain SQL, the statement sits next to
it as a ``*_SQL`` constant (DuckDB dialect, tables as views under their names);
the tests compare both.

Scale notes that hold for every report here:

* aggregations are hash aggregates with map-side partial aggregation, so a hot
  key (one holder owning a third of the products) is combined before the
  shuffle; exact distinct counts shuffle on (group, value), never on the group
  alone;
* top-k reports end in ``orderBy(...).limit(k)``, planned as one
  ``TakeOrderedAndProject`` (per-partition top-k, then a merge of k rows each);
* broadcasts are used only for frames with a proven bound (a top-k of at most
  30 or 500 rows, or one row).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medreg.functions.columns import (four_digit_year_at_least, lenient_double, lenient_number, like_contains,
                                      pct_half_up, present, price_summary, price_sums,
                                      year_text)
from medreg.operators.numbering import number_sorted

COMMERCIALISED = "Commercialisée"
WITH_GENERICS = "Développe des génériques"
WITHOUT_GENERICS = "Pas de génériques"

SPECIALITES_COLUMNS = [
    "cis", "denomination", "forme_pharma", "voies_admin", "statut_amm", "type_amm",
    "etat_commercialisation", "date_amm", "statut_bdm", "numero_autorisation_europeenne",
    "titulaire", "surveillance_renforcee", "updated_at"]


def check_limit(value: int, maximum: int | None, name: str = "limit") -> None:
    if maximum is not None and value > maximum:
        raise ValueError(f"{name} must be at most {maximum}, got {value}")


def apply_limit(df: DataFrame, limit: int) -> DataFrame:
    """A negative limit means no limit."""
    return df if limit < 0 else df.limit(limit)


def broadcast_if_limited(top: DataFrame, limit: int) -> DataFrame:
    """The rows of a top list go to every task; without a limit their number has no bound."""
    return top if limit < 0 else F.broadcast(top)


# --------------------------------------------------------------------------- overview
def overview_kpis(specialites: DataFrame, alertes: DataFrame, generiques: DataFrame,
                  presentations: DataFrame, scrape_log: DataFrame) -> DataFrame:
    """Headline figures in one row. Each table is scanned once; the per-table
    one-row aggregates are combined as scalar subqueries."""
    spark = specialites.sparkSession
    s = specialites.agg(
        F.count(F.lit(1)).alias("total_medicaments"),
        F.count_if(F.col("etat_commercialisation") == F.lit(COMMERCIALISED)).alias("commercialises"),
        F.count_distinct("titulaire").alias("laboratoires"))
    return spark.range(1).select(
        s.select("total_medicaments").scalar().alias("total_medicaments"),
        s.select("commercialises").scalar().alias("commercialises"),
        alertes.agg(F.count(F.lit(1))).scalar().alias("alertes_retraits"),
        s.select("laboratoires").scalar().alias("laboratoires"),
        generiques.agg(F.count_distinct("id_groupe")).scalar().alias("groupes_generiques"),
        presentations.filter(present("taux_remboursement"))
        .agg(F.count_distinct("cis")).scalar().alias("rembourses_secu"),
        scrape_log.filter(F.col("status") == F.lit("OK"))
        .agg(F.max("executed_at")).scalar().alias("derniere_maj"),
    )


OVERVIEW_KPIS_SQL = """
SELECT
  (SELECT count(*) FROM specialites) AS total_medicaments,
  (SELECT count(*) FROM specialites WHERE etat_commercialisation = 'Commercialisée') AS commercialises,
  (SELECT count(*) FROM alertes) AS alertes_retraits,
  (SELECT count(DISTINCT titulaire) FROM specialites) AS laboratoires,
  (SELECT count(DISTINCT id_groupe) FROM generiques) AS groupes_generiques,
  (SELECT count(DISTINCT cis) FROM presentations
     WHERE taux_remboursement IS NOT NULL AND taux_remboursement <> '') AS rembourses_secu,
  (SELECT max(executed_at) FROM scrape_log WHERE status = 'OK') AS derniere_maj
"""


# --------------------------------------------------------------------------- search
def matching_products(specialites: DataFrame, q: str | None = None, statut: str | None = None,
                      etat: str | None = None, titulaire: str | None = None) -> DataFrame:
    """Products meeting every given filter.

    ``q`` and ``titulaire`` are substring searches (A-Z case ignored, ``%`` and
    ``_`` wildcards); ``statut`` and ``etat`` are exact. ``None`` or '' means no
    filter. Equality filters reach the parquet scan as pushed filters."""
    df = specialites
    if q:
        df = df.filter(like_contains("denomination", q))
    if titulaire:
        df = df.filter(like_contains("titulaire", titulaire))
    if statut:
        df = df.filter(F.col("statut_amm") == F.lit(statut))
    if etat:
        df = df.filter(F.col("etat_commercialisation") == F.lit(etat))
    return df.select(*SPECIALITES_COLUMNS)


def _by_name() -> list[Column]:
    return [F.asc_nulls_first("denomination"), F.asc("cis")]


def search_products(specialites: DataFrame, q: str | None = None, statut: str | None = None,
                    etat: str | None = None, titulaire: str | None = None, limit: int = 100,
                    offset: int = 0) -> DataFrame:
    """One page of the products that ``matching_products`` finds, by name then code. Without
    a limit (a negative one), an offset skips rows by their position in the whole result,
    so that the rest doesn't pass through one task."""
    check_limit(limit, 500)
    found = matching_products(specialites, q, statut, etat, titulaire)
    if offset > 0 and limit < 0:
        return number_sorted(found, *_by_name()).filter(F.col("position") > offset).orderBy("position").drop("position")
    found = found.orderBy(*_by_name())
    return apply_limit(found.offset(offset) if offset > 0 else found, limit)


def search_pages(specialites: DataFrame, limit: int = 100, **filters: str | None) -> DataFrame:
    """All pages of one product search at once: ``page`` and ``position`` (both from 1) before
    the product's columns."""
    found = number_sorted(matching_products(specialites, **filters), *_by_name())
    page = F.ceil(F.col("position") / limit).cast("long")
    return found.select(page.alias("page"), "position", *SPECIALITES_COLUMNS)


SEARCH_PAGES_SQL = """
WITH found AS (
  SELECT row_number() OVER (ORDER BY denomination, cis) AS position, * FROM specialites
  WHERE translate(denomination, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') LIKE '%COMPRIMé%'
    AND translate(titulaire, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') LIKE '%LAB%'
    AND statut_amm = 'Autorisation active' AND etat_commercialisation = 'Commercialisée'
)
SELECT (position + 99) // 100 AS page, * FROM found
"""


SEARCH_PRODUCTS_SQL = """
SELECT * FROM specialites
ORDER BY denomination ASC NULLS FIRST, cis
LIMIT 100
"""


# --------------------------------------------------------------------------- laboratories
def _generic_members(generiques: DataFrame) -> DataFrame:
    """Distinct product codes that belong to any generic group, flagged."""
    return (generiques.filter(F.col("cis").isNotNull()).select("cis").distinct()
            .withColumn("in_group", F.lit(True)))


def lab_generic_ratio(specialites: DataFrame, generiques: DataFrame, top: int = 30) -> DataFrame:
    """Holders with at least three products, ranked by product count, with the
    share of their products that belong to a generic group."""
    check_limit(top, 100, "top")
    products = (specialites.filter(present("titulaire")).select("titulaire", "cis")
                .join(_generic_members(generiques), "cis", "left")
                # one row per (holder, product): exact distinct counts without Expand
                .groupBy("titulaire", "cis")
                .agg(F.max(F.coalesce("in_group", F.lit(False))).alias("in_group")))
    per_lab = (products.groupBy("titulaire")
               .agg(F.count(F.lit(1)).alias("total_medicaments"),
                    F.count_if("in_group").alias("avec_generique"))
               .filter(F.col("total_medicaments") >= 3))
    return apply_limit(per_lab.select(
        F.col("titulaire").alias("laboratoire"),
        "total_medicaments", "avec_generique",
        (F.col("total_medicaments") - F.col("avec_generique")).alias("sans_generique"),
        pct_half_up("avec_generique", "total_medicaments").alias("ratio_generique_pct"))
        .orderBy(F.desc("total_medicaments"), "laboratoire"), top)


LAB_GENERIC_RATIO_SQL = """
WITH p AS (
  SELECT s.titulaire, s.cis, bool_or(g.cis IS NOT NULL) AS in_group
  FROM specialites s LEFT JOIN (SELECT DISTINCT cis FROM generiques) g ON s.cis = g.cis
  WHERE s.titulaire IS NOT NULL AND s.titulaire <> ''
  GROUP BY s.titulaire, s.cis
), l AS (
  SELECT titulaire, count(*) AS t, count(*) FILTER (WHERE in_group) AS a
  FROM p GROUP BY titulaire HAVING count(*) >= 3
)
SELECT titulaire AS laboratoire, t AS total_medicaments, a AS avec_generique,
       t - a AS sans_generique,
       CAST((2000 * a + t) // (2 * t) AS DOUBLE) / 10 AS ratio_generique_pct
FROM l ORDER BY t DESC, titulaire LIMIT 30
"""


def lab_generic_split(specialites: DataFrame, generiques: DataFrame) -> DataFrame:
    """Products with a holder, labelled by generic-group membership, with the
    distinct holders and products under each label."""
    labelled = (specialites.filter(F.col("titulaire").isNotNull()).select("titulaire", "cis")
                .join(_generic_members(generiques), "cis", "left")
                .withColumn("categorie", F.when(F.col("in_group"), F.lit(WITH_GENERICS))
                            .otherwise(F.lit(WITHOUT_GENERICS))))
    return (labelled.groupBy("categorie")
            .agg(F.count_distinct("titulaire").alias("nb_laboratoires"),
                 F.count_distinct("cis").alias("nb_medicaments")))




# --------------------------------------------------------------------------- authorisations
def approvals_by_year(specialites: DataFrame, first_year: int = 1990) -> DataFrame:
    """Products per four-digit year text at the end of ``date_amm``, from ``first_year``."""
    return (specialites.filter(four_digit_year_at_least("date_amm", first_year))
            .groupBy(year_text("date_amm").alias("annee"))
            .agg(F.count(F.lit(1)).alias("nb_amm"))
            .orderBy("annee"))


_YEAR_SQL = "(CASE WHEN length(date_amm) >= 4 THEN right(date_amm, 4) ELSE date_amm END)"

APPROVALS_BY_YEAR_SQL = f"""
SELECT {_YEAR_SQL} AS annee, count(*) AS nb_amm
FROM specialites
WHERE regexp_full_match({_YEAR_SQL}, '[0-9]{{4}}') AND CAST({_YEAR_SQL} AS INTEGER) >= 1990
GROUP BY 1 ORDER BY 1
"""


def top_labs(specialites: DataFrame, top_labos: int = 10) -> DataFrame:
    """Holders with the most products over all dates."""
    check_limit(top_labos, 30, "top_labos")
    return apply_limit(specialites.filter(present("titulaire"))
                       .groupBy("titulaire").agg(F.count(F.lit(1)).alias("nb"))
                       .orderBy(F.desc("nb"), "titulaire"), top_labos)


TOP_LABS_SQL = """
SELECT titulaire, count(*) AS nb FROM specialites
WHERE titulaire IS NOT NULL AND titulaire <> ''
GROUP BY titulaire ORDER BY nb DESC, titulaire LIMIT 10
"""


def approvals_by_lab_year(specialites: DataFrame, top_labos: int = 10,
                          first_year: int = 1995) -> DataFrame:
    """Yearly approvals of the top holders. The top holders (at most 30 rows) are
    broadcast into a semi-join, all in one plan."""
    top = top_labs(specialites, top_labos).select("titulaire")
    return (specialites.join(broadcast_if_limited(top, top_labos), "titulaire", "left_semi")
            .filter(four_digit_year_at_least("date_amm", first_year))
            .groupBy("titulaire", year_text("date_amm").alias("annee"))
            .agg(F.count(F.lit(1)).alias("nb_amm"))
            .orderBy("annee", "titulaire"))


APPROVALS_BY_LAB_YEAR_SQL = f"""
WITH top AS ({TOP_LABS_SQL})
SELECT s.titulaire, {_YEAR_SQL} AS annee, count(*) AS nb_amm
FROM specialites s JOIN top t ON s.titulaire = t.titulaire
WHERE regexp_full_match({_YEAR_SQL}, '[0-9]{{4}}') AND CAST({_YEAR_SQL} AS INTEGER) >= 1995
GROUP BY 1, 2 ORDER BY 2, 1
"""


def products_by_form(specialites: DataFrame, top: int = 20) -> DataFrame:
    """The most frequent pharmaceutical forms."""
    return apply_limit(specialites.filter(F.col("forme_pharma").isNotNull())
                       .groupBy("forme_pharma").agg(F.count(F.lit(1)).alias("nb"))
                       .orderBy(F.desc("nb"), "forme_pharma"), top)


PRODUCTS_BY_FORM_SQL = """
SELECT forme_pharma, count(*) AS nb FROM specialites WHERE forme_pharma IS NOT NULL
GROUP BY 1 ORDER BY nb DESC, forme_pharma LIMIT 20
"""


def products_by_procedure(specialites: DataFrame) -> DataFrame:
    """Products per authorisation procedure and status (a NULL status is a group)."""
    return (specialites.filter(F.col("type_amm").isNotNull())
            .groupBy("type_amm", "statut_amm").agg(F.count(F.lit(1)).alias("nb"))
            .orderBy(F.desc("nb"), "type_amm", F.asc_nulls_first("statut_amm")))


PRODUCTS_BY_PROCEDURE_SQL = """
SELECT type_amm, statut_amm, count(*) AS nb FROM specialites WHERE type_amm IS NOT NULL
GROUP BY 1, 2 ORDER BY nb DESC, type_amm, statut_amm NULLS FIRST
"""


# --------------------------------------------------------------------------- prices
def reimbursement_breakdown(presentations: DataFrame) -> DataFrame:
    """Packs and distinct products per reimbursement rate label."""
    return (presentations.filter(present("taux_remboursement"))
            .groupBy("taux_remboursement")
            .agg(F.count(F.lit(1)).alias("nb_presentations"),
                 F.count_distinct("cis").alias("nb_medicaments"))
            .orderBy(F.desc("nb_presentations"), "taux_remboursement"))


REIMBURSEMENT_BREAKDOWN_SQL = """
SELECT taux_remboursement, count(*) AS nb_presentations, count(DISTINCT cis) AS nb_medicaments
FROM presentations WHERE taux_remboursement IS NOT NULL AND taux_remboursement <> ''
GROUP BY 1 ORDER BY 2 DESC, 1
"""


def priced_packs(presentations: DataFrame) -> DataFrame:
    """Packs with a price text, with its lenient exact value in ``prix``."""
    return (presentations.filter(present("prix_sans_honoraires"))
            .withColumns({"prix": lenient_number("prix_sans_honoraires"),
                          "valeur": lenient_double("prix_sans_honoraires")}))


def price_stats_by_rate(presentations: DataFrame) -> DataFrame:
    """Count, mean, min and max price before fees per rate, rounded half-up on
    exact decimals."""
    mean, low, high = price_summary()
    return (priced_packs(presentations).filter(F.col("taux_remboursement").isNotNull())
            .groupBy("taux_remboursement")
            .agg(F.count(F.lit(1)).alias("nb"), *price_sums("prix", "valeur"))
            .select("taux_remboursement", "nb", mean.alias("prix_moyen"), low.alias("prix_min"),
                    high.alias("prix_max"))
            .orderBy(F.desc("nb"), "taux_remboursement"))


# Lenient price value in DuckDB, matching ``lenient_number``.
PRICE_VALUE_SQL = (
    "COALESCE(TRY_CAST(NULLIF(regexp_extract(replace(prix_sans_honoraires, ',', '.'), "
    "'^[ \\t\\n\\x0B\\f\\r]*([+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1), '') "
    "AS DECIMAL(38,12)), 0::DECIMAL(38,12))")

PRICE_STATS_BY_RATE_SQL = f"""
WITH v AS (
  SELECT taux_remboursement, {PRICE_VALUE_SQL} AS prix FROM presentations
  WHERE taux_remboursement IS NOT NULL
    AND prix_sans_honoraires IS NOT NULL AND prix_sans_honoraires <> ''
), a AS (
  SELECT taux_remboursement, count(*) AS nb,
         CAST(sum(prix) * 1000000000000 AS HUGEINT) AS t, min(prix) AS lo, max(prix) AS hi
  FROM v GROUP BY 1
)
SELECT taux_remboursement, nb,
       CAST((t * 200 + nb * 1000000000000) // (nb * 2000000000000) AS DOUBLE) / 100 AS prix_moyen,
       CAST(round(lo, 2) AS DOUBLE) AS prix_min, CAST(round(hi, 2) AS DOUBLE) AS prix_max
FROM a ORDER BY nb DESC, taux_remboursement
"""


# --------------------------------------------------------------------------- alerts
def latest_alerts(alertes: DataFrame, specialites: DataFrame, limit: int = 100) -> DataFrame:
    """The last notices of the file with their product's name, holder and state.

    With a limit, the top rows are taken first (at most 500) and only their
    products are looked up, through broadcasts of bounded size."""
    check_limit(limit, 500)
    product_cols = specialites.select("cis", "denomination", "titulaire", "etat_commercialisation")
    alerts = alertes.select("id", "cis", "type_info", "lien_html", "updated_at")
    if limit >= 0:
        top = alerts.orderBy(F.desc("id")).limit(limit)
        wanted = product_cols.join(F.broadcast(top.select("cis")), "cis", "left_semi")
        joined = top.join(F.broadcast(wanted), "cis", "left")
    else:
        joined = alerts.join(product_cols, "cis", "left")
    return joined.select("id", "cis", "type_info", "lien_html", "updated_at", "denomination",
                         "titulaire", "etat_commercialisation").orderBy(F.desc("id"))


LATEST_ALERTS_SQL = """
WITH a AS (SELECT * FROM alertes ORDER BY id DESC LIMIT 100)
SELECT a.id, a.cis, a.type_info, a.lien_html, a.updated_at, s.denomination, s.titulaire,
       s.etat_commercialisation
FROM a LEFT JOIN specialites s ON a.cis = s.cis ORDER BY a.id DESC
"""


def alerts_by_type(alertes: DataFrame) -> DataFrame:
    """Notices per notice type."""
    return (alertes.filter(F.col("type_info").isNotNull())
            .groupBy("type_info").agg(F.count(F.lit(1)).alias("nb"))
            .orderBy(F.desc("nb"), "type_info"))


ALERTS_BY_TYPE_SQL = """
SELECT type_info, count(*) AS nb FROM alertes WHERE type_info IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1
"""


# --------------------------------------------------------------------------- groups
def generic_groups(generiques: DataFrame, specialites: DataFrame, limit: int = 50) -> DataFrame:
    """Largest generic groups with their label, member count and holders."""
    check_limit(limit, 200)
    order = F.desc("nb_medicaments"), F.asc_nulls_first("id_groupe")
    # one row per (group, member) first: repeats and a hot group are combined
    # map-side, and the member count needs no distinct aggregation
    members = (generiques.groupBy("id_groupe", "cis")
               .agg(F.min("libelle_groupe").alias("libelle_groupe")))
    top = apply_limit(members.groupBy("id_groupe")
                      .agg(F.min("libelle_groupe").alias("libelle_groupe"), F.count("cis").alias("nb_medicaments"))
                      .orderBy(*order), limit)
    # holders are looked up for the top groups only (at most 200, so broadcast)
    chosen = broadcast_if_limited(top.select(F.col("id_groupe").alias("top_group")), limit)
    holders = (members.join(chosen, F.col("id_groupe").eqNullSafe(F.col("top_group")))
               .select("top_group", "cis")
               .join(specialites.filter(F.col("titulaire").isNotNull()).select("cis", "titulaire"), "cis")
               .groupBy("top_group").agg(F.array_sort(F.collect_set("titulaire")).alias("holders")))
    return (top.join(holders, F.col("id_groupe").eqNullSafe(F.col("top_group")), "left")
            .select("id_groupe", "libelle_groupe", "nb_medicaments",
                    F.array_join("holders", ",").alias("laboratoires"))
            .orderBy(*order))


GENERIC_GROUPS_SQL = """
WITH h AS (
  SELECT DISTINCT g.id_groupe, s.titulaire FROM generiques g JOIN specialites s ON g.cis = s.cis
  WHERE s.titulaire IS NOT NULL
), l AS (
  SELECT id_groupe, string_agg(titulaire, ',' ORDER BY titulaire) AS laboratoires
  FROM h GROUP BY id_groupe
), g AS (
  SELECT id_groupe, min(libelle_groupe) AS libelle_groupe, count(DISTINCT cis) AS nb_medicaments
  FROM generiques GROUP BY id_groupe
)
SELECT g.id_groupe, g.libelle_groupe, g.nb_medicaments, l.laboratoires
FROM g LEFT JOIN l ON g.id_groupe IS NOT DISTINCT FROM l.id_groupe
ORDER BY g.nb_medicaments DESC, g.id_groupe NULLS FIRST LIMIT 50
"""


# --------------------------------------------------------------------------- load log
def load_history(scrape_log: DataFrame, limit: int = 50) -> DataFrame:
    """The newest load-log rows, newest first."""
    df = scrape_log.select("id", "table_name", "rows_inserted", "status", "message",
                           "executed_at").orderBy(F.desc("id"))
    return apply_limit(df, limit)


LOAD_HISTORY_SQL = """
SELECT id, table_name, rows_inserted, status, message, executed_at FROM scrape_log
ORDER BY id DESC LIMIT 50
"""


def load_freshness(scrape_log: DataFrame) -> DataFrame:
    """Per table: last good load, latest attempt and its status, failures, attempts."""
    last = F.max_by(F.struct("status", "executed_at"), "id")
    return (scrape_log.groupBy("table_name")
            .agg(F.max(F.when(F.col("status") == F.lit("OK"), F.col("executed_at"))).alias("last_ok"),
                 last.alias("last"),
                 F.count_if(F.col("status") == F.lit("ERROR")).alias("failures"),
                 F.count(F.lit(1)).alias("attempts"))
            .select("table_name", "last_ok", F.col("last.status").alias("last_status"),
                    F.col("last.executed_at").alias("last_attempt"), "failures", "attempts"))


LOAD_FRESHNESS_SQL = """
SELECT table_name,
       max(executed_at) FILTER (WHERE status = 'OK') AS last_ok,
       arg_max(status, id) AS last_status, arg_max(executed_at, id) AS last_attempt,
       count(*) FILTER (WHERE status = 'ERROR') AS failures, count(*) AS attempts
FROM scrape_log GROUP BY table_name
"""
