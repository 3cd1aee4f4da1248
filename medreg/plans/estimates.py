"""One-pass estimates with stated error bounds, built on Spark's sketch
aggregates (the HyperLogLog sketch of ``hll_sketch_agg``, the quantile summary
of ``percentile_approx`` and the frequent-items sketch of ``approx_top_k``). All
of them aggregate map-side into fixed-size sketches, so their memory does not
grow with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medreg.plans.reports import priced_packs

# Size of the distinct-count sketch (2^14 buckets): relative standard error
# about 1.04 / 2^7 = 0.8%, so the promised 5% is six deviations away.
DISTINCT_LG_K = 14
# Accuracy of the quantile summary: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Items tracked by the frequent-items sketch; its count error is about
# 3.5 * n / tracked, far inside the 0.5% promise.
TOP_K_TRACKED = 10_000

DISTINCT_TARGETS = (
    ("specialites", "titulaire"),
    ("presentations", "cis"),
    ("compositions", "cis"),
    ("compositions", "code_substance"),
    ("generiques", "id_groupe"),
    ("alertes", "cis"),
)


def approx_distinct_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Estimated distinct non-NULL values of the store's main code columns. Each
    table is scanned once for all of its columns. Sketches skip empty strings, so
    values enter with a prefix."""
    out = None
    for table in dict.fromkeys(t for t, _ in DISTINCT_TARGETS):
        columns = [c for t, c in DISTINCT_TARGETS if t == table]
        agg = tables[table].agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), c), DISTINCT_LG_K)).alias(c)
                                  for c in columns])
        rows = agg.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(c).cast("double").alias("estimate")) for c in columns])).alias("r"))
        part = rows.select("r.*")
        out = part if out is None else out.unionByName(part)
    return out


def price_quantiles_by_rate(presentations: DataFrame) -> DataFrame:
    """Exact pack count, approximate median and 90th percentile of the price
    before fees per rate label."""
    priced = priced_packs(presentations).filter(F.col("taux_remboursement").isNotNull())
    q = F.percentile_approx(F.col("prix").cast("double"), [0.5, 0.9], QUANTILE_ACCURACY)
    return (priced.groupBy("taux_remboursement")
            .agg(F.count(F.lit(1)).alias("nb"), q.alias("q"))
            .select("taux_remboursement", "nb", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90")))


def top_substances_approx(compositions: DataFrame, k: int = 20) -> DataFrame:
    """The most frequent substance codes of composition lines, from one pass of a
    frequent-items sketch."""
    top = compositions.filter(F.col("code_substance").isNotNull()).agg(
        F.expr(f"approx_top_k(code_substance, {int(k)}, {TOP_K_TRACKED})").alias("top"))
    return (top.select(F.explode("top").alias("t"))
            .select(F.col("t.item").alias("code_substance"),
                    F.col("t.count").cast("double").alias("estimate")))
