"""Learned fill-ins for missing labels, with Spark ML pipelines trained and
applied on the cluster.

* ``predict_reimbursement_rate``: a multinomial logistic regression learns the
  reimbursement rate of packs from pack and product attributes and proposes a rate
  for every pack of a rate list.
* ``classify_alert_type``: a multinomial logistic regression over TF-IDF
  features of the notice link text learns the notice type and assigns one to
  notices without a type.

Features are hashed, so their number is fixed whatever the values; training
aggregates gradients with tree aggregation. Both scale with the number of executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medreg.functions.columns import lenient_double
from medreg.operators.components import cut

# what a rate may follow from, beside the pack's price and generic membership
PACK_ATTRIBUTES = ["statut_admin", "etat_commercialisation", "agrement_collectivites"]
PRODUCT_ATTRIBUTES = ["forme_pharma", "voies_admin", "type_amm", "statut_amm", "surveillance_renforcee"]
FOLDS = 3
LEAST_RATED = 50


# --------------------------------------------------------------------------- rates
def pack_features(rates: DataFrame, presentations: DataFrame, specialites: DataFrame,
                  generiques: DataFrame) -> DataFrame:
    """``cip13``, ``taux_remboursement``, ``fold`` and hashed ``features`` of every row of the
    rate list. Unknown packs and missing attributes have no features of that kind."""
    members = (generiques.filter(F.col("id_groupe").isNotNull()).select("cis").distinct()
               .withColumn("in_group", F.lit("yes")))
    packs = presentations.select("cip13", "cis", *PACK_ATTRIBUTES, F.log1p(F.greatest(
        lenient_double("prix_sans_honoraires"), F.lit(0.0))).alias("log_price"))
    products = specialites.select("cis", *PRODUCT_ATTRIBUTES)
    rows = (rates.select("cip13", "taux_remboursement").join(packs, "cip13", "left"))
    rows = (rows.join(products, "cis", "left").join(members, "cis", "left")
            .withColumn("fold", F.pmod(F.xxhash64("cip13"), F.lit(FOLDS))))
    hasher = FeatureHasher(inputCols=[*PACK_ATTRIBUTES, *PRODUCT_ATTRIBUTES, "in_group", "log_price"],
                           outputCol="features", numFeatures=1 << 12)
    return hasher.transform(rows).select("cip13", "taux_remboursement", "fold", "features")


def _most_frequent_other(features: DataFrame, counts: dict[str, int]) -> DataFrame:
    """Proposes to every pack the most frequent rate of the others, for rate lists too short to learn from."""
    labels = F.array(*[F.struct(F.lit(n).alias("n"), F.lit(label).alias("rate")) for label, n in counts.items()])
    others = F.transform(labels, lambda r: F.struct(
        (r.n - F.when(r.rate == F.col("taux_remboursement"), 1).otherwise(0)).alias("n"), r.rate.alias("rate")))
    return features.select("cip13", "taux_remboursement", F.array_max(others).rate.alias("proposed_rate"))


def predict_reimbursement_rate(rates: DataFrame, presentations: DataFrame, specialites: DataFrame,
                               generiques: DataFrame, max_iter: int = 40) -> DataFrame:
    """A proposed rate for every pack of a rate list, rated or not.

    Packs are dealt into ``FOLDS`` parts by a hash of their code. The packs of a part get
    their proposals from a model that learned from the other parts only, so comparing the
    proposals of rated packs with their rates shows how good the proposals are. With fewer
    than ``LEAST_RATED`` rated packs the most frequent rate among the others is proposed,
    with fewer than two nothing."""
    rated = rates.filter(F.col("taux_remboursement").isNotNull())
    counts = dict(rated.groupBy("taux_remboursement").count().collect())  # a few rates
    if sum(counts.values()) < 2:
        return rates.select("cip13", "taux_remboursement", F.lit(None).cast("string").alias("proposed_rate"))
    if sum(counts.values()) < LEAST_RATED:
        return _most_frequent_other(rates, counts)
    features = cut(pack_features(rates, presentations, specialites, generiques))
    proposals = []
    for fold in range(FOLDS):
        model = Pipeline(stages=[
            StringIndexer(inputCol="taux_remboursement", outputCol="label"),
            LogisticRegression(maxIter=max_iter, regParam=0.001, family="multinomial"),
        ]).fit(features.filter((F.col("fold") != fold) & F.col("taux_remboursement").isNotNull()))
        scored = model.stages[-1].transform(features.filter(F.col("fold") == fold))
        names = IndexToString(inputCol="prediction", outputCol="proposed_rate", labels=_label_names(model))
        proposals.append(names.transform(scored).select("cip13", "taux_remboursement", "proposed_rate"))
    return reduce(DataFrame.unionByName, proposals)


def _label_names(model: PipelineModel) -> list[str]:
    return list(model.stages[-2].labelsArray[0])


# --------------------------------------------------------------------------- notice types
def notice_text(alertes: DataFrame) -> DataFrame:
    """The notice's visible link text and its URL path, as one text."""
    anchor = F.regexp_extract("lien_html", ">([^<]*)<", 1)
    href = F.regexp_extract("lien_html", "href=\"([^\"]*)\"", 1)
    return alertes.withColumn("text", F.concat_ws(" ", anchor, href))


def alert_type_pipeline(max_iter: int = 50) -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern="[^\\p{L}\\p{N}]+"),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 14),
        IDF(inputCol="tf", outputCol="features", minDocFreq=1),
        StringIndexer(inputCol="type_info", outputCol="label", handleInvalid="keep"),
        LogisticRegression(maxIter=max_iter, regParam=0.001, family="multinomial"),
    ])


def train_alert_model(alertes: DataFrame, max_iter: int = 50) -> PipelineModel:
    labelled = notice_text(alertes).filter(F.col("type_info").isNotNull())
    return alert_type_pipeline(max_iter).fit(labelled)


def classify_alert_type(alertes: DataFrame, max_iter: int = 50) -> DataFrame:
    """Assigned type, with its probability, for every notice without a type."""
    if alertes.filter(F.col("type_info").isNotNull()).isEmpty():  # nothing to learn from
        return alertes.limit(0).select("id", "cis", F.lit("").alias("assigned_type"), F.lit(0.0).alias("probability"))
    model = train_alert_model(alertes, max_iter)
    unlabelled = notice_text(alertes).filter(F.col("type_info").isNull())
    scored = model.transform(unlabelled)
    names = IndexToString(inputCol="prediction", outputCol="assigned_type",
                          labels=_label_names(model))
    return (names.transform(scored)
            .select("id", "cis", "assigned_type",
                    F.array_max(vector_to_array("probability")).alias("probability")))
