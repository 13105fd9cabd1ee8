"""Death risk of confirmed cases, learned with Spark ML logistic regression.

Features are the case's age (with a squared term and a missing-age flag),
sex as indicator columns and, for each of the twelve pre-existing
conditions, a "yes" and an "unknown" indicator, so missing values are
modelled instead of dropped.  Lines whose line number is divisible by five
are held out for scoring; all others train.  Training is distributed
(L-BFGS over the partitions); the fitted pipeline, whose assembler lists
the features, is saved next to the scores.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.lines import distinct_lines
from ..sources.tables import read_table
from ..workspace import scratch_path
from .cases import CONDITIONS, type_cases

log = logging.getLogger(__name__)

SEXES = ["FEMININO", "MASCULINO", "IGNORADO", "INDEFINIDO"]


def risk_features(typed: DataFrame) -> tuple[DataFrame, list[str]]:
    """Numeric feature columns for every typed case line, and their names."""
    age = F.col("idade").cast("double")
    cols = {
        "f_idade": F.coalesce(age / 100.0, F.lit(0.0)),
        "f_idade2": F.coalesce((age / 100.0) * (age / 100.0), F.lit(0.0)),
        "f_idade_ausente": F.col("idade").isNull().cast("double"),
    }
    for s in SEXES:
        cols[f"f_sexo_{s.lower()}"] = (F.col("genero") == s).cast("double")
    cols["f_sexo_ausente"] = F.col("genero").isNull().cast("double")
    for c in CONDITIONS:
        cols[f"f_{c}_sim"] = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        cols[f"f_{c}_ausente"] = F.col(c).isNull().cast("double")
    out = typed.select("nm_arquivo", "nr_linha", F.col("obito").cast("double").alias("label"),
                       *[F.coalesce(e, F.lit(0.0)).alias(n) for n, e in cols.items()])
    return out, list(cols)


def train_and_score(typed: DataFrame, folder: str) -> DataFrame:
    """Fit on training lines and return ``(nm_arquivo, nr_linha, prob_obito)`` for held-out lines.

    The features are written to ``folder`` once, since training reads them
    many times; the fitted pipeline is saved beside them.
    """
    confirmed = typed.where((F.col("diagnostico_covid19") == "CONFIRMADO") & F.col("obito").isNotNull())
    features, names = risk_features(distinct_lines(confirmed))
    features.write.parquet(f"{folder}/features")
    data = typed.sparkSession.read.parquet(f"{folder}/features")
    held_out = (F.col("nr_linha") % 5) == 0
    train, test = data.where(~held_out), data.where(held_out)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=200, regParam=1e-4,
                           elasticNetParam=0.0, standardization=True),
    ])
    model = pipeline.fit(train)
    model.write().save(f"{folder}/model")
    scored = model.transform(test).select(
        "nm_arquivo", "nr_linha", "label", vector_to_array("probability")[1].alias("prob_obito"))
    auc, mean_p, share = held_out_quality(scored)
    log.info("death risk model: held-out AUC %.4f, mean probability %.4f, death share %.4f, features %s",
             auc, mean_p, share, names)
    return scored.select("nm_arquivo", "nr_linha", "prob_obito")


def held_out_quality(scored: DataFrame, bins: int = 10_000) -> tuple[float, float, float]:
    """Area under the ROC curve, mean probability and observed death share of scored lines.

    Probabilities are counted per label in ``bins`` equal-width buckets by a
    distributed aggregation; the curve is integrated over those at most
    ``bins + 1`` rows, treating lines in one bucket as ties.
    """
    bucket = F.least(F.floor(F.col("prob_obito") * bins), F.lit(bins)).cast("int")
    hist = scored.groupBy(bucket.alias("b")).agg(
        F.sum("label").alias("pos"), F.sum(1 - F.col("label")).alias("neg"),
        F.sum("prob_obito").alias("p")).collect()
    pos_total = sum(r.pos for r in hist)
    neg_total = sum(r.neg for r in hist)
    n = pos_total + neg_total
    if n == 0:
        return float("nan"), float("nan"), float("nan")
    auc_sum, neg_below = 0.0, 0.0
    for r in sorted(hist, key=lambda r: r.b):
        auc_sum += r.pos * (neg_below + 0.5 * r.neg)
        neg_below += r.neg
    auc = auc_sum / (pos_total * neg_total) if pos_total and neg_total else float("nan")
    return auc, sum(r.p for r in hist) / n, pos_total / n


def death_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of death for each held-out confirmed case line."""
    typed = type_cases(read_table(spark, tables_dir, "case_records"))
    return train_and_score(typed, scratch_path(spark, "death-risk-model"))
