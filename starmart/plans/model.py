"""Severity model: learn severity scores from situations, to rank the dangerous ones.

Features are the road surface and visibility of the matched reading, the
vehicle type, the calendar month and the street.  They are hashed into a
sparse vector (``FeatureHasher``), which needs no dictionary of values on the
driver however many streets there are, and a multinomial logistic regression
is trained with Spark ML.  Accidents are split into training and held-out sets
by a hash of their id, so the split is reproducible and covers every row.

Every training step moves one gradient, as wide as the hashed vector, for each
part of the rows.  So the rows are stored once and read in no more parts than
the session has cores, however many there are.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.plans.reports import accident_star_view
from starmart.session import fresh_dir

FEATURES = ["Surface", "Visibility", "VehicleType", "MonthName", "LocationName"]
HELD_OUT_SHARE = 5  # one accident in five, by id hash
SEVERE_LABEL = 2  # labels are scores less one


def situations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per fact: the features of its first matching dimension rows and its label."""
    star = accident_star_view(tables)
    picked = star.groupBy("AccidentID").agg(
        F.min(F.struct("Surface", "Visibility", "VehicleType", "Month", "LocationName",
                       "SeverityScore")).alias("_s"))
    return picked.select(
        "AccidentID", "_s.Surface", "_s.Visibility", "_s.VehicleType", "_s.LocationName",
        F.coalesce(F.col("_s.Month").cast("string"), F.lit("none")).alias("MonthName"),
        (F.col("_s.SeverityScore") - 1).cast("double").alias("label"))


def split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    held = F.pmod(F.xxhash64("AccidentID"), F.lit(HELD_OUT_SHARE)) == 0
    return df.where(~held), df.where(held)


REG_GRID = [0.01, 0.1, 0.3, 1.0, 3.0]


def train(rows: DataFrame, num_features: int = 1 << 18, reg_grid: list[float] | None = None,
          iters: int = 50, seed: int = 42) -> PipelineModel:
    """Fit the hashed-feature logistic regression, choosing its regularisation on a validation split.

    Settings are judged by log loss, since ranking needs good probabilities, not
    only the likeliest score.  The grid reaches strengths at which the model
    falls back to the class frequencies, so features that do not help prediction
    do no harm.
    """
    filled = rows.fillna("none", subset=FEATURES)
    hasher = FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=num_features)
    lr = LogisticRegression(family="multinomial", maxIter=iters)
    grid = ParamGridBuilder().addGrid(lr.regParam, reg_grid or REG_GRID).build()
    search = TrainValidationSplit(estimator=lr, estimatorParamMaps=grid, trainRatio=0.75, seed=seed,
                                  evaluator=MulticlassClassificationEvaluator(metricName="logLoss"))
    return PipelineModel(stages=[hasher, search.fit(in_few_parts(hasher.transform(filled).select("features", "label"))).bestModel])


def in_few_parts(rows: DataFrame) -> DataFrame:
    """``rows`` in at most one part for each core of the session."""
    return rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)


def rank_situations(tables: dict[str, DataFrame]) -> DataFrame:
    """All situations from the most to the least dangerous by the model's judgement.

    Trains on the training split and scores every accident.  One row per
    ``Surface``, ``Visibility``, ``VehicleType`` and ``MonthName``: its
    ``Accidents``, the mean ``PredictedSevereShare`` beside the
    ``ObservedSevereShare``, and ``Rank``.  ``HeldOutAuc``, the same on every row,
    says how far the ranking can be trusted: the chance that a severe held-out
    accident is scored above another one (0.5 is no better than chance).
    """
    found = situations(tables)
    path = fresh_dir(found.sparkSession, "situations")
    found.write.parquet(path)
    rows = found.sparkSession.read.schema(found.schema).parquet(path)
    scored = train(split(rows)[0]).transform(rows.fillna("none", subset=FEATURES)).select(
        "AccidentID", *FEATURES, severe_probability().alias("p"), (F.col("label") == SEVERE_LABEL).cast("double").alias("severe"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="severe").evaluate(split(scored)[1])
    ranked = scored.groupBy("Surface", "Visibility", "VehicleType", "MonthName").agg(
        F.count(F.lit(1)).alias("Accidents"), F.avg("p").alias("PredictedSevereShare"),
        F.avg("severe").alias("ObservedSevereShare"))
    # one row per combination of four short label lists, so a single window is small
    order = Window.orderBy(F.desc("PredictedSevereShare"), "Surface", "Visibility", "VehicleType", "MonthName")
    return ranked.select(F.row_number().over(order).alias("Rank"), "*", F.lit(auc).alias("HeldOutAuc"))


def severe_probability():
    """The predicted chance of the severe score; zero if training met no severe accident."""
    return F.coalesce(F.try_element_at(vector_to_array("probability"), F.lit(SEVERE_LABEL + 1)), F.lit(0.0))
