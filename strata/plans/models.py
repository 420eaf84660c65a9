"""Classifiers over per-employee feature tables, trained and scored with Spark ML."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.values import present
from strata.operators.history import latest_per_key


def classifier_pipeline(numeric: Sequence[str], category: str | None, label: str) -> Pipeline:
    """Impute missing numbers by the training mean, one-hot a category, scale, then logistic regression.

    Missing values are filled and flagged rather than dropped, so every row is scored.
    """
    stages = []
    filled = [f"{c}__f" for c in numeric]
    stages.append(Imputer(inputCols=list(numeric), outputCols=filled, strategy="mean"))
    features = list(filled) + [f"{c}__missing" for c in numeric]
    if category:
        stages.append(StringIndexer(inputCol=f"{category}__s", outputCol=f"{category}__i", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCols=[f"{category}__i"], outputCols=[f"{category}__v"], handleInvalid="keep"))
        features.append(f"{category}__v")
    stages.append(VectorAssembler(inputCols=features, outputCol="_raw_features", handleInvalid="keep"))
    stages.append(StandardScaler(inputCol="_raw_features", outputCol="_features", withMean=False, withStd=True))
    stages.append(LogisticRegression(featuresCol="_features", labelCol="_label", maxIter=100, regParam=0.01))
    return Pipeline(stages=stages)


def _prepare(df: DataFrame, numeric: Sequence[str], category: str | None, label: str) -> DataFrame:
    cols = {c: F.col(c).cast("double") for c in numeric}
    cols.update({f"{c}__missing": F.col(c).isNull().cast("double") for c in numeric})
    if category:
        cols[f"{category}__s"] = F.coalesce(F.col(category).cast("string"), F.lit("unknown"))
    cols["_label"] = F.col(label).cast("double")
    return df.withColumns(cols)


def train_and_score(
    features: DataFrame,
    key: str,
    label: str,
    numeric: Sequence[str],
    category: str | None,
    holdout_mod: int = 5,
    model_path: str | None = None,
) -> tuple[PipelineModel, DataFrame]:
    """Fit on keys not divisible by ``holdout_mod`` and score every row with P(label).

    Numbers that no training row has are left out of the model.
    """
    prepared = _prepare(features, numeric, category, label)
    train = prepared.where(F.col(key) % holdout_mod != 0)
    known = train.agg(*[F.count(present(c)).alias(c) for c in numeric]).first()
    model = classifier_pipeline([c for c in numeric if known[c]], category, label).fit(train)
    if model_path:
        # Score with the stored model: it is what later runs reuse, and a loaded model
        # carries no training summary (which holds a session reference that cannot be
        # shipped to executors once the session has run observations).
        model.write().overwrite().save(model_path)
        model = PipelineModel.load(model_path)
    scored = model.transform(prepared).select(
        key, vector_to_array("probability")[1].alias("risk"), F.col(label)
    )
    return model, scored


ATTRITION_NUMERIC = ("salary", "tenure_years", "versions", "review_count", "avg_review_score", "training_hours")


def attrition_risk(features: DataFrame, model_path: str | None = None) -> DataFrame:
    """Probability of leaving per employee, from the attrition feature table."""
    _, scored = train_and_score(
        features, "employee_id", "left_company", ATTRITION_NUMERIC, "department_id", model_path=model_path
    )
    return scored.select("employee_id", "risk", "left_company")


RAISE_PCT = 10.0


def _pay_steps(hr: DataFrame, raise_pct: float) -> DataFrame:
    """Each employee's distinct pay records by time, with whether pay ``rose`` by a promotion-sized step."""
    versions = hr.select("employee_id", "updated_at", present("salary").alias("salary")).distinct()
    before = F.lag("salary").over(Window.partitionBy("employee_id").orderBy("updated_at", "salary"))
    rose = (before > 0) & (F.col("salary") >= before * (1 + raise_pct / 100.0))
    return versions.withColumn("rose", F.coalesce(rose, F.lit(False)))


def promotion_features(
    hr: DataFrame, reviews: DataFrame, trainings: DataFrame, as_of: dt.datetime, raise_pct: float = RAISE_PCT
) -> DataFrame:
    """Pay history, reviews and training of each employee, from records up to ``as_of`` only."""
    hr = hr.where(F.col("updated_at") <= F.lit(as_of))
    history = _pay_steps(hr, raise_pct).groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if("rose").alias("earlier_raises"),
        F.min("salary").alias("first_salary"),
    )
    current = latest_per_key(hr, columns=["department_id", "salary", "score"])
    reviewed = reviews.where(F.col("review_date") <= F.lit(as_of.date())).groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("review_count"), F.avg(present("score")).alias("avg_review_score")
    )
    trained = trainings.where(F.col("completion_date") <= F.lit(as_of.date())).groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("completed_trainings"), F.sum("hours").alias("training_hours")
    )
    joined = current.join(history, "employee_id").join(reviewed, "employee_id", "left").join(trained, "employee_id", "left")
    return joined.select(
        "employee_id",
        "department_id",
        present("salary").alias("salary"),
        present("score").alias("score"),
        "versions",
        "earlier_raises",
        "first_salary",
        F.coalesce("review_count", F.lit(0)).alias("review_count"),
        "avg_review_score",
        F.coalesce("completed_trainings", F.lit(0)).alias("completed_trainings"),
        "training_hours",
    )


def promoted_after(hr: DataFrame, as_of: dt.datetime, raise_pct: float = RAISE_PCT) -> DataFrame:
    """Employees whose pay rose by at least ``raise_pct`` percent in a record later than ``as_of``."""
    later = _pay_steps(hr, raise_pct).where(F.col("rose") & (F.col("updated_at") > F.lit(as_of)))
    return later.select("employee_id").distinct()


def promotion_training_rows(
    hr: DataFrame, reviews: DataFrame, trainings: DataFrame, as_of: dt.datetime, raise_pct: float = RAISE_PCT
) -> DataFrame:
    """What was known of each employee at ``as_of``, with ``promoted``: whether a promotion-sized raise came later."""
    promoted = promoted_after(hr, as_of, raise_pct).withColumn("promoted", F.lit(True))
    known = promotion_features(hr, reviews, trainings, as_of, raise_pct).join(promoted, "employee_id", "left")
    return known.withColumn("promoted", F.coalesce("promoted", F.lit(False)))


PROMOTION_NUMERIC = (
    "salary", "score", "versions", "earlier_raises", "first_salary", "review_count", "avg_review_score",
    "completed_trainings", "training_hours",
)


def promotion_readiness(past: DataFrame, current: DataFrame, model_path: str | None = None) -> DataFrame:
    """Chance of a promotion-sized raise for each row of ``current``, learned from the labelled rows of ``past``."""
    model, _ = train_and_score(past, "employee_id", "promoted", PROMOTION_NUMERIC, "department_id", model_path=model_path)
    rows = _prepare(current.withColumn("promoted", F.lit(None)), PROMOTION_NUMERIC, "department_id", "promoted")
    return model.transform(rows).select("employee_id", vector_to_array("probability")[1].alias("readiness"))
