"""A salary model: predict a posting's yearly salary from its skill names, role and
schedule, and report the fit on held-out salaried postings.

Features are built with Spark ML: the distinct skill names of a posting become a binary
bag of names (``CountVectorizer``), role and schedule are one-hot encoded, and a
regularised linear regression with a robust (Huber) loss is fitted with Spark's
distributed solver; the regularisation strength is chosen on a validation part of the
training postings. Each posting
is assigned to the training or the held-out part by a hash of its id, so the split is
the same on every run and on every recomputed task.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiresight.sources.tables import JobTables, salaried

HELD_OUT_PERCENT = 20


def salary_features(tables: JobTables, role: str | None = None) -> DataFrame:
    """Salaried postings with ``names`` (their distinct skill names), role, schedule,
    the label ``salary`` and ``split`` ('train' or 'test')."""
    postings = salaried(tables.postings)
    if role is not None:
        postings = postings.where(F.col("job_title_short") == F.lit(role))
    postings = postings.select(
        "job_id",
        F.coalesce("job_title_short", F.lit("(none)")).alias("role"),
        F.coalesce("job_schedule_type", F.lit("(none)")).alias("schedule"),
        F.col("salary_year_avg").cast("double").alias("salary"),
    )
    names = (
        tables.links.join(postings.select("job_id"), "job_id", "left_semi")
        .join(tables.catalog.where(F.col("skills").isNotNull()), "skill_id")
        .groupBy("job_id")
        .agg(F.collect_set("skills").alias("names"))
    )
    bucket = F.pmod(F.xxhash64("job_id"), F.lit(100))
    return postings.join(names, "job_id", "left").select(
        "job_id",
        "role",
        "schedule",
        "salary",
        F.coalesce("names", F.array(F.lit("(none)"))).alias("names"),
        F.when(bucket < HELD_OUT_PERCENT, "test").otherwise("train").alias("split"),
    )


REG_PARAMS = [0.01, 0.1, 1.0]
FIT_SCHEMA = "split string, postings long, rmse double, mae double, r2 double, baseline_rmse double"


def encode_features(train: DataFrame, data: DataFrame) -> DataFrame:
    """``data`` with a vector ``features``; the encoders learn from ``train`` alone.

    Every skill name seen there has a place, however rare.
    """
    names = train.select(F.explode("names").alias("name")).distinct().count()
    encoders = Pipeline(
        stages=[
            StringIndexer(inputCols=["role", "schedule"], outputCols=["role_ix", "schedule_ix"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["role_ix", "schedule_ix"], outputCols=["role_vec", "schedule_vec"], handleInvalid="keep"),
            CountVectorizer(inputCol="names", outputCol="names_vec", binary=True, minDF=1.0, vocabSize=names),
            VectorAssembler(inputCols=["names_vec", "role_vec", "schedule_vec"], outputCol="features"),
        ]
    )
    return encoders.fit(train).transform(data)


def fit_salary_model(train: DataFrame, reg_params: list[float] | None = None):
    """Fit a linear regression with Huber loss on encoded features.

    The label is salary in thousands. The loss is quadratic near the fit and linear far
    from it, so the few very high or very low salaries do not pull the coefficients the
    way squared error would. The regularisation is chosen on a validation part of ``train``.
    """
    lr = LinearRegression(featuresCol="features", labelCol="salary_k", loss="huber")
    search = TrainValidationSplit(
        estimator=lr,
        estimatorParamMaps=ParamGridBuilder().addGrid(lr.regParam, reg_params or REG_PARAMS).build(),
        evaluator=RegressionEvaluator(labelCol="salary_k", metricName="rmse"),
        trainRatio=0.8,
        seed=11,
    )
    return search.fit(train.withColumn("salary_k", F.col("salary") / 1000)).bestModel


def salary_model_fit(tables: JobTables, role: str | None = None, reg_params: list[float] | None = None) -> DataFrame:
    """Fit on the training part, then score both parts.

    One row per split: ``postings``, ``rmse``, ``mae`` and ``r2`` of the model, and
    ``baseline_rmse`` of always predicting the training mean. A useful model has a
    held-out ``rmse`` below the baseline's. Without a salaried posting to learn from there
    are no rows.
    """
    # The encoders, every candidate fit and the scoring each read the features; writing
    # them once to the checkpoint folder joins the bridge once and cuts the lineage.
    raw = salary_features(tables, role).checkpoint()
    learnt_from = raw.where(F.col("split") == "train")
    if learnt_from.isEmpty():
        return tables.spark.createDataFrame([], FIT_SCHEMA)
    data = encode_features(learnt_from, raw).select("split", "salary", "features").checkpoint()
    train = data.where(F.col("split") == "train")
    scored = fit_salary_model(train, reg_params).transform(data).withColumn("prediction", F.col("prediction") * 1000)
    train_mean = train.agg(F.avg("salary")).scalar()
    err = F.col("salary") - F.col("prediction")
    per_split = scored.groupBy("split").agg(
        F.count("*").alias("postings"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("sse"),
        F.sum((F.col("salary") - train_mean) * (F.col("salary") - train_mean)).alias("base_sse"),
        F.avg("salary").alias("mean_salary"),
        F.sum(F.col("salary") * F.col("salary")).alias("sum_sq"),
    )
    sst = F.col("sum_sq") - F.col("postings") * F.col("mean_salary") * F.col("mean_salary")
    return per_split.select(
        "split",
        "postings",
        "rmse",
        "mae",
        (F.lit(1.0) - F.try_divide(F.col("sse"), sst)).alias("r2"),
        F.sqrt(F.col("base_sse") / F.col("postings")).alias("baseline_rmse"),
    ).orderBy(F.desc("split"))
