"""Models over client behaviour and traffic, trained and scored with Spark ML.

Client features are mergeable aggregates per address (shares of methods,
statuses, paths and hours, request volume, size profile), so a crawler
holding a large share of the rows is pre-aggregated on every task.  The
classifier and the clustering run on one row per address.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsmith.functions.predicates import count_rows, is_error, url_path
from logsmith.functions.time import truncate_seconds, utc_date, utc_hour
from logsmith.session import checkpoint_dir, scratch_dir

log = logging.getLogger(__name__)


def client_features(logs: DataFrame) -> DataFrame:
    """One row per address with behaviour features, all numeric."""
    rows = logs.where(F.col("IPAddress").isNotNull())
    n = count_rows()

    def share(cond):
        return (F.count_if(cond) / n).cast("double")

    hour = utc_hour(F.col("Timestamp"))
    method = F.col("RequestMethod")
    status = F.col("StatusCode")
    path = url_path()
    feats = rows.groupBy(F.col("IPAddress").alias("ip")).agg(
        n.alias("requests"),
        share(is_error()).alias("error_share"),
        share(status == 404).alias("not_found_share"),
        share((status >= 300) & (status < 400)).alias("redirect_share"),
        share((status >= 500) & (status < 600)).alias("server_error_share"),
        share(method == "GET").alias("get_share"),
        share(method == "HEAD").alias("head_share"),
        share(method == "POST").alias("post_share"),
        share(method != F.upper(method)).alias("lower_method_share"),
        share(F.col("ResponseSize").isNull()).alias("unsized_share"),
        share(F.col("URL").contains("?")).alias("query_share"),
        share(path.startswith("/products")).alias("product_share"),
        share(path == "/start.html").alias("start_share"),
        share((hour >= 0) & (hour < 6)).alias("night_share"),
        F.avg(F.log1p(F.col("ResponseSize").cast("double"))).alias("mean_log_size"),
        F.count_distinct(path).alias("_paths"),
        F.count_distinct(truncate_seconds(F.col("Timestamp"), 3600)).alias("_hours"),
        F.count_distinct(utc_date(F.col("Timestamp"))).alias("_days"),
    )
    return feats.select(
        "ip",
        F.log1p(F.col("requests").cast("double")).alias("log_requests"),
        "error_share",
        "not_found_share",
        "redirect_share",
        "server_error_share",
        "get_share",
        "head_share",
        "post_share",
        "lower_method_share",
        "unsized_share",
        "query_share",
        "product_share",
        "start_share",
        "night_share",
        F.coalesce(F.col("mean_log_size"), F.lit(0.0)).alias("mean_log_size"),
        (F.col("_paths") / F.col("requests")).cast("double").alias("path_variety"),
        F.log1p((F.col("requests") / F.greatest(F.col("_hours"), F.lit(1))).cast("double")).alias("log_rate"),
        F.col("_days").cast("double").alias("active_days"),
    )


FEATURES = [
    "log_requests",
    "error_share",
    "not_found_share",
    "redirect_share",
    "server_error_share",
    "get_share",
    "head_share",
    "post_share",
    "lower_method_share",
    "unsized_share",
    "query_share",
    "product_share",
    "start_share",
    "night_share",
    "mean_log_size",
    "path_variety",
    "log_rate",
    "active_days",
]


def latest_labels(labels: DataFrame) -> DataFrame:
    """Per address the latest label; a tie between labels at the same time goes to bot."""
    w = Window.partitionBy("ip").orderBy(F.desc("labeled_at"), F.desc(F.col("label") == "bot"))
    return (
        labels.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select("ip", (F.col("label") == "bot").cast("double").alias("label"))
    )


def last_octet(ip):
    return F.substring_index(ip, ".", -1).try_cast("int")


def _materialised(features: DataFrame) -> DataFrame:
    """One row per client, computed once for fitting, checking and scoring."""
    checkpoint_dir(features.sparkSession)
    return features.checkpoint()


@dataclass
class BotModelResult:
    scores: DataFrame
    held_out_auc: float | None


def bot_classifier(logs: DataFrame, labels: DataFrame) -> BotModelResult:
    """Train on labelled addresses with an even last octet, score every address.

    The model is a regularised logistic regression over standardised
    features; its probability of the bot class is the score.

    Addresses with an odd last octet are held out; the ROC area of the
    score on them is computed and logged.
    """
    feats = _materialised(client_features(logs))
    labelled = feats.join(latest_labels(labels), "ip")
    even = (last_octet(F.col("ip")) % 2) == 0
    train = labelled.where(even)
    held_out = labelled.where(~even & last_octet(F.col("ip")).isNotNull())
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(labelCol="label", featuresCol="features", maxIter=200, regParam=0.1),
        ]
    ).fit(train)
    # The fitted model holds its training session; the saved copy does not and so can be sent to executors.
    saved = scratch_dir(logs.sparkSession, "bot-model")
    model.write().save(saved)
    model = PipelineModel.load(saved)
    auc = None
    if not held_out.isEmpty():
        scored = model.transform(held_out)
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
        log.info("bot classifier held-out ROC area: %.4f", auc)
    scores = model.transform(feats).select(
        "ip", vector_to_array("probability")[1].cast("double").alias("bot_score")
    )
    return BotModelResult(
        scores.select("ip", "bot_score", (F.col("bot_score") >= 0.5).alias("is_bot")), auc
    )


def client_behavior_clusters(logs: DataFrame, k: int = 6, seed: int = 11) -> DataFrame:
    """K-means clusters of addresses over standardised behaviour features."""
    feats = _materialised(client_features(logs))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(feats)
    return model.transform(feats).select(
        "ip",
        F.col("cluster").cast("int").alias("cluster"),
        F.expm1("log_requests").cast("bigint").alias("requests"),
        "error_share",
        "head_share",
        "night_share",
        "path_variety",
    )


def traffic_forecast(logs: DataFrame, half_life_days: float = 3.0) -> DataFrame:
    """Next day's requests and errors per UTC hour.

    Each hour's forecast is an exponentially weighted mean of the same hour
    on past days; the weight halves every ``half_life_days``, so a slow trend
    carries over.  An hour without traffic on a day counts as zero.
    """
    hourly = (
        logs.where(F.col("Timestamp").isNotNull())
        .groupBy(utc_date(F.col("Timestamp")).alias("day"), utc_hour(F.col("Timestamp")).alias("hour"))
        .agg(count_rows().alias("requests"), F.count_if(is_error()).cast("bigint").alias("errors"))
    )
    last_day = hourly.agg(F.max("day").alias("last_day"))
    decay = math.log(2.0) / half_life_days
    weighted = hourly.crossJoin(F.broadcast(last_day)).withColumn(
        "w", F.exp(-decay * F.datediff("last_day", "day").cast("double"))
    )
    all_days = weighted.select("day", "w").distinct().agg(F.sum("w").alias("all_w"))
    per_hour = weighted.crossJoin(F.broadcast(all_days)).groupBy("hour", "last_day").agg(
        (F.sum(F.col("w") * F.col("requests")) / F.first("all_w")).alias("requests_forecast"),
        (F.sum(F.col("w") * F.col("errors")) / F.first("all_w")).alias("errors_forecast"),
        F.count(F.lit(1)).alias("history_days"),
    )
    next_day = F.date_add("last_day", 1)
    return per_hour.select(
        next_day.alias("day"),
        F.col("hour").cast("int").alias("hour"),
        F.timestamp_seconds(F.unix_date(next_day).cast("bigint") * 86400 + F.col("hour") * 3600).alias("hour_start"),
        F.col("requests_forecast").cast("double").alias("requests_forecast"),
        F.col("errors_forecast").cast("double").alias("errors_forecast"),
        (F.col("errors_forecast") / F.col("requests_forecast")).cast("double").alias("error_rate_forecast"),
        F.col("history_days").cast("bigint").alias("history_days"),
    )
