"""Training and inference jobs that run :mod:`rosterflow.models` on the stored tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, timestamp_seconds, when

from rosterflow.functions.address import extract_address_component
from rosterflow.functions.dates import HOUR
from rosterflow.models.abuse import (
    MIN_SCORE,
    detect_signup_bursts,
    flag_scripted_signups,
)
from rosterflow.models.country import FEATURE_COLUMNS, CountryModel
from rosterflow.models.same_person import SamePersonModel, compare_pairs
from rosterflow.models.traffic import (
    HOURS_PER_WEEK,
    TrafficModel,
    to_epoch_hour,
    hourly_counts,
)
from rosterflow.operators.messages import signups
from rosterflow.schemas import POSITION_COLUMNS
from rosterflow.sources.tables import read_messages, read_table
from rosterflow.storage import materialize

FORECAST_CUTOFF = datetime(2024, 1, 22, tzinfo=UTC)


def train_and_score_user_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a same-person classifier on labelled user pairs and score the held-out pairs.

    Rule-based matching misses typos and merges twin siblings. Returns one row per held-out pair of stored
    users, with a ``score`` from 0 to 1, the ``predicted`` label and the true label, unseen during training.
    """
    pairs = read_table(spark, data_dir, "pair_labels")
    pair_features = materialize(
        compare_pairs(pairs, read_table(spark, data_dir, "stored_users"))
    )
    model = SamePersonModel.fit(pair_features.filter("NOT held_out"))
    return model.score(pair_features.filter("held_out")).selectExpr(
        "pair_id", "score", "score >= 0.5 AS predicted", "same_person"
    )


def predict_missing_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the country from name, phone and post code for users whose address has none.

    Returns one row per such user (``fill``) and per held-out user (``test``), with the model's
    ``confidence``. Labelled users whose id ends in 0, 1 or 2 are held out so that accuracy can be measured.
    """
    dataset_split = (
        when(isnull("country"), "fill")
        .when(col("id").rlike(r"[012]\z"), "test")
        .otherwise("train")
    )
    users = (
        read_table(spark, data_dir, "stored_users")
        .dropna(how="all", subset=FEATURE_COLUMNS)
        .select(
            "id",
            *FEATURE_COLUMNS,
            extract_address_component("address", "country").alias("country")
        )
        .withColumn("usage", dataset_split)
    )
    model = CountryModel.fit(users.filter("usage = 'train'"))
    return model.predict(users.filter("usage != 'train'")).select(
        "id", "usage", "country", "predicted_country", "confidence"
    )


def forecast_hourly_messages(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = FORECAST_CUTOFF,
    hours: int = HOURS_PER_WEEK,
) -> DataFrame:
    """Forecast the topic's hourly traffic for broker and worker capacity planning.

    Returns one row per hour over a horizon of ``hours`` from ``cutoff``, with the ``forecast``, based only
    on traffic before the cutoff, and the ``actual`` count for evaluation.
    """
    counts = materialize(hourly_counts(read_messages(spark, data_dir), cutoff))
    hour = col("hour")
    return (
        spark.range(0, hours, numPartitions=1)
        .toDF("hour")
        .join(counts, "hour", "left")
        .select(
            timestamp_seconds((hour + to_epoch_hour(cutoff)) * HOUR).alias(
                "hour_start"
            ),
            coalesce("count", lit(0)).alias("actual"),
            TrafficModel.fit(counts).forecast(hour).alias("forecast"),
        )
    )


def detect_signup_abuse(
    spark: SparkSession, data_dir: str, min_score: float = MIN_SCORE
) -> DataFrame:
    """Detect sign-ups that arrived in scripted bursts.

    The model learns the baseline frequency of each email domain and each mailbox and username pattern, and
    looks for minutes in which one spikes. Returns one row per sign-up with a ``score`` of at least
    ``min_score``, with the start of its burst and the ``evidence`` for flagging it.
    """
    signup_events = materialize(
        signups(read_messages(spark, data_dir)).select(
            *POSITION_COLUMNS, "msg_ts", "email", "username"
        )
    )
    return flag_scripted_signups(
        signup_events, materialize(detect_signup_bursts(signup_events)), min_score
    )
