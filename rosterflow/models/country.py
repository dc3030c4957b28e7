"""A classifier that predicts a user's country from name, phone and post code."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from rosterflow.functions.text import normalise, shape
from rosterflow.operators.joins import look_up
from rosterflow.storage import materialize

FEATURE_COLUMNS = ("first_name", "last_name", "phone", "post_code")

# Weight of the global feature frequency in each likelihood, so an unseen feature never rules out a country.
_SMOOTHING = 0.01
# Constant feature that maps only to the most common country, so every user has at least one candidate.
_PRIOR_FEATURE = "anyone"


@dataclass(frozen=True)
class CountryModel:
    """Naive Bayes stored as a sparse table, with one row per observed feature (``clue``) and ``country``.

    A country's weight for a user is its ``prior`` times the ``factor`` of each matching row. Unobserved
    pairs have an implicit factor of 1 and need no row, so the model scales to any number of countries.
    """

    factors: DataFrame

    @classmethod
    def fit(cls, users: DataFrame) -> "CountryModel":
        """Fit the model on all users with a non-null ``country``."""
        features = users.filter("country IS NOT NULL").select(
            "country", explode(_extract_features()).alias("clue")
        )
        counts = materialize(
            features.groupBy("clue", "country").agg(count("*").alias("holders"))
        )
        class_sizes = counts.filter(col("clue") == _PRIOR_FEATURE).selectExpr(
            "country", "holders AS size"
        )
        total, majority_class = class_sizes.agg(
            F.sum("size"), expr("min_by(country, struct(-size, country))")
        ).first()
        if not total:
            raise ValueError("No user has a country to learn from.")
        global_frequency = F.sum("holders").over(Window.partitionBy("clue")) / total
        factor = 1 + (1 - _SMOOTHING) * col("holders") / col("size") / (
            _SMOOTHING * global_frequency
        )
        filtered_counts = counts.filter(
            (col("clue") != _PRIOR_FEATURE) | (col("country") == majority_class)
        )
        factors = look_up(filtered_counts, class_sizes, "country", "clue").select(
            "clue",
            "country",
            (col("size") / total).alias("prior"),
            when(col("clue") == _PRIOR_FEATURE, 1.0).otherwise(factor).alias("factor"),
        )
        return cls(materialize(factors))

    def predict(self, users: DataFrame) -> DataFrame:
        """Add ``predicted_country`` and ``confidence`` columns. User ids must be unique."""
        features = users.select("id", explode(_extract_features()).alias("clue"))
        predictions = (
            look_up(features, self.factors, "clue", "id")
            .filter("country IS NOT NULL")
            .groupBy("id", "country", "prior")
            .agg(expr("prior * exp(round(sum(ln(factor)), 9)) AS weight"))
            .groupBy("id")
            .agg(
                expr("min_by(country, struct(-weight, country)) AS predicted_country"),
                expr(
                    "least(1, max(weight) / (sum(weight) + 1 - sum(prior))) AS confidence"
                ),
            )
        )
        return users.join(predictions, "id")


def _extract_features() -> Column:
    """Extract features that vary by country: phone and post code formats, names and their non-ASCII characters."""
    phone = shape(normalise("phone"))
    post_code = shape(normalise("post_code"))
    full_name = lower(concat_ws(" ", "first_name", "last_name"))
    features = {
        "phone": phone,
        "post": post_code,
        "both": concat(phone, lit("|"), post_code),
        "first": normalise("first_name"),
        "last": normalise("last_name"),
    }
    tokens = array(
        lit(_PRIOR_FEATURE),
        *(concat(lit(f"{name}:"), value) for name, value in features.items()),
    )
    non_ascii_chars = array_distinct(
        regexp_extract_all(full_name, lit(r"[^\p{ASCII}]"), 0)
    )
    return concat(array_compact(tokens), non_ascii_chars)
