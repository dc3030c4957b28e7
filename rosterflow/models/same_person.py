"""An entity resolution classifier that predicts whether two accounts belong to the same person."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log2,
    md5,
    sequence,
    struct,
    when,
    zip_with,
)

from rosterflow.functions.dates import date_of
from rosterflow.functions.text import mailbox, normalise, real_phone
from rosterflow.schemas import USER_FIELDS

_UNKNOWN_DISTANCE = -1.0
_MAX_DISTANCE = 9  # Values that differ over at least this many characters are treated as equally dissimilar.


def compare_pairs(pairs: DataFrame, users: DataFrame) -> DataFrame:
    """Add the ``evidence`` feature array to pairs whose ``left_id`` and ``right_id`` both exist in ``users``.

    Each element is a per-field string distance: the length remaining after stripping the common prefix
    and suffix, so a typo scores 1 regardless of string length. The features exclude the ids and are
    symmetric in the pair.
    """
    # Hash the picture: it can be a large inline image, and only equality matters.
    profiles = users.withColumn("picture", md5("picture")).select(
        "id", struct(*USER_FIELDS)
    )
    distances = zip_with(
        _comparison_fields(col("left_user")),
        _comparison_fields(col("right_user")),
        _distance,
    )
    return (
        pairs.join(profiles.toDF("left_id", "left_user"), "left_id")
        .join(profiles.toDF("right_id", "right_user"), "right_id")
        .select(*pairs.columns, distances.alias("evidence"))
    )


@dataclass(frozen=True)
class SamePersonModel:
    """A random forest, which is robust to label noise and to twins whose records differ in only one field."""

    forest: RandomForestClassificationModel | None
    base_rate: float

    @classmethod
    def fit(cls, pair_features: DataFrame) -> "SamePersonModel":
        """Fit on pairs with a ``same_person`` label; fall back to the base rate if either class is missing."""
        examples = pair_features.filter("same_person IS NOT NULL").select(
            array_to_vector("evidence").alias("features"),
            col("same_person").cast("double").alias("label"),
        )
        total, matches = examples.agg(count("*"), count_if(col("label") == 1)).first()
        # Use feature subsampling only: bootstrapping would make the model depend on row order.
        classifier = RandomForestClassifier(
            numTrees=30, maxDepth=5, minInstancesPerNode=3, bootstrap=False, seed=1
        )
        return cls(
            classifier.fit(examples) if 0 < matches < total else None,
            matches / total if total else 0.0,
        )

    def score(self, pair_features: DataFrame) -> DataFrame:
        """Add a match ``score`` from 0 (different people) to 1 (same person)."""
        if self.forest is None:
            return pair_features.withColumn("score", lit(self.base_rate))
        predictions = self.forest.transform(
            pair_features.withColumn("features", array_to_vector("evidence"))
        )
        return predictions.select(
            *pair_features.columns, vector_to_array("probability")[1].alias("score")
        )


def _comparison_fields(user: Column) -> Column:
    text_fields = (
        "first_name",
        "last_name",
        "gender",
        "address",
        "post_code",
        "username",
    )
    return array(
        *(normalise(user[name]) for name in text_fields),
        mailbox(user["email"]),
        real_phone(user["phone"]),
        date_of(user["dob"]).cast("string"),
        user["registered_date"],
        user["picture"],
    )


def _distance(left: Column, right: Column) -> Column:
    # Spark's edit distance takes quadratic time even with a threshold, so one long pair would stall the job.
    min_length = least(F.length(left), F.length(right))
    max_length = greatest(F.length(left), F.length(right))
    affix_length = _common_affix_length(
        F.left, left, right, min_length
    ) + _common_affix_length(F.right, left, right, min_length)
    distance = least(max_length - least(affix_length, min_length), lit(_MAX_DISTANCE))
    return (
        when(left == right, 0)
        .when(left != right, distance)
        .otherwise(_UNKNOWN_DISTANCE)
    )


def _common_affix_length(
    affix_fn: Callable[[Column, Column], Column],
    left: Column,
    right: Column,
    limit: Column,
) -> Column:
    """Return the common prefix (``F.left``) or suffix (``F.right``) length of two strings, using binary search."""

    def try_extend(acc: Column, exponent: Column) -> Column:
        length = acc + F.pow(lit(2), exponent).cast("int")
        return when(
            (length <= limit) & (affix_fn(left, length) == affix_fn(right, length)),
            length,
        ).otherwise(acc)

    return aggregate(
        sequence(log2(limit + 1).cast("int"), lit(0), lit(-1)), lit(0), try_extend
    )
