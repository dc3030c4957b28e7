"""Unsupervised detection of scripted sign-up bursts, without a domain blocklist.

Scripted sign-ups appear as many accounts created within minutes that share a trait, such as an email
domain or a username pattern. The model estimates each trait's baseline frequency and flags short
windows in which the trait far exceeds it. An organic traffic spike keeps the usual trait
distribution, so it is not flagged.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    lit,
    regexp_replace,
    sort_array,
    substring_index,
    timestamp_seconds,
)

from rosterflow.functions.dates import MINUTE, time_bucket
from rosterflow.functions.text import mailbox, normalise, shape
from rosterflow.storage import materialize

WINDOW_SECONDS = 10 * MINUTE
MIN_BURST_ACCOUNTS = 5
MIN_ANOMALY_SCORE = 20.0  # Log-likelihood ratio: such a window occurs by chance with probability below e^-20.
MIN_SCORE = 0.9

_STEP_SECONDS = (
    WINDOW_SECONDS // 2
)  # Windows overlap by 50%, so a short burst always fits within one.
_GLOBAL_TRAIT = "everyone"


def detect_signup_bursts(signups: DataFrame) -> DataFrame:
    """Return each ``window`` and ``trait`` whose ``accounts`` count far exceeds ``expected``.

    A trait's baseline is its mean share across the other windows. Windows are weighted equally, so
    even a burst that outnumbers all legitimate users cannot dominate the baseline. Sign-ups are
    deduplicated within each half-window, so redelivered messages never trigger a burst.
    """
    accounts = _with_step(signups).select("step", "email", "username").distinct()
    windowed_traits = _explode_windows(_explode_traits(accounts))
    counts = materialize(
        windowed_traits.groupBy("window", "trait").agg(count("*").alias("accounts"))
    )
    totals = counts.filter(col("trait") == _GLOBAL_TRAIT).selectExpr(
        "window", "accounts AS total"
    )

    num_windows = totals.select(count("*")).scalar()
    share = col("accounts") / col("total")
    # Smoothing: count the trait once in the current window, so one seen nowhere else has a non-zero baseline.
    baseline_share = (
        F.sum(share).over(Window.partitionBy("trait")) - share + 1 / col("total")
    ) / num_windows
    return (
        counts.filter(col("trait") != _GLOBAL_TRAIT)
        .join(totals, "window")
        .withColumn("expected", baseline_share * col("total"))
        .filter(f"accounts >= {MIN_BURST_ACCOUNTS} AND accounts > 2 * expected")
        .filter(
            _divergence("accounts", "expected")
            + _divergence("total - accounts", "total - expected")
            > MIN_ANOMALY_SCORE
        )
        .select("window", "trait", "accounts", "expected")
    )


def flag_scripted_signups(
    signups: DataFrame, bursts: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return sign-ups that likely belong to a burst, with ``wave_start``, ``score`` and ``evidence``.

    A burst's score is the fraction of its accounts in excess of ``expected``. Each sign-up gets the
    highest score among its matching bursts; ``evidence`` lists the traits of all of them.
    """
    candidates = _explode_windows(_with_step(signups)).join(
        bursts.select("window").distinct(), "window", "left_semi"
    )
    return (
        _explode_traits(candidates)
        .join(bursts, ["window", "trait"])
        .groupBy(*signups.columns)
        .agg(
            timestamp_seconds(F.min("window") * _STEP_SECONDS).alias("wave_start"),
            expr("max(1 - expected / accounts)").alias("score"),
            array_join(sort_array(collect_set("trait")), ", ").alias("evidence"),
        )
        .filter(col("score") >= min_score)
    )


def _with_step(signups: DataFrame) -> DataFrame:
    return signups.withColumn("step", time_bucket("msg_ts", _STEP_SECONDS))


def _explode_windows(signups: DataFrame) -> DataFrame:
    return signups.withColumn("window", expr("explode(array(step - 1, step))"))


def _explode_traits(signups: DataFrame) -> DataFrame:
    email = mailbox("email")
    username = normalise("username")
    local_part = substring_index(email, "@", 1)
    traits = {
        "domain": substring_index(email, "@", -1),
        "mailbox": _mask_digits(local_part),
        "username": _mask_digits(username),
        "layout": shape(username),
        "username_is_mailbox": (username == local_part).cast("string"),
    }
    prefixed_traits = [concat(lit(f"{name}="), value) for name, value in traits.items()]
    return signups.withColumn(
        "trait", explode(array(lit(_GLOBAL_TRAIT), *prefixed_traits))
    ).filter("trait IS NOT NULL")


def _mask_digits(text: Column) -> Column:
    return regexp_replace(text, "[0-9]+", "#")


def _divergence(observed: str, expected: str) -> Column:
    return expr(f"coalesce(({observed}) * ln(try_divide({observed}, {expected})), 0)")
