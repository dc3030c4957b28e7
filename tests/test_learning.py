import random
from datetime import timedelta
from statistics import mean
from string import ascii_lowercase

import pytest

from rosterflow.models.country import FEATURE_COLUMNS, CountryModel
from rosterflow.models.same_person import compare_pairs
from rosterflow.models.traffic import TrafficModel
from rosterflow.plans import learning
from tests.support import plain
from tests.support.data import Data, assert_rows_equal, make_df, make_message, rows


def accuracy(predictions, prediction_col, label_col):
    return mean(
        row[prediction_col] == row[label_col]
        for row in predictions
        if row[label_col] is not None
    )


def forecast(spark, history):
    records = [{"hour": hour, "count": count} for hour, count in history.items()]
    counts_df = make_df(spark, records, "hour bigint, count bigint")
    hours_df = spark.range(168)
    return [
        row["value"]
        for row in rows(
            hours_df.select(
                TrafficModel.fit(counts_df).forecast(hours_df.id).alias("value")
            )
        )
    ]


def test_scores_all_held_out_pairs_of_stored_users(spark, data):
    actual = rows(learning.train_and_score_user_matches(spark, data.path))
    held_out = [pair for pair in data.table("pair_labels") if pair["held_out"]]
    expected = [
        pair
        for pair in held_out
        if {pair["left_id"], pair["right_id"]} <= data.users.keys()
    ]
    assert_rows_equal(actual, expected, ignore=["score", "predicted"])
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in actual
    )


def test_user_match_accuracy(spark, large):
    assert (
        accuracy(
            rows(learning.train_and_score_user_matches(spark, large.path)),
            "predicted",
            "same_person",
        )
        >= 0.95
    )


def test_scores_are_independent_of_held_out_labels_and_pair_order(
    spark, sample, tmp_path
):
    def score_pairs(name, pairs):
        data = Data.write(
            tmp_path / name,
            stored_users=sample.table("stored_users"),
            pair_labels=pairs,
        )
        return rows(learning.train_and_score_user_matches(spark, data.path))

    pairs = sample.table("pair_labels")
    flipped_pairs = [
        (
            {
                **p,
                "left_id": p["right_id"],
                "right_id": p["left_id"],
                "same_person": not p["same_person"],
            }
            if p["held_out"]
            else p
        )
        for p in pairs
    ]
    assert_rows_equal(
        score_pairs("turned", flipped_pairs),
        score_pairs("given", pairs),
        ignore=["same_person"],
    )


@pytest.mark.parametrize("name", ["sample", "odd"])
def test_predicts_known_country_for_held_out_and_unlabelled_users(spark, request, name):
    data = request.getfixturevalue(name)
    users = []
    for user in data.users.values():
        if any(
            user[field] is not None
            for field in ("first_name", "last_name", "phone", "post_code")
        ):
            country = plain.parse_address(user["address"])["country"]
            split = (
                "fill"
                if country is None
                else "test" if user["id"][-1] in "012" else "train"
            )
            users.append({"id": user["id"], "country": country, "usage": split})
    actual = rows(learning.predict_missing_country(spark, data.path))
    assert_rows_equal(
        actual,
        [user for user in users if user["usage"] != "train"],
        ["predicted_country", "confidence"],
    )
    training_countries = {user["country"] for user in users if user["usage"] == "train"}
    assert all(
        row["predicted_country"] in training_countries and 0 <= row["confidence"] <= 1
        for row in actual
    )


def test_country_model_handles_high_cardinality_labels(spark):
    users = [
        {"id": str(n), "last_name": f"Name{n % 400}", "country": f"Land {n % 400}"}
        for n in range(1200)
    ]
    users = make_df(
        spark,
        users,
        ", ".join(f"{name} string" for name in ("id", *FEATURE_COLUMNS, "country")),
    )
    actual = rows(
        CountryModel.fit(users.filter("int(id) < 800")).predict(
            users.filter("int(id) >= 800")
        )
    )
    assert len(actual) == 400 and accuracy(actual, "predicted_country", "country") == 1


def test_edit_distance_is_independent_of_string_length(spark):
    padding_by_length = {
        length: "ab" * (length // 4) for length in (4, 1000, 1004, 100_000)
    }
    users = [
        {"id": f"{length}{variant}", "address": f"{padding}{middle}{padding}"}
        for length, padding in padding_by_length.items()
        for variant, middle in (
            ("left", "x"),
            ("changed", "é"),
            ("dropped", ""),
            ("unlike", "y" * 20),
        )
    ]
    expected = {
        f"{n}{variant}": edits
        for n in padding_by_length
        for variant, edits in (("changed", 1), ("dropped", 1), ("unlike", 9))
    }
    pairs = [
        {"left_id": f"{right_id.rstrip(ascii_lowercase)}left", "right_id": right_id}
        for right_id in expected
    ]
    features_df = compare_pairs(
        make_df(spark, pairs, "pair_labels"), make_df(spark, users, "stored_users")
    )
    assert {
        row["right_id"]: max(row["evidence"]) for row in rows(features_df)
    } == expected


def test_signup_abuse_accuracy_against_moderator_labels(spark, large):
    actual = rows(learning.detect_signup_abuse(spark, large.path))
    flagged_positions = {(row["msg_partition"], row["msg_offset"]) for row in actual}
    signup_positions = {
        (row["msg_partition"], row["msg_offset"]) for row in large.signups
    }
    predictions = [
        {"flagged": position in flagged_positions, "scripted": review["scripted"]}
        for review in large.table("signup_reviews")
        if (position := (review["msg_partition"], review["msg_offset"]))
        in signup_positions
    ]
    assert accuracy(predictions, "flagged", "scripted") >= 0.95


def test_country_accuracy(spark, large):
    assert (
        accuracy(
            rows(learning.predict_missing_country(spark, large.path)),
            "predicted_country",
            "country",
        )
        >= 0.9
    )


def test_forecast_covers_every_hour_of_week(spark, data):
    by_hour = plain.group_by(
        data.messages, lambda row: plain.truncate_to_hour(row["msg_ts"])
    )
    hours = [learning.FORECAST_CUTOFF + timedelta(hours=n) for n in range(168)]
    actual = rows(learning.forecast_hourly_messages(spark, data.path))
    assert_rows_equal(
        actual,
        [{"hour_start": hour, "actual": len(by_hour.get(hour, []))} for hour in hours],
        ["forecast"],
    )
    assert all(0 <= row["forecast"] < float("inf") for row in actual)


def test_forecast_outperforms_mean_baseline(spark, large):
    predictions = rows(learning.forecast_hourly_messages(spark, large.path))
    baseline = mean(row["actual"] for row in predictions)
    forecast_mae = mean(abs(row["actual"] - row["forecast"]) for row in predictions)
    assert forecast_mae <= 0.4 * mean(
        abs(row["actual"] - baseline) for row in predictions
    )


def test_traffic_model_fits_exact_pattern_without_data_leakage(spark):
    def hourly_count(hour):
        return (100 + hour // 24 + 30 * (hour // 24 % 7 == 5)) * (1 + hour % 24)

    history = {hour: hourly_count(hour) for hour in range(-21 * 24, 0)}
    out_of_window = {0: 10**9, 30: 10**9, -400_000: 1}
    assert forecast(spark, {**history, **out_of_window}) == pytest.approx(
        [hourly_count(hour) for hour in range(168)]
    )


def test_flags_scripted_bursts_but_not_organic_spikes(spark, tmp_path):
    # Synthetic sign-ups: four days of normal traffic, an organic spike, a retry loop and two scripted bursts.
    rng = random.Random(5)

    def random_word():
        return "".join(rng.choices("abcdefghijklmnop", k=rng.randint(4, 12)))

    def random_user():
        domain = rng.choices(["big", "mid", random_word()], [5, 3, 2])[0]
        return {
            "email": f"{random_word()}@{domain}.example",
            "username": f"{random_word()}{rng.randrange(200)}",
        }

    organic = [(rng.uniform(0, 4 * 86400), random_user()) for _ in range(3000)]
    organic += [(100_000 + rng.uniform(0, 600), random_user()) for _ in range(400)]
    organic += [(150_000, random_user())] * 50
    scripted = [
        (
            50_000 + n * 0.2,
            {"email": f"{random_word()}@fresh.example", "username": random_word()},
        )
        for n in range(2000)
    ]
    scripted += [
        (200_000 + n * 9, {"email": f"win{n}@big.example", "username": f"win{n}"})
        for n in range(30)
    ]
    messages = [
        make_message(n, user, seconds=seconds)
        for n, (seconds, user) in enumerate(organic + scripted)
    ]

    actual = rows(
        learning.detect_signup_abuse(
            spark, Data.write(tmp_path, topic_messages=messages).path
        )
    )
    flagged_offsets = {row["msg_offset"] for row in actual}
    scripted_offsets = set(range(len(organic), len(messages)))
    assert len(actual) == len(flagged_offsets)
    assert (
        scripted_offsets <= flagged_offsets
        and len(flagged_offsets - scripted_offsets) <= 3
    )


def test_flags_nothing_without_signups(spark, empty):
    assert learning.detect_signup_abuse(spark, empty.path).isEmpty()
