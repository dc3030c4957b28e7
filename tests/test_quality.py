from collections import Counter

from rosterflow.plans import quality
from tests.support import plain
from tests.support.data import assert_rows_equal, result_of


def is_email(text):
    text = (text or "").strip(" ")
    local_part, _, domain = text.partition("@")
    return (
        " " not in text
        and text.count("@") == 1
        and local_part != ""
        and "." in domain[1:-1]
    )


def test_user_table_profile(spark, data):
    expected = []
    for name in ["id", *plain.FIELDS]:
        counts = Counter(user[name] for user in data.users.values())
        null_count = counts.pop(None, 0)
        top_value, top_count = min(
            counts.items(), key=lambda item: (-item[1], item[0]), default=(None, 0)
        )
        expected.append(
            {
                "field_name": name,
                "null_count": null_count,
                "blank_count": sum(
                    count for value, count in counts.items() if not value.strip(" ")
                ),
                "distinct_count": len(counts),
                "min_length": min(map(len, counts), default=None),
                "max_length": max(map(len, counts), default=None),
                "top_value": top_value,
                "top_count": top_count,
            }
        )
    assert_rows_equal(result_of(quality.user_table_profile, spark, data), expected)


def test_validate_user_values(spark, data):
    expected = []
    for user in data.users.values():
        birth_date = plain.parse_date(user["dob"])
        registered_date = plain.parse_date(user["registered_date"])
        rule_results = {
            "name": plain.normalise(user["first_name"])
            and plain.normalise(user["last_name"]),
            "username": plain.normalise(user["username"]),
            "email": is_email(user["email"]),
            "phone": (plain.extract_phone_digits(user["phone"]) or "").strip("0"),
            "dob": birth_date,
            "registered_date": registered_date,
            "date_order": not (
                birth_date and registered_date and birth_date > registered_date
            ),
        }
        expected += [
            {"id": user["id"], "rule_name": name}
            for name, passed in rule_results.items()
            if not passed
        ]
    assert_rows_equal(result_of(quality.validate_user_values, spark, data), expected)


def test_remove_replayed_users(spark, data, tmp_path):
    removed_users, unique_users = [], {}
    for user_id, user in sorted(data.users.items()):
        dedup_key = tuple(plain.fields(user).values())
        if plain.is_empty(user):
            removed_users.append({"id": user_id, "reason": "empty", "kept_id": None})
        elif unique_users.setdefault(dedup_key, user) is not user:
            removed_users.append(
                {
                    "id": user_id,
                    "reason": "copy",
                    "kept_id": unique_users[dedup_key]["id"],
                }
            )
    assert_rows_equal(
        quality.remove_replayed_users(spark, data.path, str(tmp_path)), removed_users
    )

    cleaned_df = spark.read.parquet(str(tmp_path / "users"))
    assert_rows_equal(cleaned_df, unique_users.values())
    assert quality.find_redundant_users(cleaned_df).isEmpty()
