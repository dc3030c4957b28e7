from collections import defaultdict
from datetime import date
from itertools import combinations

from rosterflow.plans import identity
from tests.support import plain
from tests.support.data import assert_rows_equal, result_of


def group_ids_by_links(data, get_match_keys):
    """Group user IDs connected by equal keys from ``get_match_keys``. Keys containing a null never match."""
    ids_by_key = defaultdict(list)
    for user_id, user in data.users.items():
        for rule_index, match_key in enumerate(get_match_keys(user)):
            if None not in match_key:
                ids_by_key[rule_index, match_key].append(user_id)
    return plain.connected_components(data.users, ids_by_key.values())


def test_username_conflicts(spark, data):
    def ownership_sort_key(user):
        registered = plain.parse_date(user["registered_date"])
        return registered is None, registered or date.min, user["id"]

    expected = []
    for key, users in plain.group_by(
        data.users.values(), lambda user: plain.normalise(user["username"])
    ).items():
        owner, *conflicting_users = sorted(users, key=ownership_sort_key)
        if key:
            conflict = {
                "username_key": key,
                "owner_id": owner["id"],
                "holders": len(users),
            }
            expected += [{**user, **conflict} for user in conflicting_users]
    assert_rows_equal(result_of(identity.username_conflicts, spark, data), expected)


def test_find_similar_user_pairs(spark, data):
    blocks = defaultdict(list)
    for user_id, user in sorted(data.users.items()):
        first, last, post_code = (
            plain.normalise(user[name])
            for name in ("first_name", "last_name", "post_code")
        )
        if first and last and post_code and plain.parse_date(user["dob"]):
            blocks[plain.parse_date(user["dob"]), post_code].append(
                (user_id, f"{first} {last}")
            )
    expected = [
        {"left_id": left_id, "right_id": right_id, "distance": distance}
        for block in blocks.values()
        for (left_id, left_name), (right_id, right_name) in combinations(block, 2)
        if (distance := plain.edit_distance(left_name, right_name)) <= 2
    ]
    assert_rows_equal(identity.find_similar_user_pairs(spark, data.path), expected)


def test_find_linked_accounts(spark, data):
    def get_match_keys(user):
        phone = plain.extract_phone_digits(user["phone"])
        return [
            (plain.mailbox(user["email"]),),
            (phone if phone and phone.strip("0") else None,),
        ]

    expected = [
        {"id": user_id, "group_id": min(group), "group_size": len(group)}
        for group in group_ids_by_links(data, get_match_keys)
        for user_id in group
    ]
    assert_rows_equal(identity.find_linked_accounts(spark, data.path), expected)


def test_build_golden_user_records(spark, data, tmp_path):
    def get_match_keys(user):
        birth_date = plain.parse_date(user["dob"])
        email, username, first_name = (
            plain.normalise(user[name]) for name in ("email", "username", "first_name")
        )
        return [
            (birth_date, email),
            (birth_date, username),
            (birth_date, first_name, plain.extract_phone_digits(user["phone"])),
        ]

    def recency_sort_key(user):
        registered = plain.parse_date(user["registered_date"])
        return -registered.toordinal() if registered else 0, user["id"]

    expected_records, expected_mapping = [], []
    for group in group_ids_by_links(data, get_match_keys):
        accounts = sorted(
            (data.users[user_id] for user_id in group), key=recency_sort_key
        )
        merged_fields = {
            name: next((a[name] for a in accounts if a[name] is not None), None)
            for name in plain.FIELDS
        }
        expected_records.append(
            {"person_id": min(group), "accounts": len(group), **merged_fields}
        )
        expected_mapping += [
            {"id": user_id, "person_id": min(group)} for user_id in group
        ]
    assert_rows_equal(
        identity.build_golden_user_records(spark, data.path, str(tmp_path)),
        expected_records,
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "person_ids")), expected_mapping
    )
