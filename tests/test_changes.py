from itertools import groupby, zip_longest

from rosterflow.plans import changes
from tests.support import plain
from tests.support.data import assert_rows_equal, result_of


def test_user_change_feed(spark, data):
    expected = []
    for user_id, row in {row["id"]: row for row in data.updates}.items():
        stored_user = data.users.get(user_id)
        changed_fields = [
            name
            for name in plain.FIELDS
            if row[name] != (stored_user or plain.NULL_FIELDS)[name]
        ]
        if changed_fields or not stored_user:
            change_type = "update" if stored_user else "insert"
            expected.append(
                {
                    **row,
                    "change_type": change_type,
                    "changed_fields": ",".join(changed_fields),
                }
            )
    assert_rows_equal(result_of(changes.user_change_feed, spark, data), expected)


def test_user_history(spark, data):
    expected = []
    for updates in plain.group_by(data.updates, "id").values():
        versions = [next(group) for _, group in groupby(updates, plain.fields)]
        for version_no, (row, next_row) in enumerate(
            zip_longest(versions, versions[1:]), 1
        ):
            validity = {
                "valid_from": row["msg_ts"],
                "valid_to": next_row and next_row["msg_ts"],
            }
            expected.append(
                {
                    **row,
                    **validity,
                    "version_no": version_no,
                    "is_current": next_row is None,
                }
            )
    assert_rows_equal(result_of(changes.user_history, spark, data), expected)


def test_erased_values(spark, data):
    expected = []
    for states in plain.group_by([*data.users.values(), *data.updates], "id").values():
        for name in plain.FIELDS:
            non_null_indices = [
                index for index, state in enumerate(states) if state[name] is not None
            ]
            if non_null_indices and states[-1][name] is None:
                last_non_null = states[non_null_indices[-1]]
                nulling_update = states[non_null_indices[-1] + 1]
                expected.append(
                    {
                        **nulling_update,
                        "field_name": name,
                        "lost_value": last_non_null[name],
                    }
                )
    assert_rows_equal(result_of(changes.erased_values, spark, data), expected)
