import hashlib
from collections import Counter, defaultdict

import pytest

from rosterflow.cli import main
from rosterflow.plans import privacy
from tests.support import plain
from tests.support.data import assert_rows_equal, result_of

SOURCES = {
    "stored_rows": "stored_users",
    "messages": "topic_messages",
    "legacy_rows": "legacy_users",
    "archived_rows": "nested_profiles",
    "responses": "api_responses",
}


def records(data):
    """Yield (source, key, account id, emails) for each record."""

    def extract_emails(results):
        values = [result.get("email") for result in results if isinstance(result, dict)]
        return [email for email in values if isinstance(email, str)]

    for row in data.users.values():
        yield "stored_users", row["id"], plain.valid_id(row["id"]), [row["email"]]
    for row in data.messages:
        account_id = row["valid_id"] or plain.valid_id(
            (row["msg_key"] or b"").decode(errors="replace")
        )
        yield "topic_messages", f"{row['msg_partition']}:{row['msg_offset']}", account_id, [
            row["email"]
        ]
    for row in data.table("legacy_users"):
        yield "legacy_users", str(row["export_id"]), plain.valid_id(row["id"]), [
            row["email"]
        ]
    for row in data.table("nested_profiles"):
        yield "nested_profiles", str(row["record_id"]), None, extract_emails(
            row["results"] or []
        )
    for row in data.table("api_responses"):
        results = plain.leaf(plain.parse_strict_json(row["body"]), "results")
        yield "api_responses", str(row["request_id"]), None, extract_emails(
            results if isinstance(results, list) else []
        )


def expected_subject_records(data):
    """Map each email to its account ids and the records linked to it directly or through those accounts."""
    accounts_by_email = defaultdict(set)
    records_by_email = defaultdict(set)
    records_by_account = defaultdict(set)
    for source, key, account_id, emails in records(data):
        records_by_account[account_id].add((source, key))
        for email in filter(None, map(plain.mailbox, emails)):
            records_by_email[email].add((source, key))
            accounts_by_email[email] |= {account_id} - {None}
    return {
        email: (
            accounts_by_email[email],
            records_by_email[email].union(
                *(
                    records_by_account[linked_id]
                    for linked_id in accounts_by_email[email]
                )
            ),
        )
        for email in records_by_email
    }


def test_locate_personal_data(spark, data):
    expected = []
    for email, (accounts, subject_records) in expected_subject_records(data).items():
        counts = Counter(source for source, _ in subject_records)
        expected.append(
            {"email_key": email, "accounts": len(accounts)}
            | {column: counts[table] for column, table in SOURCES.items()}
        )
    assert_rows_equal(result_of(privacy.locate_personal_data, spark, data), expected)


def test_find_records_lists_records_for_given_emails(spark, odd, tmp_path, capsys):
    subjects = expected_subject_records(odd)
    emails = sorted(
        (email for email in subjects if email.isprintable()),
        key=lambda e: len(subjects[e][1]),
    )[::-20]
    privacy.locate_personal_data(spark, odd.path, str(tmp_path))
    main(
        [
            "find-records",
            "--index",
            str(tmp_path),
            "nobody",
            *(f" {email.upper()}" for email in emails),
        ],
        spark,
    )
    expected = [
        "\t".join([email, *record]) for email in emails for record in subjects[email][1]
    ]
    assert sorted(capsys.readouterr().out.splitlines()) == sorted(expected)


def test_deidentified_user_extract(spark, data):
    pending, expected = [], []
    for user in data.users.values():
        birth_date = plain.parse_date(user["dob"])
        demographics = {
            "gender": plain.normalise(user["gender"]),
            "birth_decade": birth_date and birth_date.year // 10 * 10,
        }
        pseudonym = hashlib.sha256(f"trial-secret:{user['id']}".encode()).hexdigest()
        pending.append(
            {
                "pseudonym": pseudonym,
                **plain.parse_address(user["address"]),
                **demographics,
            }
        )
    for release_round, suppressed_col in enumerate(
        ("street", "city", "state", "gender", "birth_decade")
    ):
        candidates = [
            {**user, suppressed_col: None, "release_round": release_round}
            for user in pending
        ]
        groups = plain.group_by(
            candidates,
            lambda user: tuple(user[name] for name in privacy.QUASI_IDENTIFIERS),
        ).values()
        expected += [user for group in groups if len(group) >= 5 for user in group]
        pending = [user for group in groups if len(group) < 5 for user in group]
    extract_df = result_of(privacy.deidentified_user_extract, spark, data)
    assert extract_df.columns == [
        "pseudonym",
        "release_round",
        "city",
        "state",
        "country",
        "gender",
        "birth_decade",
    ]
    assert_rows_equal(extract_df, expected)


def test_k_anonymity_check_rejects_small_groups(spark, odd):
    with pytest.raises(privacy.KAnonymityError):
        privacy.check_k_anonymity(
            result_of(privacy.deidentified_user_extract, spark, odd), 50
        )
