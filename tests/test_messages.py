"""Test that the byte-level fast paths used to skip JSON parsing give the same results as a full parse."""

from rosterflow.operators.messages import account_updates, parse_ids, signups
from rosterflow.sources.tables import read_messages
from tests.support.data import Data, assert_rows_equal, make_message, make_uuid

# Synthetic edge-case payloads that contain, or appear to contain, an id.
VALUES = [
    '{"id":"ID","email":"plain"}',
    '{"id": "ID", "email": "spaced"}',
    '{"id":"ID","id":null,"email":"withdrawn"}',
    """{"id":"ID",'id':'x',"email":"withdrawn in single quotes"}""",
    r'{"id":"ID","\u0069d":"","email":"withdrawn with an escape"}',
    r'{"i\u0064":"ID","email":"escaped key"}',
    "{'id':'ID','email':'single quotes'}",
    '{"id":"IDx","email":"too long"}',
    '{"id":"ID","address":{"id":1}}',
    '{"address":{"id":"ID"}}',
    '{"id":"ID","email":"cut o',
]


def test_update_and_signup_classification_matches_full_parse(spark, tmp_path):
    messages = [
        make_message(offset, payload.replace("ID", make_uuid(offset)))
        for offset, payload in enumerate(VALUES)
    ]
    data = Data.write(tmp_path, topic_messages=messages)
    assert (len(data.updates), len(data.signups)) == (5, 5)
    assert_rows_equal(account_updates(read_messages(spark, data.path)), data.updates)
    assert_rows_equal(signups(read_messages(spark, data.path)), data.signups)
    assert_rows_equal(parse_ids(read_messages(spark, data.path)), data.messages)
