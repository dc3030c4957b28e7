import re
import uuid
from datetime import UTC, date, datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, parse_json, struct

from rosterflow.functions.address import (
    ADDRESS_COMPONENTS,
    extract_address_component,
    format_address,
)
from rosterflow.functions.dates import age_in_years, date_of, utc_day, utc_hour
from rosterflow.functions.ids import canonical_uuid, deterministic_uuid
from rosterflow.functions.json_values import fingerprint, json_type
from rosterflow.functions.text import folder_name, mailbox, normalise, real_phone
from tests.support import plain
from tests.support.data import make_df, rows

SAMPLE_UUID = "123e4567-e89b-42d3-a456-426614174000"

few_large_examples = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def apply(spark, function, values, value_type="string"):
    input_df = make_df(spark, [{"x": value} for value in values], f"x {value_type}")
    return [row["y"] for row in rows(input_df.select(function(col("x")).alias("y")))]


def assert_maps(spark, function, cases, value_type="string"):
    assert dict(zip(cases, apply(spark, function, cases, value_type))) == cases


@st.composite
def uuid_spellings(draw):
    text = draw(st.uuids()).hex
    for token in draw(
        st.lists(
            st.sampled_from(["-", "{", "}", "urn:", "uuid:", "URN:", "g", "A", ":"]),
            max_size=4,
        )
    ):
        index = draw(st.sampled_from([0, len(text)]) | st.integers(0, len(text)))
        text = text[:index] + token + text[index:]
    return text


def test_canonical_uuid_normalises_valid_formats(spark):
    wrapped = [
        "{" + SAMPLE_UUID + "}",
        "}}" + SAMPLE_UUID + "{",
        f"urn:uuid:{SAMPLE_UUID}",
        f"uuurn:id:{SAMPLE_UUID}",
    ]
    variants = [
        SAMPLE_UUID,
        SAMPLE_UUID.upper(),
        SAMPLE_UUID.replace("-", ""),
        "-".join(SAMPLE_UUID),
        *wrapped,
    ]
    assert_maps(
        spark,
        canonical_uuid,
        {**dict.fromkeys(variants, SAMPLE_UUID), "0" * 32: str(uuid.UUID(int=0))},
    )


def test_canonical_uuid_returns_null_for_invalid_input(spark):
    not_hex = [
        f"g{SAMPLE_UUID[1:]}",
        f"0x{SAMPLE_UUID[2:]}",
        f"+{SAMPLE_UUID[1:]}",
        f"١{SAMPLE_UUID[1:]}",
    ]
    invalid = [
        None,
        "",
        f" {SAMPLE_UUID}",
        f"{SAMPLE_UUID}\n",
        f"URN:UUID:{SAMPLE_UUID}",
        *not_hex,
        f"-{{{SAMPLE_UUID}",
    ]
    assert_maps(spark, canonical_uuid, dict.fromkeys(invalid))


@few_large_examples
@given(st.lists(uuid_spellings(), min_size=50, max_size=50))
def test_canonical_uuid_matches_standard_library(spark, texts):
    def parse_uuid(text):
        try:
            return str(uuid.UUID(text))
        except ValueError:
            return None

    assert_maps(spark, canonical_uuid, {text: parse_uuid(text) for text in texts})


def test_deterministic_uuid_is_stable_and_depends_on_salt(spark):
    (v1_id,) = apply(
        spark,
        lambda source_key: deterministic_uuid("v1", source_key),
        ["user_data:0:1"],
    )
    assert v1_id == "d80e320d-6d3f-8166-8411-643520b3f888"
    assert uuid.UUID(v1_id).version == 8
    assert apply(
        spark,
        lambda source_key: deterministic_uuid("v2", source_key),
        ["user_data:0:1"],
    ) != [v1_id]


def test_date_of(spark):
    valid = {
        "2020-02-29T1": date(2020, 2, 29),
        "2020-01-011": date(2020, 1, 1),
        "0001-01-01": date.min,
    }
    invalid = [
        None,
        "",
        "2021-02-29",
        "2020-13-01",
        "2020-1-01",
        " 2020-01-01",
        "0000-01-01",
        "2020",
        "٢٠٢٠-01-01",
    ]
    assert_maps(spark, date_of, {**valid, **dict.fromkeys(invalid)})


def test_age_in_years(spark):
    ages = {
        date(2000, 2, 28): 23,
        date(2000, 2, 29): 22,
        date(2023, 2, 28): 0,
        date(2023, 3, 1): None,
        None: None,
    }
    assert_maps(
        spark,
        lambda birth_date: age_in_years(birth_date, date(2023, 2, 28)),
        ages,
        "date",
    )


def test_days_and_hours_are_utc_even_before_1970(spark):
    timestamps = [
        datetime(2024, 1, 1, 0, 10, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
    ]
    assert_maps(spark, utc_day, {ts: ts.date() for ts in timestamps}, "timestamp")
    assert_maps(
        spark,
        utc_hour,
        {ts: plain.truncate_to_hour(ts) for ts in timestamps},
        "timestamp",
    )


def test_text_normalisation(spark):
    assert_maps(
        spark, normalise, {" Åb ": "åb", "\tA\n": "\ta\n", "  ": None, None: None}
    )
    assert_maps(spark, mailbox, {" A@B ": "a@b", "n/a": None, None: None})
    assert_maps(
        spark,
        real_phone,
        {"(555) 010-0": "5550100", "555010": None, "000-0000": None, None: None},
    )


def test_folder_names_are_short_ascii_and_distinct(spark):
    names = apply(
        spark,
        folder_name,
        [
            "user_data",
            "",
            "a/b",
            "a%2Fb",
            "São",
            "é" * 300,
            "__HIVE_DEFAULT_PARTITION__",
        ],
    )
    assert names[0] == "user_data" and len(set(names)) == len(names)
    assert all(
        re.fullmatch(r"[A-Za-z0-9][\w%]{0,63}", name, re.ASCII) for name in names
    )


def test_format_address_renders_null_components_as_none_string(spark):
    def build_address(component):
        return format_address(
            lit(7), lit("High St"), component, lit("Shire"), component
        )

    assert_maps(
        spark,
        build_address,
        {None: "7 High St, None, Shire, None", "": "7 High St, , Shire, "},
    )


@few_large_examples
@given(
    st.lists(
        st.lists(st.sampled_from(["a", ", ", ", ", ",", " ", "None", "\n"])).map(
            "".join
        ),
        min_size=50,
        max_size=50,
    )
)
def test_extract_address_component(spark, addresses):
    def extract_components(address):
        return struct(
            *(
                extract_address_component(address, name).alias(name)
                for name in ADDRESS_COMPONENTS
            )
        )

    assert_maps(
        spark,
        extract_components,
        {address: plain.parse_address(address) for address in [*addresses, None]},
    )


def test_json_type(spark):
    cases = {
        '"1"': "string",
        "1": "number",
        "1.5": "number",
        "1e3": "number",
        "true": "boolean",
        "null": "null",
    }
    cases |= {'{"a":1}': "object", "[]": "array", None: None}
    assert_maps(spark, lambda text: json_type(parse_json(text)), cases)


def test_fingerprint_distinguishes_nulls_and_column_boundaries(spark):
    pairs = [
        (None, ""),
        ("", None),
        ("", ""),
        (None, None),
        ("a", "b"),
        ("ab", ""),
        ("null", None),
    ]
    pairs_df = make_df(
        spark, [{"a": a, "b": b} for a, b in pairs], "a string, b string"
    )
    assert pairs_df.select(fingerprint("a", "b")).distinct().count() == len(pairs)
