"""Helpers to read and write test tables as lists of dicts and compare DataFrames with expected rows."""

import json
import re
from collections import Counter
from datetime import UTC, datetime, timedelta
from functools import cache, cached_property
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterflow.schemas import TABLE_SCHEMAS
from tests.support import plain

START = datetime(2024, 1, 14, tzinfo=UTC)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_uuid(number: int) -> str:
    return f"abcdef00-0000-4000-8000-{number:012x}"


def make_message(
    offset: int, value, partition: int = 0, seconds: float = 0, **overrides
) -> dict:
    """Build a topic message row. Dict values are serialized as JSON and strings are encoded as UTF-8."""
    if isinstance(value, dict):
        value = json.dumps(value)
    return {
        "msg_key": None,
        "msg_value": value.encode() if isinstance(value, str) else value,
        "topic": "user_data",
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_ts": at(seconds),
        "ts_type": 0,
        **overrides,
    }


def make_arrow_table(records: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema)))
    )


def make_df(spark, records: list[dict], schema: str) -> DataFrame:
    """Create a DataFrame from records. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(records, schema))


def rows(df: DataFrame) -> list[dict]:
    return [_convert_to_utc(row) for row in df.toArrow().to_pylist()]


def assert_rows_equal(result: DataFrame | list[dict], expected, ignore=()) -> None:
    """Assert that the rows match in any order, comparing the result's columns except those in ``ignore``."""
    actual = rows(result) if isinstance(result, DataFrame) else result
    expected = [_convert_to_utc(row) for row in expected]
    columns = [name for name in (actual or expected or [{}])[0] if name not in ignore]

    def count_rows(records):
        return Counter(
            tuple(round(r[c], 9) if isinstance(r[c], float) else r[c] for c in columns)
            for r in records
        )

    extra = count_rows(actual) - count_rows(expected)
    missing = count_rows(expected) - count_rows(actual)
    assert not extra and not missing, (
        f"{columns}\n{len(extra)} unexpected: {sorted(extra, key=str)[:3]}\n"
        f"{len(missing)} missing: {sorted(missing, key=str)[:3]}"
    )


def assert_unique_uuids(records: list[dict]) -> None:
    ids = [row["id"] for row in records]
    assert len(set(ids)) == len(ids)
    assert all(
        re.fullmatch(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", value)
        for value in ids
    )


class Data:
    """A directory of Parquet input tables, read without Spark."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.path = str(folder)

    @classmethod
    def write(cls, folder: Path, **tables: list[dict]) -> "Data":
        """Write each input table as a directory of three Parquet part files. Omitted tables are written empty."""
        for name in TABLE_SCHEMAS:
            (folder / f"{name}.parquet").mkdir(parents=True)
            for part in range(3):
                records = tables.get(name, [])[part::3]
                pq.write_table(
                    make_arrow_table(records, name),
                    folder / f"{name}.parquet" / f"part-{part}.parquet",
                )
        return cls(folder)

    def table(self, name: str) -> list[dict]:
        """Return the table's distinct rows."""
        return _read_distinct(self.folder / f"{name}.parquet")

    @cached_property
    def users(self) -> dict[str, dict]:
        return {user["id"]: user for user in self.table("stored_users")}

    @cached_property
    def messages(self) -> list[dict]:
        """Parsed user topic messages with ``valid_id`` and ``user_ref``, ordered by offset and partition."""
        parsed = []
        for row in self.table("topic_messages"):
            if row["topic"] == "user_data":
                user = plain.parse_message(row["msg_value"])
                valid_id = plain.valid_id(user["id"])
                user_ref = valid_id or f"{row['msg_partition']}:{row['msg_offset']}"
                parsed.append(
                    {**row, **user, "valid_id": valid_id, "user_ref": user_ref}
                )
        return sorted(parsed, key=lambda row: (row["msg_offset"], row["msg_partition"]))

    @cached_property
    def updates(self) -> list[dict]:
        return [
            {**row, "id": row["valid_id"]} for row in self.messages if row["valid_id"]
        ]

    @cached_property
    def signups(self) -> list[dict]:
        return [
            row
            for row in self.messages
            if not row["valid_id"] and not plain.is_empty(row)
        ]

    @cached_property
    def responses(self) -> list[dict]:
        """The API responses with their ``reason``, ``missing_paths`` and, if accepted, ``profile``."""
        return [
            {**row, **plain.validate_response(row["status"], row["body"])}
            for row in self.table("api_responses")
        ]

    @cached_property
    def profiles(self) -> list[dict]:
        """The accepted responses with their profile fields flattened and converted to strings."""
        accepted = [row for row in self.responses if not row["reason"]]
        return [
            {
                **row,
                **{
                    name: plain.as_text(value) for name, value in row["profile"].items()
                },
            }
            for row in accepted
        ]


@cache
def result_of(job, spark, data: Data) -> DataFrame:
    """Run a job with its default options. The result is memoized so tests can share a single run."""
    return job(spark, data.path)


@cache
def _read_distinct(path: Path) -> list[dict]:
    return list(
        {
            repr(row): _convert_to_utc(row) for row in pq.read_table(path).to_pylist()
        }.values()
    )


def _convert_to_utc(row: dict) -> dict:
    timestamps = {
        name: value for name, value in row.items() if isinstance(value, datetime)
    }
    return row | {
        name: value.replace(tzinfo=value.tzinfo or UTC).astimezone(UTC)
        for name, value in timestamps.items()
    }
