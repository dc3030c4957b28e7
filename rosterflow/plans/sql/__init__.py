"""Reference implementations of the jobs in plain DuckDB SQL, over views named after the input tables.

The queries favour readability over scalability. Tests compare job output against them, and they can
verify a result on a small extract without Spark. Timestamps are returned in UTC without a time zone.
"""

import re
from importlib.resources import files

# Shared CTEs defined in ``steps``, in dependency order: each may reference those before it.
_CTE_NAMES = (
    "retained_log",
    "user_log",
    "message_objects",
    "parsed_log",
    "identified_log",
    "account_updates",
    "last_updates",
    "signup_messages",
    "answers",
    "judged_answers",
    "profiles",
    "receipts",
    "progress",
    "typed_users",
)


def names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(
        path.name.removesuffix(".sql")
        for path in files(__name__).iterdir()
        if path.name.endswith(".sql")
    )


def build_statement(job: str) -> str:
    """Build the SQL statement for a job with its default options, prepending the CTEs it depends on."""
    query, ctes = _read_sql_file(job), []
    for cte_name in reversed(_CTE_NAMES):
        if any(
            re.search(rf"\b(FROM|JOIN) {cte_name}\b", sql) for sql in (query, *ctes)
        ):
            ctes.insert(
                0,
                f"{cte_name} AS MATERIALIZED (\n{_read_sql_file(f'steps/{cte_name}')})",
            )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})" if ctes else query


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
