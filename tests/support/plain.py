"""Pure-Python reference implementations of the per-value rules. They share no code with the library."""

import json
import re
from collections import defaultdict
from datetime import date

FIELDS = "first_name last_name gender address post_code email username dob registered_date phone picture".split()
NULL_FIELDS = dict.fromkeys(FIELDS)
PATHS = """name.first name.last gender location.street.number location.street.name location.city location.state
    location.country location.postcode email login.username dob.date registered.date phone picture.medium""".split()
INVALID_JSON = object()

_MISSING = object()
_QUOTED_STRING_PATTERN = re.compile(
    r""""(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'""", re.DOTALL
)


def _reject_json_constant(constant):
    raise ValueError(constant)


def parse_strict_json(text):
    try:
        return json.loads(text, parse_constant=_reject_json_constant)
    except (TypeError, ValueError):
        return INVALID_JSON


def parse_leading_object(value: bytes | None) -> dict | None:
    """Parse the JSON object at the start of a message, accepting double or single quotes."""

    def to_double_quoted(match):
        inner = re.sub(
            r'\\.|"',
            lambda m: {"\\'": "'", '"': '\\"'}.get(m[0], m[0]),
            match[0][1:-1],
            flags=re.DOTALL,
        )
        return f'"{inner}"'

    text = _QUOTED_STRING_PATTERN.sub(
        to_double_quoted, (value or b"").decode(errors="replace").lstrip(" \t\r\n")
    )
    try:
        parsed, _ = json.JSONDecoder(parse_constant=_reject_json_constant).raw_decode(
            text
        )
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def as_text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def json_type(value) -> str:
    type_names = {
        str: "string",
        bool: "boolean",
        type(None): "null",
        dict: "object",
        list: "array",
    }
    return type_names.get(type(value), "number")


def extract_user(payload: dict) -> dict:
    return {name: as_text(payload.get(name)) for name in ["id", *FIELDS]}


def parse_message(value: bytes | None) -> dict:
    payload = parse_leading_object(value)
    form = (
        "object"
        if payload is not None
        else "unreadable" if (value or b"").strip(b" \t\r\n") else "empty"
    )
    return {"form": form, **extract_user(payload or {})}


def valid_id(text: str | None) -> str | None:
    digits = (
        (text or "")
        .replace("urn:", "")
        .replace("uuid:", "")
        .strip("{}")
        .replace("-", "")
    )
    if not re.fullmatch("[0-9a-fA-F]{32}", digits):
        return None
    return "-".join(
        digits[start:end]
        for start, end in ((0, 8), (8, 12), (12, 16), (16, 20), (20, 32))
    ).lower()


def fields(row: dict) -> dict:
    return {name: row[name] for name in FIELDS}


def is_empty(row: dict) -> bool:
    return fields(row) == NULL_FIELDS


def leaf(profile, path: str):
    for key in path.split("."):
        if not isinstance(profile, dict) or key not in profile:
            return _MISSING
        profile = profile[key]
    return profile


def missing_paths(profile) -> list[str]:
    return [path for path in PATHS if leaf(profile, path) is _MISSING]


def flatten(profile: dict) -> dict:
    values = [leaf(profile, path) for path in PATHS]
    values[3:8] = ["{} {}, {}, {}, {}".format(*map(as_text, values[3:8]))]
    return dict(zip(FIELDS, values))


def validate_response(status: int | None, body: str | None) -> dict:
    document = parse_strict_json(body)
    results = document.get("results") if isinstance(document, dict) else None
    if status is None or status >= 400:
        return {
            "reason": "transport" if status is None else "http_error",
            "missing_paths": None,
        }
    if not (isinstance(results, list) and results):
        return {
            "reason": "bad_json" if document is INVALID_JSON else "no_result",
            "missing_paths": None,
        }
    if missing := missing_paths(results[0]):
        return {"reason": "missing_path", "missing_paths": ",".join(missing)}
    return {"reason": None, "missing_paths": None, "profile": flatten(results[0])}


def normalise(text: str | None) -> str | None:
    return (text or "").strip(" ").lower() or None


def mailbox(email: str | None) -> str | None:
    return normalise(email) if "@" in (email or "") else None


def extract_phone_digits(phone: str | None) -> str | None:
    digits = re.sub("[^0-9]", "", phone or "")
    return digits if len(digits) >= 7 else None


def parse_date(text: str | None) -> date | None:
    try:
        return date.fromisoformat(re.match(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text)[0])
    except (TypeError, ValueError):
        return None


def age(birth_date: date | None, as_of: date) -> int | None:
    if birth_date is None or birth_date > as_of:
        return None
    return (
        as_of.year
        - birth_date.year
        - ((as_of.month, as_of.day) < (birth_date.month, birth_date.day))
    )


def parse_address(address: str | None) -> dict:
    parts = (address or "").split(", ")
    components = [", ".join(parts[:-3]), *parts[-3:]] if len(parts) >= 4 else [""] * 4
    cleaned = [
        component if component != "None" and component.strip(" ") else None
        for component in components
    ]
    return dict(zip(("street", "city", "state", "country"), cleaned))


def truncate_to_hour(timestamp):
    return timestamp.replace(minute=0, second=0, microsecond=0)


def group_by(records, key) -> dict:
    """Group records by a column name or key function, preserving input order."""
    groups = defaultdict(list)
    for record in records:
        groups[key(record) if callable(key) else record[key]].append(record)
    return dict(groups)


def edit_distance(a: str, b: str) -> int:
    previous_row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(
                min(previous_row[j] + 1, row[-1] + 1, previous_row[j - 1] + (x != y))
            )
        previous_row = row
    return previous_row[-1]


def connected_components(nodes, linked_sets) -> list[set]:
    """Return the connected components formed by merging the nodes in each linked set."""
    component_by_node = {node: {node} for node in nodes}
    for linked in linked_sets:
        merged = set().union(*(component_by_node[node] for node in linked))
        component_by_node.update(dict.fromkeys(merged, merged))
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )
