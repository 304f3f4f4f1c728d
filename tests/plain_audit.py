"""Pure-Python, row-by-row reference implementation of the release checks run by the Spark jobs."""

import hashlib
import math
import re
from collections import Counter
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq

from oddsledger.operators.checks import KEYED_TABLES, FOREIGN_KEYS
from oddsledger.operators.secrets import SECRET_PATTERNS
from oddsledger.schemas import ARROW_TYPES, PUBLISHED_TABLES
from tests.support import parse_strict_json

_MONTH_FILE = re.compile(
    rf"([^/]+)/({'|'.join(PUBLISHED_TABLES)})/(\d{{4}})/(\d\d)/([^/]+)"
)


@dataclass
class DataFile:
    path: str
    folder: tuple[str, str, str]
    name: str
    sha256: str
    size: int
    rows: list[dict] | None = None
    conforms: bool = False


def sha256(content: bytes | str) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def parse_json_as(text: str | bytes | None, expected_type: type) -> object | None:
    """Parse strict JSON, returning ``None`` if it is invalid or not of the expected type."""
    try:
        value = None if text is None else parse_strict_json(text)
    except ValueError:
        return None
    return value if isinstance(value, expected_type) else None


def list_month_files(file_tree: dict[str, bytes]) -> list[tuple]:
    matches = [
        match for path in sorted(file_tree) if (match := _MONTH_FILE.fullmatch(path))
    ]
    return [(m[0], (m[1], m[2], f"{m[3]}-{m[4]}"), m[5]) for m in matches]


def data_files(file_tree: dict[str, bytes]) -> list[DataFile]:
    files = []
    for path, partition, filename in list_month_files(file_tree):
        if not filename.endswith(".parquet"):
            continue
        files.append(
            file := DataFile(
                path, partition, filename, sha256(file_tree[path]), len(file_tree[path])
            )
        )
        try:
            table = pq.read_table(pa.BufferReader(file_tree[path]))
        except (ValueError, OSError):
            continue
        expected_schema = {
            name: ARROW_TYPES[dtype]
            for name, dtype in PUBLISHED_TABLES[partition[1]].columns.items()
        }
        actual_schema = dict(zip(table.schema.names, table.schema.types))
        matching_columns = [
            name
            for name, dtype in expected_schema.items()
            if actual_schema.get(name) == dtype
        ]
        file.conforms = actual_schema == expected_schema
        file.rows = [
            dict.fromkeys(expected_schema)
            | {name: _null_if_non_finite(row[name]) for name in matching_columns}
            for row in table.to_pylist()
        ]
    return files


def _null_if_non_finite(value: object) -> object:
    return None if isinstance(value, float) and not math.isfinite(value) else value


def derive_period(row: dict, table: str) -> str | None:
    if table == "outcomes":
        return None
    try:
        if table == "markets":
            event_time = datetime.fromisoformat(row["created_at"])
            event_time = event_time.astimezone(UTC) if event_time.tzinfo else event_time
        else:
            event_time = datetime.fromtimestamp(
                row[PUBLISHED_TABLES[table].event_time], UTC
            )
    except (TypeError, ValueError):
        return "1970-01"
    return f"{event_time:%Y-%m}"


def is_in_wrong_partition(row: dict, table: str, period: str) -> bool:
    return derive_period(row, table) not in (None, period)


def check_json_value(column: str, text: str | None) -> tuple[bool, bool]:
    """Return whether the value is invalid JSON and whether it is a license with a wrong attribution."""
    if text is None:
        return False, False
    try:
        parse_strict_json(text)
    except ValueError:
        return True, False
    attribution = (parse_json_as(text, dict) or {}).get("attribution_text")
    return False, column == "license" and attribution != "Example market data"


def _is_less_than(left: float | None, right: float | None) -> bool:
    return left is not None and right is not None and left < right


def _is_invalid_bar(row: dict) -> bool:
    prices = [row[name] for name in ("open", "high", "low", "close")]
    bounds = [(row["high"], row["low"]), (1, 0)]
    out_of_bounds = [
        _is_less_than(upper, p) or _is_less_than(p, lower)
        for p in prices
        for upper, lower in bounds
    ]
    return any(out_of_bounds) or _is_less_than(row["volume"], 0)


def _check_row(row: dict, table: str, period: str) -> dict[str, int]:
    spec = PUBLISHED_TABLES[table]
    timestamps = [row[name] for name in spec.times]
    string_values = [value for value in row.values() if isinstance(value, str)]
    is_derived_trade = table == "trades" and row["derived"] is True
    return {
        "ohlc": table == "candles_1d" and _is_invalid_bar(row),
        "point_in_time": bool(timestamps)
        and (None in timestamps or row["released_at"] < timestamps[0]),
        "partitions": is_in_wrong_partition(row, table, period),
        "derived_labels": is_derived_trade and row["derivation_method"] is None,
        "json": sum(
            sum(check_json_value(name, row[name])) for name in spec.json_columns
        ),
        "secrets": any(
            pattern in text for text in string_values for pattern in SECRET_PATTERNS
        ),
    }


def audit_manifests(file_tree: dict[str, bytes]) -> dict[tuple, tuple]:
    """Validate the manifest of each monthly partition against its data files.

    Each result holds the manifest state, the counts of missing, unlisted and mismatched files,
    and whether the manifest is consistent, the partition passed and the venue's checksums match.
    """
    files = data_files(file_tree)
    raw_manifests = {
        key: file_tree[path]
        for path, key, name in list_month_files(file_tree)
        if name == "_manifest.json"
    }
    results, listed_venue_checksums = {}, []
    for partition in raw_manifests.keys() | {file.folder for file in files}:
        manifest = parse_json_as(raw_manifests.get(partition), dict) or {}
        is_valid = isinstance(manifest.get("files"), list)
        state = (
            "present"
            if is_valid
            else "invalid" if partition in raw_manifests else "missing"
        )
        entries = (
            sorted(manifest["files"], key=lambda entry: entry["path"])
            if is_valid
            else []
        )
        listed_checksums = {entry["path"]: entry["sha256"] for entry in entries}
        actual_checksums = {
            file.name: file.sha256 for file in files if file.folder == partition
        }
        error_counts = (
            len(listed_checksums.keys() - actual_checksums.keys()),
            len(actual_checksums.keys() - listed_checksums.keys()),
            sum(
                listed_checksums[name] != actual_checksums[name]
                for name in listed_checksums.keys() & actual_checksums.keys()
            ),
        )
        is_consistent = (
            is_valid
            and manifest.get("total_row_count")
            == sum(entry["row_count"] for entry in entries)
            and manifest.get("snapshot_id")
            == sha256("".join(listed_checksums.values()))
        )
        results[partition] = (
            state,
            *error_counts,
            is_consistent,
            is_consistent and not any(error_counts),
        )
        listed_venue_checksums += [
            (partition[0], digest) for digest in listed_checksums.values()
        ]
    checksum_count_diff = Counter((file.folder[0], file.sha256) for file in files)
    checksum_count_diff.subtract(listed_venue_checksums)
    mismatched_venues = {
        venue for (venue, _), count in checksum_count_diff.items() if count
    }
    return {
        partition: (*result, partition[0] not in mismatched_venues)
        for partition, result in results.items()
    }


def count_release_violations(file_tree: dict[str, bytes], venue: str) -> Counter:
    venue_tree = {
        path: content
        for path, content in file_tree.items()
        if path.startswith(f"{venue}/")
    }
    files = data_files(venue_tree)
    violations = Counter(
        manifests=sum(
            not passed for *_, passed, _ in audit_manifests(venue_tree).values()
        ),
        schema=sum(not file.conforms for file in files),
        partitions=len(
            {file.folder for file in files} - {f.folder for f in files if f.rows}
        ),
    )
    rows_by_table = {table: [] for table in PUBLISHED_TABLES}
    for file in files:
        for row in file.rows or []:
            rows_by_table[file.folder[1]].append(row)
            violations.update(_check_row(row, *file.folder[1:]))
    for table in KEYED_TABLES:
        keys = [
            tuple(row[name] for name in PUBLISHED_TABLES[table].key)
            for row in rows_by_table[table]
        ]
        non_null_keys = [key for key in keys if None not in key]
        violations["duplicates"] += len(non_null_keys) - len(set(non_null_keys))
    for foreign_key in FOREIGN_KEYS.values():
        valid_keys = {
            None,
            *(row[foreign_key.parent_key] for row in rows_by_table[foreign_key.parent]),
        }
        child_keys = [
            row[foreign_key.column] for row in rows_by_table[foreign_key.child]
        ]
        violations["foreign_keys"] += sum(key not in valid_keys for key in child_keys)
    return violations
