"""Test helpers for writing small input tables and comparing results."""

from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

START = datetime(2026, 3, 2)

_TEXT, _FLAG = pa.string(), pa.bool_()
_SEQ_TS_FIELDS = [("seq", pa.int64()), ("ts", pa.timestamp("us"))]
_RECORD_FIELDS = [*_SEQ_TS_FIELDS, ("name", _TEXT)]
FLAG_NAMES = (
    "registered active off_delayed latched continuous_shelved oneshot_shelved on_delayed masked "
    "filtered disabled"
).split()
_REGISTRATION = pa.struct(
    [
        *((name, _TEXT) for name in ("class", "priority", "category", "location")),
        ("producer", pa.struct([("kind", _TEXT)])),
        *((name, _TEXT) for name in ("rationale", "correctiveaction")),
        *((name, _FLAG) for name in ("filterable", "latching")),
        *(
            (name, _TEXT)
            for name in ("maskedby", "pointofcontactusername", "screenpath")
        ),
    ]
)
_ACTIVATION = pa.struct([("msg", pa.struct([("kind", _TEXT)]))])
_OVERRIDE = pa.struct(
    [("msg", pa.struct([("kind", _TEXT), ("comments", _TEXT), ("oneshot", _FLAG)]))]
)
_CRITERIA = pa.struct([("name", _TEXT), *((flag, _FLAG) for flag in FLAG_NAMES)])
SCHEMAS = {
    "registered_alarms": [*_RECORD_FIELDS, ("value", _REGISTRATION)],
    "active_alarms": [*_RECORD_FIELDS, ("value", _ACTIVATION)],
    "overridden_alarms": [
        *_RECORD_FIELDS,
        ("override_type", _TEXT),
        ("value", _OVERRIDE),
    ],
    "published_states": [*_RECORD_FIELDS, ("value", pa.struct([("type", _TEXT)]))],
    "criteria_log": [*_RECORD_FIELDS, ("side", _TEXT), ("value", _CRITERIA)],
    "alarm_notes": [*_RECORD_FIELDS, ("topic", _TEXT), ("value", _TEXT)],
    "json_records": [
        *_SEQ_TS_FIELDS,
        ("source", _TEXT),
        ("key_text", _TEXT),
        ("value_text", _TEXT),
    ],
    "wire_records": [
        ("log_offset", pa.int64()),
        ("ts", pa.timestamp("us")),
        ("source", _TEXT),
        ("shard", pa.int32()),
        ("key_bytes", pa.binary()),
        ("value_bytes", pa.binary()),
    ],
    "wire_schemas": [
        ("schema_id", _TEXT),
        ("subject", _TEXT),
        ("schema_version", pa.int32()),
        ("definition", _TEXT),
    ],
}


def write_tables(base_dir, **tables: list[dict]) -> str:
    """Append one Parquet file to each table's directory, so each call adds a new input batch."""
    for table, rows in tables.items():
        table_dir = Path(base_dir, f"{table}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        # Write to a temporary name, then rename, so a running stream never reads a partial file.
        temp_path = part_path.with_name(f"_{part_path.name}")
        pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table])), temp_path)
        temp_path.rename(part_path)
    return str(base_dir)


def build_logs_from_scripts(
    scripts: dict[str, str], first_seq: int = 1
) -> dict[str, list[dict]]:
    """Build the three alarm logs from one script per alarm, such as ``+R +A +Shelved:oneshot -A``.

    ``+`` sets and ``-`` deletes the registration (R), the activation (A) or an override type.
    """
    logs = {"registered_alarms": [], "active_alarms": [], "overridden_alarms": []}
    steps = [
        (name, step) for name, script in scripts.items() for step in script.split()
    ]
    for seq, (name, step) in enumerate(steps, first_seq):
        target, _, mode = step[1:].partition(":")
        record = {"seq": seq, "ts": START + timedelta(seconds=seq), "name": name}
        if target == "R":
            table = "registered_alarms"
            value = {"priority": "P3", "location": mode or "Hall"}
        elif target == "A":
            table = "active_alarms"
            value = {"msg": {"kind": "SimpleAlarming"}}
        else:
            kind = "LatchedAlarm" if mode == "other" else f"{target}Alarm"
            table = "overridden_alarms"
            value = {"msg": {"kind": kind, "oneshot": mode == "oneshot"}}
            record["override_type"] = target
        logs[table].append({**record, "value": value if step[0] == "+" else None})
    return logs


def run_sql(site: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(site).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(statement))


def collect_multiset(df) -> Counter:
    """Collect a DataFrame's rows as a multiset, ignoring order but counting duplicates."""
    return Counter(tuple(row) for row in df.collect())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    exact_cols = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    sort_keys = [(name, "ascending") for name in exact_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    actual_rows, expected_rows = (
        Counter(zip(*table.select(exact_cols).to_pydict().values()))
        for table in (actual, expected)
    )
    assert not (
        actual_rows - expected_rows or expected_rows - actual_rows
    ), f"unexpected {list(actual_rows - expected_rows)[:5]}, missing {list(expected_rows - actual_rows)[:5]}"
    for name in set(actual.column_names) - set(exact_cols):
        assert actual[name].to_pylist() == pytest.approx(
            expected[name].to_pylist(), rel=1e-9
        )
