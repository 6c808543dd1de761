"""Generate a small synthetic site dataset with a high rate of edge cases.

One hot-key alarm produces a third of the records. The data also includes ``seq`` values shared
across the three logs, timestamp jumps and ties, duplicate records, near-identical names, masking
cycles, and corrupt serialized records.
"""

import json
import random
from datetime import datetime, timedelta

from tests.avro_by_hand import OVERRIDE_TYPES, encode_frame, registry_rows
from tests.support import FLAG_NAMES, write_tables

NAMES = ["", " pump", "pump", "PUMP ", "café", "café", 'a="b",c', "\U0001f514", "～"]
NAMES += [f"alarm{number}" for number in range(31)]

# The first period runs into the hour skipped by New York's DST transition.
BUSY_TIMES = [datetime(2026, 3, 8, 1, 55)] + [
    datetime(2026, 3, day, hour, 50)
    for day, hour in ((8, 23), (16, 11), (22, 23), (27, 4))
]


def write_edge_case_site(folder, seed: int = 7) -> str:
    rng = random.Random(seed)
    logs = _generate_alarm_logs(rng)
    tables = {
        **logs,
        "published_states": _generate_auxiliary_log(
            rng, lambda: {"value": _randomly_null(rng, _random_published_state(rng))}
        ),
        "criteria_log": _generate_auxiliary_log(
            rng,
            lambda: {
                "side": rng.choice(["left", "right", "left", "right", "Left"]),
                "value": _randomly_null(rng, _random_criteria(rng)),
            },
        ),
        "alarm_notes": _generate_auxiliary_log(
            rng,
            lambda: {
                "topic": rng.choice("abcde"),
                "value": rng.choice([None, None, None, "", " ", "x", "ü"]),
            },
        ),
        "json_records": _generate_json_records(rng, logs),
        "wire_records": _generate_wire_records(rng),
    }
    for rows in tables.values():
        rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
    return write_tables(folder, **tables, wire_schemas=registry_rows())


def _randomly_null(rng, value, null_rate=0.2):
    return None if rng.random() < null_rate else value


def _random_name(rng):
    draw = rng.random()
    if draw < 0.33:
        return "alarm0"
    return (
        f"rare{rng.randrange(60)}"
        if draw < 0.38
        else _randomly_null(rng, rng.choice(NAMES), 0.02)
    )


def _generate_alarm_logs(rng) -> dict[str, list[dict]]:
    logs = {"registered_alarms": [], "active_alarms": [], "overridden_alarms": []}
    seq = 2**62
    for current_ts in BUSY_TIMES:
        for _ in range(600):
            seq += rng.randint(1, 9)
            current_ts += timedelta(
                seconds=rng.choices([0, 1, 5, 60, 1800], [30, 40, 26, 3.5, 0.5])[0]
            )
            delay = rng.choices([0, 0.000001, 61, 5 * 86400], [85, 5, 6, 4])[0]
            record = {
                "seq": seq,
                "ts": current_ts - timedelta(seconds=delay),
                "name": _random_name(rng),
            }
            if rng.random() < 0.15:
                value = _randomly_null(rng, _random_registration(rng))
                logs["registered_alarms"].append({**record, "value": value})
            if rng.random() < 0.8:
                value = {
                    "msg": _randomly_null(
                        rng, {"kind": _randomly_null(rng, "SimpleAlarming")}
                    )
                }
                logs["active_alarms"].append(
                    {**record, "value": _randomly_null(rng, value, 0.45)}
                )
            if rng.random() < 0.35:
                logs["overridden_alarms"].append({**record, **_random_override(rng)})
    _add_alarm_flood(logs, seq)
    return logs


def _add_alarm_flood(logs: dict[str, list[dict]], seq: int) -> None:
    """Append a chain of alarms whose repeated activations overlap with those of adjacent alarms."""
    for index in range(9):
        name = f"link{index * 4 % 9}"
        records = [
            ("registered_alarms", 0, {"screenpath": "/storm", "category": "Power"})
        ]
        for minute in range(6 * index, 6 * index + 12):
            records += [
                ("active_alarms", minute, {"msg": None}),
                ("active_alarms", minute, None),
            ]
        for table, minute, value in records:
            seq += 1
            ts = BUSY_TIMES[-1] + timedelta(minutes=minute)
            logs[table].append({"seq": seq, "ts": ts, "name": name, "value": value})


def _random_registration(rng) -> dict:
    fields = {
        "class": "General",
        "priority": rng.choice(["P1", "P2", "P3"]),
        "category": rng.choice(["Power", "Cooling", "Optics", "Timing", ""]),
        "location": rng.choice(["Hall", "Hall", "Yard", ""]),
        "producer": {"kind": _randomly_null(rng, "SimpleProducer")},
        "rationale": rng.choice(["Too hot.\nIt may crack.", "No reply", ""]),
        "correctiveaction": rng.choice(["Call someone", "Reset it"]),
        "filterable": rng.random() < 0.5,
        "latching": rng.random() < 0.5,
        "maskedby": rng.choice([*NAMES, "unheard of"]),
        "pointofcontactusername": rng.choice(["tech_1", "tech_2"]),
        "screenpath": rng.choice(["/one", "/one", "/two"]),
    }
    return {field: _randomly_null(rng, value, 0.12) for field, value in fields.items()}


def _random_override(rng) -> dict:
    override_type = rng.choice(
        [*OVERRIDE_TYPES, *["Latched", "Shelved"] * 3, None, "latched", "Snoozed"]
    )
    kind = (
        f"{override_type}Alarm"
        if rng.random() < 0.8
        else rng.choice([None, "ShelvedAlarm"])
    )
    comments = _randomly_null(rng, "noisy")
    oneshot = _randomly_null(rng, rng.random() < 0.6)
    msg = {"kind": kind, "comments": comments, "oneshot": oneshot}
    null_rate = 0.4 if override_type in ("Latched", "Shelved") else 0.75
    value = _randomly_null(rng, {"msg": _randomly_null(rng, msg, 0.1)}, null_rate)
    return {"override_type": override_type, "value": value}


def _random_published_state(rng) -> dict:
    return {
        "type": rng.choice(
            [None, "normal", "Normal", "Active", "OneShotShelved", 'q"uote']
        )
    }


def _random_criteria(rng) -> dict:
    flags = {flag: _randomly_null(rng, rng.random() < 0.3) for flag in FLAG_NAMES}
    return {"name": _randomly_null(rng, _random_name(rng), 0.5), **flags}


def _generate_auxiliary_log(rng, make_fields) -> list[dict]:
    return [
        {
            "seq": seq,
            "ts": rng.choice(BUSY_TIMES),
            "name": _random_name(rng),
            **make_fields(),
        }
        for seq in range(-50, 350)
    ]


def _generate_json_records(rng, logs: dict[str, list[dict]]) -> list[dict]:
    records = []
    for table, rows in logs.items():
        source = table.removesuffix("_alarms")
        for row in rng.sample(rows, 300):
            key = row["name"]
            if source == "overridden":
                key = _corrupt_json(
                    rng, json.dumps({"type": row["override_type"], "name": key})
                )
            value = row["value"] and json.dumps(
                row["value"], indent=rng.choice([None, 1])
            )
            records.append(
                {
                    "seq": row["seq"],
                    "ts": row["ts"],
                    "source": source if rng.random() < 0.98 else source.title(),
                    "key_text": key,
                    "value_text": value and _corrupt_json(rng, value),
                }
            )
    return records


def _corrupt_json(rng, text: str) -> str:
    if rng.random() < 0.7:
        return text
    return rng.choice(
        [
            *(
                "",
                " ",
                "null",
                "link down",
                "7",
                '"text"',
                "{}",
                '{"msg": 3}',
                '{"msg": ["kind"]}',
            ),
            *(
                text[:-1],
                f"[{text}]",
                f"{text} x",
                f"{text}]",
                f"{text},{text}",
                f" {text}\n",
            ),
            text.replace('"', "'"),
            text.replace("true", '"true"').replace('"P1"', "1").replace('"pump"', "5"),
            text.replace('"kind"', '"Kind"').replace('"type"', '"TYPE"'),
            text.replace('"name"', '"n\\u0061me"').replace('"msg"', '"\\u006dsg"'),
            '{"extra": [1, {"kind": "x"}], "_checksum": 1,' + text[1:],
        ]
    )


def _generate_wire_records(rng) -> list[dict]:
    records = []
    for position in range(900):
        source = rng.choice(["registered", "active", "overridden"])
        name = _random_name(rng) or ""
        key = name.encode()
        if source == "registered":
            fields = {
                **_random_registration(rng),
                "producer": _randomly_null(rng, {"kind": "SimpleProducer"}),
            }
            value = encode_frame(rng.choice(["00000001", "000001FF"]), fields)
        elif source == "active":
            value = encode_frame(
                "00000002", {"msg": _randomly_null(rng, {"kind": "SimpleAlarming"})}
            )
        else:
            override_type = rng.choice(
                [*OVERRIDE_TYPES, "Shelved", "Shelved", "Snoozed"]
            )
            key_schema_id = (
                "F0000003" if override_type == "Snoozed" or position % 2 else "00000003"
            )
            key = encode_frame(key_schema_id, {"name": name, "type": override_type})
            msg = {
                "kind": rng.choice(["Shelved", "Shelved", "Disabled", "Masked"])
                + "Alarm",
                "comments": _randomly_null(rng, "\u00fcber" * rng.choice([1, 40])),
                "oneshot": rng.random() < 0.5,
                "ticket": _randomly_null(rng, -(2**63)),
            }
            value = encode_frame(
                rng.choice(["00000004", "00000005"]), {"msg": _randomly_null(rng, msg)}
            )
        records.append(
            {
                # Each offset occurs in both shards, and a key may appear in either shard.
                "log_offset": position // 2,
                "shard": position % 2,
                "ts": BUSY_TIMES[0]
                + timedelta(minutes=position // 9 - rng.choice([0, 0, 0, 30])),
                "source": source if rng.random() < 0.98 else "state",
                "key_bytes": _randomly_null(rng, _corrupt_frame(rng, key), 0.02),
                "value_bytes": _randomly_null(rng, _corrupt_frame(rng, value), 0.45),
            }
        )
    return records


def _corrupt_frame(rng, data: bytes) -> bytes:
    if rng.random() < 0.85:
        return data
    header, body = data[:5], data[5:]
    return rng.choice(
        [
            *(
                b"",
                data[:3],
                data[:-1],
                data + b"\0\1",
                b"\1" + data[1:],
                data[:-1] + b"\xff",
            ),
            *(
                b"\0\0\0\0\x63" + body,
                b"\0\0\0\0\2" + body,
                header + b"\x7e" + body[1:],
            ),
            header + b"\1" + body[1:],
        ]
    )
