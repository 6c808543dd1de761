"""Reference Avro codec for single values, used to build test frames and check the vectorized reader.

A record inside a union is represented as a dict whose ``kind`` is the record's name.
"""

import io
import json

OVERRIDE_TYPES = [
    "Latched",
    "OffDelayed",
    "Shelved",
    "OnDelayed",
    "Masked",
    "Filtered",
    "Disabled",
]


def record(kind: str, /, **fields) -> dict:
    field_schemas = [{"name": name, "type": schema} for name, schema in fields.items()]
    return {"type": "record", "name": kind, "fields": field_schemas}


def enum(name: str, symbols: list[str]) -> dict:
    return {"type": "enum", "name": name, "symbols": symbols}


def _build_override_schema(**shelve_fields) -> dict:
    fields = {"Shelved": shelve_fields, "Disabled": {"comments": _NULLABLE_STRING}}
    branches = [
        record(f"{name}Alarm", **fields.get(name, {})) for name in OVERRIDE_TYPES
    ]
    return record("Override", msg=["null", *branches])


_NULLABLE_STRING = ["null", "string"]
_BASE_REGISTRATION_FIELDS = {
    "priority": ["null", enum("Priority", ["P1", "P2", "P3"])],
    "producer": ["null", record("SimpleProducer")],
    "rationale": _NULLABLE_STRING,
}
REGISTRY = {
    "00000001": (
        "registered-value",
        record("Registration", **_BASE_REGISTRATION_FIELDS),
    ),
    "000001FF": (
        "registered-value",
        record(
            "Registration",
            maskedby=_NULLABLE_STRING,
            **_BASE_REGISTRATION_FIELDS,
            latching=["boolean", "null"],
        ),
    ),
    "00000002": (
        "active-value",
        record("Activation", msg=["null", record("SimpleAlarming")]),
    ),
    "00000003": (
        "overridden-key",
        record("Key", name="string", type=enum("Type", OVERRIDE_TYPES)),
    ),
    "F0000003": (
        "overridden-key",
        record("Key", type=enum("Type", ["Snoozed", *OVERRIDE_TYPES]), name="string"),
    ),
    "00000004": (
        "overridden-value",
        _build_override_schema(comments=_NULLABLE_STRING, oneshot="boolean"),
    ),
    "00000005": (
        "overridden-value",
        _build_override_schema(ticket=["null", "long"], oneshot="boolean"),
    ),
}


def registry_rows(registry: dict = REGISTRY) -> list[dict]:
    return [
        {
            "schema_id": schema_id,
            "subject": subject,
            "schema_version": version,
            "definition": json.dumps(schema),
        }
        for version, (schema_id, (subject, schema)) in enumerate(registry.items(), 1)
    ]


def encode_frame(schema_id: str, value: dict, registry: dict = REGISTRY) -> bytes:
    return b"\0" + bytes.fromhex(schema_id) + encode(registry[schema_id][1], value)


def encode(schema, value) -> bytes:
    if isinstance(schema, list):
        index = next(i for i, branch in enumerate(schema) if _fits(branch, value))
        return encode("long", index) + encode(schema[index], value)
    if schema == "null":
        return b""
    if schema == "boolean":
        return bytes([bool(value)])
    if schema == "string":
        return encode("long", len(value.encode())) + value.encode()
    if schema == "long":
        remaining = (value << 1) ^ (value >> 63)
        encoded = b""
        while remaining > 127:
            remaining, encoded = remaining >> 7, encoded + bytes(
                [remaining & 127 | 128]
            )
        return encoded + bytes([remaining])
    if schema["type"] == "enum":
        return encode("long", schema["symbols"].index(value))
    return b"".join(
        encode(field["type"], value.get(field["name"])) for field in schema["fields"]
    )


def _fits(branch, value) -> bool:
    if isinstance(value, dict):
        return isinstance(branch, dict) and branch["name"] == value["kind"]
    return (branch == "null") == (value is None)


def decode_frame(data: bytes | None, subject: str, registry: dict) -> dict | None:
    """Decode the record in a frame, or return None if the frame is invalid."""
    registered_subject, schema = registry.get(
        (data or b"")[1:5].hex().upper(), (None, None)
    )
    if registered_subject != subject or data[0] != 0:
        return None
    try:
        return _decode(schema, io.BytesIO(data[5:]))
    except (LookupError, UnicodeDecodeError):
        return None


def _decode(schema, stream: io.BytesIO):
    if isinstance(schema, list):
        return _decode(dict(enumerate(schema))[_decode("long", stream)], stream)
    if schema == "null":
        return None
    if schema == "boolean":
        return [False, True][stream.read(1)[0]]
    if schema == "long":
        zigzag = 0
        for shift in range(0, 70, 7):
            byte = stream.read(1)[0]
            zigzag = (zigzag | (byte & 127) << shift) % 2**64
            if byte < 128:
                return (zigzag >> 1) ^ -(zigzag & 1)
        raise IndexError("the number does not end")
    if schema == "string":
        size = _decode("long", stream)
        if not 0 <= size <= len(stream.getbuffer()) - stream.tell():
            raise IndexError("the string does not fit")
        return stream.read(size).decode()
    if schema["type"] == "enum":
        return dict(enumerate(schema["symbols"]))[_decode("long", stream)]
    fields = {
        field["name"]: _decode(field["type"], stream) for field in schema["fields"]
    }
    return {"kind": schema["name"], **fields}
