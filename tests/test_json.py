"""Test JSON record decoding on synthetic inputs, many of them deliberately malformed."""

import json

import pytest

from bellwright.operators.decoding import decode_json

KEY = '{"name": "pump", "type": "Shelved"}'
SHELVE = '{"msg": {"kind": "ShelvedAlarm", "oneshot": true}}'

# Maps (key, value) to the expected decoded (status, kind, oneshot).
CASES = {
    (KEY, SHELVE): ("ok", "ShelvedAlarm", True),
    (KEY, '\n{ "msg" : {"oneshot":false, "\\u006bind":"x"}, "z": [1e999] } '): (
        "ok",
        "x",
        False,
    ),
    (KEY, '{"msg": {"kind": 7, "oneshot": "true"}}'): ("ok", None, None),
    (KEY, '{"MSG": {"kind": "x"}}'): ("ok", None, None),
    (KEY, '{"msg": "{\\"kind\\": \\"x\\"}"}'): ("ok", None, None),
    (KEY, '{"msg": [{"kind": "x"}]}'): ("ok", None, None),
    (KEY, '{"msg": {"kind": "x"}, "msg": {"kind": "y"}}'): ("ok", "y", None),
    (KEY, '{"msg": {"kind": "x", "kind": "y"}}'): ("ok", "y", None),
    (KEY, None): ("tombstone", None, None),
    (KEY, ""): ("bad_value", None, None),
    (KEY, "null"): ("bad_value", None, None),
    (KEY, SHELVE[:-1]): ("bad_value", None, None),
    (KEY, SHELVE + SHELVE): ("bad_value", None, None),
    (KEY, SHELVE + ',{"_checksum": 0}]'): ("bad_value", None, None),
    (KEY, f"[{SHELVE}]"): ("bad_value", None, None),
    (KEY, '{"msg": NaN}'): ("bad_value", None, None),
    ('{"name": "pump", "type": "shelved"}', None): ("bad_type", None, None),
    ('{"name": "pump", "type": 2}', SHELVE): ("bad_type", None, None),
    ('{"name": 5, "type": "Shelved"}', None): ("bad_key", None, None),
    ("pump", SHELVE): ("bad_key", None, None),
    (None, None): ("bad_key", None, None),
}


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [("overridden", *texts) for texts in CASES]
    records = spark.createDataFrame(
        rows, "source STRING, key_text STRING, value_text STRING"
    )
    return {
        (row.key_text, row.value_text): row for row in decode_json(records).collect()
    }


@pytest.mark.parametrize("texts", CASES, ids=str)
def test_decodes_expected_status_and_fields(decoded, texts):
    row = decoded[texts]
    assert (row.status, row.kind, row.oneshot) == CASES[texts]


def is_one_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def test_decoder_matches_strict_parser_on_single_character_edits_and_truncations(spark):
    valid = '{"msg": {"kind": "a\\nb", "oneshot": true, "z": [1]}, "class": null, "z": {"y": 2}}'
    mutations = {
        valid[:position] + inserted + valid[position + num_removed :]
        for position in range(len(valid) + 1)
        for inserted in ["", *"{}[],:\"'\\x0 \n"]
        for num_removed in (0, 1, len(valid))
    }
    rows = [("overridden", KEY, text) for text in mutations]
    records = spark.createDataFrame(
        rows, "source STRING, key_text STRING, value_text STRING"
    )
    accepted = {
        row.value_text for row in decode_json(records).collect() if row.status == "ok"
    }
    assert sorted(accepted ^ set(filter(is_one_object, mutations))) == []
