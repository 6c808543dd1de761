"""SQL equivalents of the jobs in `serialized` that do not require Avro decoding."""

from bellwright.plans.common_sql import IS_KNOWN_OVERRIDE_TYPE, build_states_query


def _json_string_expr(json_col: str, path: str) -> str:
    return f"if(json_type({json_col}, '$.{path}') = 'VARCHAR', {json_col} ->> '$.{path}', NULL)"


def _json_boolean_expr(json_col: str, path: str) -> str:
    value_expr = f"({json_col} ->> '$.{path}') = 'true'"
    return f"if(json_type({json_col}, '$.{path}') = 'BOOLEAN', {value_expr}, NULL)"


_DECODED_CTE = f"""
documents AS (
    SELECT DISTINCT *, if(json_valid(key_text), key_text, 'null') AS key_json,
           if(json_valid(value_text), value_text, 'null') AS value_json
    FROM json_records),
keyed AS (
    SELECT *,
           CASE WHEN source IN ('registered', 'active') THEN key_text
                WHEN source = 'overridden' THEN {_json_string_expr("key_json", "name")} END AS name,
           if(source = 'overridden' AND name IS NOT NULL, {_json_string_expr("key_json", "type")}, NULL)
               AS override_type
    FROM documents),
judged AS (
    SELECT *,
           CASE WHEN name IS NULL THEN 'bad_key'
                WHEN source = 'overridden' AND ({IS_KNOWN_OVERRIDE_TYPE}) IS NOT TRUE THEN 'bad_type'
                WHEN value_text IS NULL THEN 'tombstone'
                WHEN json_type(value_json) <> 'OBJECT' THEN 'bad_value' ELSE 'ok' END AS status,
           if(status = 'ok' AND source = 'registered', value_json, NULL) AS registration,
           if(status = 'ok' AND source <> 'registered', value_json, NULL) AS message,
           if(status = 'ok' AND source = 'overridden', value_json, NULL) AS override
    FROM keyed),
decoded AS (
    SELECT source, seq, status, name, override_type,
           coalesce({_json_string_expr("message", "msg.kind")},
                    {_json_string_expr("registration", "producer.kind")}) AS kind,
           {_json_string_expr("override", "msg.comments")} AS comments,
           {_json_boolean_expr("override", "msg.oneshot")} AS oneshot,
           {_json_string_expr("registration", "class")} AS class,
           {_json_string_expr("registration", "priority")} AS priority,
           {_json_string_expr("registration", "category")} AS category,
           {_json_string_expr("registration", "location")} AS location,
           {_json_string_expr("registration", "rationale")} AS rationale,
           {_json_string_expr("registration", "correctiveaction")} AS correctiveaction,
           {_json_boolean_expr("registration", "filterable")} AS filterable,
           {_json_boolean_expr("registration", "latching")} AS latching,
           {_json_string_expr("registration", "maskedby")} AS maskedby,
           {_json_string_expr("registration", "pointofcontactusername")} AS pointofcontactusername,
           {_json_string_expr("registration", "screenpath")} AS screenpath
    FROM judged)"""

DECODE_JSON_RECORDS_SQL = f"WITH {_DECODED_CTE} SELECT * FROM decoded"

JSON_STATE_LOAD_SQL = f"""
WITH {_DECODED_CTE},
accepted AS (
    SELECT source, seq, name, coalesce(override_type, source) AS slot,
           status = 'tombstone' AS deleted, if(kind = 'ShelvedAlarm', oneshot, NULL) AS oneshot
    FROM decoded WHERE status IN ('ok', 'tombstone'))
SELECT name, registered, active, state,
       count(*) FILTER (status IN ('bad_type', 'bad_value')) AS rejected
FROM ({build_states_query("accepted")}) JOIN decoded USING (name) GROUP BY ALL"""

SCHEMA_VERSION_USAGE_SQL = """
WITH marked AS (
    SELECT *, substr(hex(value_bytes), 3, 8) AS schema_id,
           row_number() OVER (PARTITION BY source, key_bytes
                              ORDER BY log_offset DESC, shard DESC) = 1
               AND key_bytes IS NOT NULL AS survives
    FROM (SELECT DISTINCT * FROM wire_records))
SELECT source, schema_id, subject, schema_version, count(*) AS records,
       count(*) FILTER (survives) AS surviving, min(ts) AS first_ts, max(ts) AS last_ts
FROM marked LEFT JOIN wire_schemas USING (schema_id)
WHERE octet_length(value_bytes) >= 5 AND hex(value_bytes) LIKE '00%' GROUP BY ALL"""
