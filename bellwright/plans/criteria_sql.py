"""Reference SQL for the jobs in `criteria`."""

from bellwright.plans.common_sql import (
    FLAGS,
    OVERRIDE_FLAGS,
    RECORDS_CTE,
    STATE_EXPR,
    STATES_CTE,
    render_flag_columns,
    build_live_rows_query,
)

_LIVE_CRITERIA_CTE = f"""{RECORDS_CTE},
criteria AS (
    SELECT source, name, override_type, {render_flag_columns("slot = '{slot}' AND {test}")}
    FROM records QUALIFY seq = max(seq) OVER (PARTITION BY name, slot) AND NOT deleted)"""

_STORED_CRITERIA_CTE = f"""stored AS (
    SELECT DISTINCT seq, name, value IS NULL AS deleted, value.name AS value_name,
           {render_flag_columns("value.{flag} IS TRUE")}
    FROM criteria_log)"""

_CRITERIA_SIDES_CTE = f"""live AS ({build_live_rows_query("criteria_log", "name, side")}),
l AS (SELECT name, value FROM live WHERE side = 'left'),
r AS (SELECT name, value FROM live WHERE side = 'right')"""

REGISTERED_CRITERIA_SQL = f"""
WITH {_LIVE_CRITERIA_CTE} SELECT name, {FLAGS} FROM criteria WHERE source = 'registered'"""

ACTIVE_CRITERIA_SQL = f"""
WITH {_LIVE_CRITERIA_CTE} SELECT name, {FLAGS} FROM criteria WHERE source = 'active'"""

OVERRIDE_CRITERIA_SQL = f"""
WITH {_LIVE_CRITERIA_CTE}
SELECT name, override_type, {FLAGS} FROM criteria WHERE source = 'overridden'"""

SHELVED_CRITERIA_SQL = f"""
WITH {RECORDS_CTE}
SELECT seq, name, deleted, oneshot IS TRUE AS oneshot_shelved,
       oneshot IS FALSE AS continuous_shelved
FROM records WHERE slot = 'Shelved'"""

AGGREGATE_OVERRIDES_SQL = f"""
WITH {_LIVE_CRITERIA_CTE},
collapsed AS (
    SELECT name, {render_flag_columns("bool_or({flag} IS TRUE)")}, count(override_type) AS live_overrides
    FROM (SELECT DISTINCT name FROM records WHERE source = 'overridden' AND NOT deleted)
    LEFT JOIN criteria USING (name) GROUP BY name)
SELECT name, {OVERRIDE_FLAGS}, live_overrides FROM collapsed"""

RETRACT_OVERRIDES_SQL = f"""
WITH {RECORDS_CTE},
steps AS (
    SELECT *, 'subtract' AS step FROM records WHERE source = 'overridden' AND was_live
    UNION ALL
    SELECT *, 'add' FROM records WHERE source = 'overridden' AND NOT deleted),
traced AS (
    SELECT *, {render_flag_columns(
        "last_value(if(slot = '{slot}', step = 'add' AND {test}, NULL) IGNORE NULLS) "
        "OVER alarm IS TRUE"
    )}
    FROM steps WINDOW alarm AS (PARTITION BY name ORDER BY seq, step DESC))
SELECT seq, step, name, override_type, {OVERRIDE_FLAGS} FROM traced"""

JOIN_REGISTERED_ACTIVE_SQL = f"""
WITH {_LIVE_CRITERIA_CTE}
SELECT name, {render_flag_columns("bool_or({flag})")}
FROM criteria WHERE source <> 'overridden' GROUP BY name"""

JOIN_OVERRIDES_SQL = f"""
WITH {STATES_CTE}
SELECT name,
       CASE WHEN NOT (registered OR active) THEN 'override'
            WHEN name IN (SELECT name FROM records WHERE source = 'overridden' AND NOT deleted)
            THEN 'both' ELSE 'base' END AS sides,
       {FLAGS}
FROM states"""

COMPUTE_STATE_SQL = f"WITH {_STORED_CRITERIA_CTE} SELECT seq, if(deleted, NULL, {STATE_EXPR}) AS state FROM stored"

FORMAT_CRITERIA_SQL = f"""
WITH {_STORED_CRITERIA_CTE}
SELECT seq, '[' || concat_ws(',', coalesce(value_name, 'null'), {FLAGS}, {STATE_EXPR}) || ']' AS line
FROM stored WHERE NOT deleted"""

KEY_INTO_VALUE_SQL = f"""
WITH {_STORED_CRITERIA_CTE}
SELECT seq, name AS value_name, {FLAGS} FROM stored WHERE name IS NOT NULL AND NOT deleted"""

MERGE_CRITERIA_SQL = f"""
WITH {_CRITERIA_SIDES_CTE}
SELECT name, coalesce(r.value.name, l.value.name) AS value_name,
       {render_flag_columns("l.value.{flag} IS TRUE OR r.value.{flag} IS TRUE")}
FROM l FULL JOIN r USING (name)"""

SUBTRACT_CRITERIA_SQL = f"""
WITH {_CRITERIA_SIDES_CTE}
SELECT name, if(r.value.name IS NULL, l.value.name, NULL) AS value_name,
       {render_flag_columns("l.value.{flag} IS TRUE AND r.value.{flag} IS NOT TRUE")}
FROM l LEFT JOIN r USING (name)"""
