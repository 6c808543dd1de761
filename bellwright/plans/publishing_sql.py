"""SQL equivalents of the jobs in `publishing`."""

from bellwright.plans.common_sql import HISTORY_CTE, STATES_CTE, build_live_rows_query

STATE_SINK_SQL = f"""
WITH {HISTORY_CTE},
written AS (
    SELECT DISTINCT name, 'old' AS origin, seq AS place, value IS NULL AS deleted,
           value.type AS state
    FROM published_states WHERE name IS NOT NULL
    UNION ALL
    SELECT name, 'new', step, state IS NULL, state FROM history)
SELECT name, state, origin, count(*) OVER (PARTITION BY name) AS records FROM written
QUALIFY row_number() OVER (PARTITION BY name ORDER BY origin, place DESC) = 1 AND NOT deleted"""

LIST_STATES_SQL = f"""
SELECT name, value.type AS state,
       name || '={{"type": ' || coalesce('"' || value.type || '"', 'null') || '}}' AS line
FROM ({build_live_rows_query("published_states")})"""

RECONCILE_PUBLISHED_STATES_SQL = f"""
WITH {STATES_CTE}
SELECT name,
       CASE WHEN value IS NULL THEN 'missing' WHEN state IS NULL THEN 'obsolete'
            ELSE 'differs' END AS finding,
       value.type AS published_state, state AS computed_state
FROM ({build_live_rows_query("published_states")}) FULL JOIN states USING (name)
WHERE (value.type = state) IS NOT TRUE"""

ENCODE_RECORDS_SQL = """
WITH indexed AS (
    SELECT *, list_position(
        ['Active', 'ContinuousShelved', 'Disabled', 'Filtered', 'Latched', 'Masked', 'Normal',
         'NormalContinuousShelved', 'NormalDisabled', 'NormalFiltered', 'NormalLatched',
         'OffDelayed', 'OnDelayed', 'OneShotShelved'], value.type) - 1 AS symbol
    FROM published_states)
SELECT DISTINCT seq, hex(encode(name)) AS key_hex,
       '000000000F' || lpad(hex(2 * symbol), 2, '0') AS value_hex
FROM indexed WHERE name IS NOT NULL AND (value IS NULL OR symbol IS NOT NULL)"""
