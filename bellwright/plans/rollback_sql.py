"""SQL equivalent of the job in `rollback`."""

from bellwright.plans.common_sql import STATES_CTE, build_states_query

ROLLBACK_CHANGELOGS_SQL = f"""
WITH {STATES_CTE},
payloads AS (
    SELECT 'registered' AS source, seq, to_json(value)::VARCHAR AS payload FROM registered_alarms
    UNION SELECT 'overridden', seq, to_json(value)::VARCHAR FROM overridden_alarms),
dated AS (SELECT *, ts <= TIMESTAMP '2026-03-27 00:00:00' AS was_there FROM records),
compared AS (
    SELECT source, name, override_type, arg_max_null(payload, seq) AS current,
           arg_max_null(payload, seq) FILTER (was_there) AS target,
           max(seq) FILTER (was_there) AS seq
    FROM dated JOIN payloads USING (source, seq) GROUP BY ALL),
remaining AS (SELECT * FROM dated WHERE was_there OR source = 'active'),
restored AS ({build_states_query("remaining")}),
once_overridden AS (
    SELECT DISTINCT name, 'Normal' AS state FROM records
    WHERE source = 'overridden' AND NOT deleted)
SELECT source, name, override_type,
       CASE WHEN current IS NULL THEN 'restore' WHEN target IS NULL THEN 'remove'
            ELSE 'revert' END AS action,
       if(target IS NULL, NULL, seq) AS target_seq,
       states.state AS old_state, coalesce(restored.state, once_overridden.state) AS new_state
FROM compared LEFT JOIN states USING (name) LEFT JOIN restored USING (name)
LEFT JOIN once_overridden USING (name)
WHERE current IS DISTINCT FROM target"""
