"""SQL equivalents of the jobs in `states`."""

from bellwright.plans.common_sql import (
    FLAGS,
    HISTORY_CTE,
    RECORDS_CTE,
    STATES_CTE,
    build_live_rows_query,
    build_states_query,
)

EFFECTIVE_STATE_SQL = f"WITH {STATES_CTE} SELECT * FROM states"

STATE_HISTORY_SQL = (
    f"WITH {HISTORY_CTE} SELECT source, seq, ts, name, state FROM history"
)

STATE_AUDIT_SQL = f"""
WITH {HISTORY_CTE}
SELECT source, seq, ts, name, override_type, deleted, {FLAGS}, state FROM history"""

STATE_AS_OF_SQL = f"""
WITH {RECORDS_CTE},
dated AS (SELECT * FROM records WHERE ts <= TIMESTAMP '2026-03-16 12:00:00'),
registrations AS (SELECT * FROM registered_alarms WHERE ts <= TIMESTAMP '2026-03-16 12:00:00')
SELECT name, state, value.priority, value.location
FROM ({build_states_query("dated")}) LEFT JOIN ({build_live_rows_query("registrations")}) USING (name)"""

EVENT_TIME_DISAGREEMENTS_SQL = f"""
WITH {STATES_CTE}, timed AS ({build_states_query("records", newest_first="ts DESC, seq DESC")})
SELECT name, states.state AS arrival_state, timed.state AS event_time_state
FROM states FULL JOIN timed USING (name) WHERE states.state IS DISTINCT FROM timed.state"""
