"""Reference SQL for the job in `incremental`."""

from bellwright.plans.common_sql import RECORDS_CTE, build_states_query

INCREMENTAL_STATE_MERGE_SQL = f"""
WITH {RECORDS_CTE},
weeks AS (SELECT DISTINCT date_trunc('week', ts)::DATE AS week_start FROM records),
loaded_before AS (SELECT * FROM weeks JOIN records ON ts::DATE < week_start),
loaded_after AS (SELECT * FROM weeks JOIN records ON ts::DATE < week_start + 7),
earlier AS ({build_states_query("loaded_before", "week_start, name")}),
later AS ({build_states_query("loaded_after", "week_start, name")})
SELECT week_start, name,
       CASE WHEN earlier.state IS NULL THEN 'insert' WHEN later.state IS NULL THEN 'delete'
            ELSE 'update' END AS change,
       earlier.state AS old_state, later.state AS new_state
FROM earlier FULL JOIN later USING (week_start, name)
WHERE earlier.state IS DISTINCT FROM later.state"""
