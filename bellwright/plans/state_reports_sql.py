"""SQL equivalents of the jobs in `state_reports`."""

from bellwright.plans.common_sql import (
    ANNUNCIATED_STATES,
    ANNUNCIATIONS_CTE,
    CATALOGUE_CTE,
    HISTORY_CTE,
    RECORDS_CTE,
    STATES_CTE,
    build_states_query,
)

_INTERVALS_CTE = f"""{HISTORY_CTE},
timed AS (
    SELECT name, step, state, max(ts) OVER alarm AS clock,
           step - row_number() OVER (PARTITION BY name, state ORDER BY step) AS run
    FROM history WINDOW alarm AS (PARTITION BY name ORDER BY step)),
runs AS (
    SELECT name, state, min(step) AS first_step, min(clock) AS valid_from, count(*) AS records,
           lead(min(clock)) OVER (PARTITION BY name ORDER BY min(step)) AS valid_to
    FROM timed GROUP BY name, state, run),
intervals AS (
    SELECT name, row_number() OVER (PARTITION BY name ORDER BY first_step) AS interval_no,
           state, valid_from, valid_to, records
    FROM runs WHERE state IS NOT NULL)"""

STATE_INTERVALS_SQL = f"WITH {_INTERVALS_CTE} SELECT * FROM intervals"

TIME_IN_STATE_SQL = f"""
WITH {_INTERVALS_CTE}, {CATALOGUE_CTE},
closed AS (
    SELECT name, state, valid_from, coalesce(valid_to, (SELECT max(ts) FROM log)) AS valid_to
    FROM intervals),
days AS (
    SELECT *, unnest(generate_series(valid_from::DATE, valid_to::DATE, INTERVAL 1 DAY)) AS midnight
    FROM closed),
pieces AS (
    SELECT name, state, midnight::DATE AS day,
           epoch_us(least(valid_to, midnight + INTERVAL 1 DAY))
               - epoch_us(greatest(valid_from, midnight)) AS micros
    FROM days)
SELECT day, location, state, sum(micros) / 1e6 AS seconds, count(DISTINCT name) AS alarms
FROM pieces LEFT JOIN catalogue USING (name) WHERE micros > 0 GROUP BY ALL"""

STATE_TRANSITION_MATRIX_SQL = f"""
WITH {HISTORY_CTE},
moves AS (
    SELECT name,
           coalesce(lag(state) OVER (PARTITION BY name ORDER BY step), 'Absent') AS from_state,
           coalesce(state, 'Absent') AS to_state
    FROM history)
SELECT from_state, to_state, count(*) AS transitions, count(DISTINCT name) AS alarms,
       count(*) / sum(count(*)) OVER (PARTITION BY from_state) AS share
FROM moves WHERE from_state <> to_state GROUP BY from_state, to_state"""

DAILY_STATE_CENSUS_SQL = f"""
WITH {RECORDS_CTE},
so_far AS (
    SELECT * FROM (SELECT DISTINCT ts::DATE AS day FROM records) JOIN records ON ts::DATE <= day)
SELECT day, state, count(*) AS alarms, count(*) FILTER (NOT registered) AS unregistered
FROM ({build_states_query("so_far", "day, name")}) GROUP BY ALL"""

STATE_ROLLUP_SQL = f"""
WITH {STATES_CTE}, {CATALOGUE_CTE},
placed AS (SELECT location, category, state FROM states LEFT JOIN catalogue USING (name)),
levels AS (
    SELECT 'category' AS level, location, category, state FROM placed
    UNION ALL SELECT 'location', location, NULL, state FROM placed
    UNION ALL SELECT 'site', NULL, NULL, state FROM placed)
SELECT level, location, category, state, count(*) AS alarms,
       count(*) / sum(count(*)) OVER (PARTITION BY level, location, category) AS share
FROM levels GROUP BY level, location, category, state"""

OPERATOR_ALARM_LIST_SQL = f"""
WITH {_INTERVALS_CTE}, {CATALOGUE_CTE}
SELECT name, state, valid_from AS since, location, priority, correctiveaction,
       pointofcontactusername,
       row_number() OVER (PARTITION BY location ORDER BY priority NULLS LAST, valid_from, name)
           AS position
FROM intervals LEFT JOIN catalogue USING (name) WHERE valid_to IS NULL AND state IN {ANNUNCIATED_STATES}"""

OPERATOR_LOAD_SQL = f"""
WITH {ANNUNCIATIONS_CTE}, {CATALOGUE_CTE},
slots AS (
    SELECT location, time_bucket(INTERVAL 10 MINUTE, calls.ts) AS slot, count(*) AS n
    FROM calls LEFT JOIN catalogue USING (name) GROUP BY ALL)
SELECT location, slot::DATE AS day, sum(n)::BIGINT AS calls, max(n) AS peak,
       count(*) FILTER (n > 10) AS overloaded_slots
FROM slots GROUP BY ALL"""

ORPHAN_ALARMS_SQL = f"""
WITH {RECORDS_CTE}, {CATALOGUE_CTE},
live AS (
    SELECT * FROM records QUALIFY seq = max(seq) OVER (PARTITION BY name, slot) AND NOT deleted),
orphans AS (
    SELECT name, bool_or(source = 'active') AS active, count(override_type) AS live_overrides
    FROM live GROUP BY name HAVING NOT bool_or(source = 'registered'))
SELECT orphans.*, min(catalogue.name) AS likely_name
FROM orphans LEFT JOIN catalogue
  ON lower(nfc_normalize(trim(orphans.name, ' '))) = lower(nfc_normalize(trim(catalogue.name, ' ')))
GROUP BY ALL"""
