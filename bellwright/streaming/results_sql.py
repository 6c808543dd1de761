"""Reference SQL for each streaming job's expected output after processing all records."""

from bellwright.plans.common_sql import (
    ANNUNCIATIONS_CTE,
    CATALOGUE_CTE,
    HISTORY_CTE,
    LOG_CTE,
    SPANS_CTE,
    STATES_CTE,
)
from bellwright.plans.criteria_sql import AGGREGATE_OVERRIDES_SQL
from bellwright.plans.states_sql import STATE_HISTORY_SQL

STATE_STREAM_SQL = STATE_HISTORY_SQL

BOOTSTRAP_STATE_STREAM_SQL = f"""
WITH {HISTORY_CTE}
SELECT source, seq, ts, name, state FROM history
WHERE seq >= (SELECT min(seq) FROM records WHERE ts >= TIMESTAMP '2026-03-23 00:00:00')"""

ANNUNCIATION_STREAM_SQL = f"""
WITH {ANNUNCIATIONS_CTE}
SELECT c.*, r.value.priority, r.value.pointofcontactusername
FROM calls c ASOF LEFT JOIN registered_alarms r ON c.name = r.name AND c.seq >= r.seq"""

OUTER_JOIN_CHAIN_STREAM_SQL = """
WITH notes AS (
    SELECT *, lag(value) OVER note AS old_value, lead(seq) OVER note AS next_seq
    FROM (SELECT DISTINCT * FROM alarm_notes
          WHERE name IS NOT NULL AND topic IN ('a', 'b', 'c', 'd'))
    WINDOW note AS (PARTITION BY name, topic ORDER BY seq))
SELECT c.seq, c.name, string_agg(n.value, '' ORDER BY n.topic) AS joined
FROM notes c JOIN notes n
  ON n.name = c.name AND n.seq <= c.seq AND (n.next_seq IS NULL OR n.next_seq > c.seq)
WHERE c.value IS NOT NULL OR c.old_value IS NOT NULL GROUP BY c.seq, c.name"""

STATE_TABLE_STREAM_SQL = f"""
WITH {STATES_CTE}
SELECT name, state, max(seq) AS last_seq FROM states JOIN records USING (name) GROUP BY ALL"""

OVERRIDE_FLAGS_STREAM_SQL = (
    f"SELECT * EXCLUDE (live_overrides) FROM ({AGGREGATE_OVERRIDES_SQL})"
)

STATE_COUNTS_STREAM_SQL = f"""
WITH {STATES_CTE}, {CATALOGUE_CTE}
SELECT location, state, count(*) AS alarms FROM states LEFT JOIN catalogue USING (name)
GROUP BY ALL"""

CHANGELOG_ARCHIVE_STREAM_SQL = f"""
WITH {LOG_CTE}
SELECT source, ts::DATE AS day, count(*) AS records, count(*) FILTER (deleted) AS tombstones,
       min(seq) AS min_seq, max(seq) AS max_seq
FROM (SELECT DISTINCT * FROM log) GROUP BY ALL"""

ACTIVATION_RATE_STREAM_SQL = f"""
WITH {CATALOGUE_CTE},
messages AS (
    SELECT name, time_bucket(INTERVAL 15 MINUTE, ts) - INTERVAL 15 MINUTE * unnest([0, 1, 2, 3])
                 AS window_start
    FROM (SELECT DISTINCT * FROM active_alarms WHERE name IS NOT NULL AND value IS NOT NULL))
SELECT location, window_start, count(*) AS messages
FROM messages LEFT JOIN catalogue USING (name) GROUP BY ALL"""

ACTIVATION_BURSTS_STREAM_SQL = """
WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY name ORDER BY ts) + INTERVAL 60 SECOND AS opens
    FROM (SELECT DISTINCT * FROM active_alarms WHERE name IS NOT NULL)),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY name ORDER BY ts) AS burst FROM marked)
SELECT name, min(ts) AS burst_start, max(ts) AS burst_end, count(*) AS records,
       count(*) FILTER (value IS NULL) AS tombstones
FROM numbered GROUP BY name, burst HAVING count(*) >= 6"""

OVERDUE_LATCH_STREAM_SQL = f"""
WITH {SPANS_CTE}
SELECT start_seq AS seq, name, started + INTERVAL 30 MINUTE AS deadline, ended AS acknowledged_ts
FROM spans
WHERE slot = 'Latched' AND coalesce(ended, (SELECT max(ts) FROM overridden_alarms)) > deadline"""
