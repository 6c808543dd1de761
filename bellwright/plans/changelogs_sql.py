"""Reference SQL queries for the jobs in `changelogs`."""

from bellwright.plans.common_sql import (
    CATALOGUE_CTE,
    IS_KNOWN_OVERRIDE_TYPE,
    LOG_CTE,
    RECORDS_CTE,
    build_live_rows_query,
    build_states_query,
)

CHANGELOG_SCAN_SQL = f"WITH {LOG_CTE} SELECT * EXCLUDE (source_rank) FROM log"

REGISTERED_TABLE_SQL = f"""
WITH {CATALOGUE_CTE}
SELECT name, seq, ts, class, priority, category, location, producer.kind AS producer_kind,
       rationale, correctiveaction, filterable, latching, maskedby, pointofcontactusername,
       screenpath
FROM catalogue"""

ACTIVE_TABLE_SQL = f"SELECT name, seq, ts, value.msg.kind FROM ({build_live_rows_query('active_alarms')})"

OVERRIDE_TABLE_SQL = f"""
SELECT name, override_type, seq, ts, value.msg.kind, value.msg.comments, value.msg.oneshot
FROM ({build_live_rows_query("overridden_alarms", "name, override_type")}) WHERE {IS_KNOWN_OVERRIDE_TYPE}"""

OUTER_JOIN_CHAIN_SQL = f"""
SELECT name, string_agg(value, '' ORDER BY topic) AS joined,
       string_agg(topic, '' ORDER BY topic) AS topics
FROM ({build_live_rows_query("alarm_notes", "name, topic")}) WHERE topic IN ('a', 'b', 'c', 'd')
GROUP BY name"""

COMPACT_CHANGELOG_SQL = f"""
WITH {LOG_CTE}
SELECT source, seq, ts, name, override_type, deleted FROM log WHERE name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source, name, override_type ORDER BY seq DESC) = 1"""

REBUILD_AFTER_PURGE_SQL = f"""
WITH {RECORDS_CTE},
marked AS (
    SELECT *, seq = max(seq) OVER (PARTITION BY name, slot) AND NOT deleted AS remains
    FROM records),
remaining AS (SELECT * FROM marked WHERE remains)
SELECT name, state, count(*) FILTER (remains) AS kept, count(*) FILTER (NOT remains) AS purged
FROM ({build_states_query("remaining")}) JOIN marked USING (name) GROUP BY name, state"""

VALIDATE_OVERRIDE_TYPES_SQL = f"""
SELECT DISTINCT seq, name, override_type, value IS NULL AS deleted,
       if(override_type IS NULL, 'null_type', 'unknown_type') AS reason
FROM overridden_alarms WHERE override_type IS NULL OR NOT {IS_KNOWN_OVERRIDE_TYPE}"""

CHANGELOG_HEALTH_SQL = f"""
WITH {RECORDS_CTE},
seen AS (
    SELECT source, seq, ts::DATE AS day, count(*) AS copies FROM log GROUP BY ALL),
judged AS (
    SELECT *, ts < max(ts) OVER (PARTITION BY name, slot ORDER BY seq) AS is_late FROM records)
SELECT source, day, sum(copies)::BIGINT AS rows_read, sum(copies - 1)::BIGINT AS repeats,
       count(*) FILTER (slot IS NULL) AS unusable,
       count(*) FILTER (NOT deleted AND NOT was_live) AS inserts,
       count(*) FILTER (NOT deleted AND was_live) AS replacements,
       count(*) FILTER (deleted AND was_live) AS deletes,
       count(*) FILTER (deleted AND NOT was_live) AS noop_deletes,
       count(*) FILTER (is_late) AS late
FROM seen LEFT JOIN judged USING (source, seq) GROUP BY source, day"""

WATERMARK_LOSSES_SQL = f"""
WITH {LOG_CTE},
lagging AS (
    SELECT source,
           epoch_us(max(ts) OVER (PARTITION BY source ORDER BY seq)) - epoch_us(ts) AS lag_us
    FROM (SELECT DISTINCT source, seq, ts FROM log))
SELECT source, delay_s, count(*) AS records,
       count(*) FILTER (lag_us > delay_s::BIGINT * 1000000) AS lost
FROM (SELECT *, unnest([0, 60, 3600, 86400, 604800]) AS delay_s FROM lagging) GROUP BY ALL"""

REGISTRATION_CHANGES_SQL = """
WITH fields AS (
    SELECT seq, ts, name, value IS NOT NULL AS live,
           unnest(['class', 'priority', 'category', 'location', 'producer', 'rationale',
                   'correctiveaction', 'filterable', 'latching', 'maskedby',
                   'pointofcontactusername', 'screenpath']) AS field,
           unnest([value.class, value.priority, value.category, value.location, value.producer.kind,
                   value.rationale, value.correctiveaction, value.filterable::VARCHAR,
                   value.latching::VARCHAR, value.maskedby, value.pointofcontactusername,
                   value.screenpath]) AS new_value
    FROM (SELECT DISTINCT * FROM registered_alarms WHERE name IS NOT NULL))
SELECT seq, field, ts, name, lag(new_value) OVER edits AS old_value, new_value
FROM fields
WINDOW edits AS (PARTITION BY name, field ORDER BY seq)
QUALIFY live AND lag(live) OVER edits AND old_value IS DISTINCT FROM new_value"""
