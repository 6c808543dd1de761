"""SQL equivalents of the jobs in `overrides`."""

from bellwright.plans.common_sql import (
    CATALOGUE_CTE,
    IS_KNOWN_OVERRIDE_TYPE,
    ONSETS_CTE,
    RECORDS_CTE,
    SPANS_CTE,
    STATE_EXPR,
    STATES_CTE,
    render_flag_columns,
    build_live_rows_query,
)

_LIVE_OVERRIDES_CTE = f"""overrides AS (
    SELECT * FROM ({build_live_rows_query("overridden_alarms", "name, override_type")}) WHERE {IS_KNOWN_OVERRIDE_TYPE})"""

OVERRIDE_REMOVAL_IMPACT_SQL = f"""
WITH {STATES_CTE}, {_LIVE_OVERRIDES_CTE},
cleared AS (
    SELECT name, override_type, state, {render_flag_columns("states.{flag} AND override_type <> '{slot}'")}
    FROM overrides JOIN states USING (name))
SELECT name, override_type, state, {STATE_EXPR} AS state_without, state <> state_without AS deciding
FROM cleared"""

OVERRIDE_POLICY_VIOLATIONS_SQL = f"""
WITH {CATALOGUE_CTE}, {_LIVE_OVERRIDES_CTE},
checked AS (
    SELECT overrides.name, override_type,
           unnest([
               if(override_type = 'Filtered' AND filterable IS FALSE, 'not_filterable', NULL),
               if(override_type = 'Latched' AND latching IS FALSE, 'not_latching', NULL),
               if(override_type = 'Masked' AND catalogue.name IS NOT NULL AND maskedby IS NULL,
                  'no_mask_parent', NULL),
               if(value.msg.kind IS DISTINCT FROM override_type || 'Alarm',
                  'payload_mismatch', NULL)
           ]) AS violation,
           overrides.seq
    FROM overrides LEFT JOIN catalogue ON overrides.name = catalogue.name)
SELECT * FROM checked WHERE violation IS NOT NULL"""

SPENT_ONESHOT_SHELVES_SQL = f"""
WITH {RECORDS_CTE},
shelves AS (
    SELECT name, seq, lead(seq) OVER (PARTITION BY name ORDER BY seq) AS next_seq
    FROM records WHERE slot = 'Shelved' QUALIFY oneshot),
covered AS (
    SELECT s.*, a.seq AS at_seq, NOT a.deleted AND NOT a.was_live AS is_onset,
           min(a.seq) FILTER (a.deleted AND a.was_live) OVER (PARTITION BY s.seq) AS spent_seq
    FROM shelves s JOIN records a
      ON a.name = s.name AND a.seq > s.seq AND a.seq <= coalesce(s.next_seq, a.seq)
    WHERE a.source = 'active')
SELECT seq, name, spent_seq, count(*) FILTER (is_onset AND at_seq > spent_seq) AS later_onsets,
       next_seq IS NULL AS still_live
FROM covered WHERE spent_seq IS NOT NULL GROUP BY seq, name, spent_seq, next_seq
HAVING still_live OR later_onsets > 0"""

OVERRIDE_SPANS_SQL = f"""
WITH {SPANS_CTE}, {ONSETS_CTE}
SELECT start_seq, s.name, slot AS override_type, started, end_seq, ended, updates AS replacements,
       count(o.seq) AS onsets
FROM (SELECT * FROM spans WHERE source = 'overridden') s LEFT JOIN onsets o
  ON o.name = s.name AND o.seq > start_seq AND o.seq <= coalesce(end_seq, 9223372036854775807)
GROUP BY ALL"""

LATCH_ACKNOWLEDGE_TIMES_SQL = f"""
WITH {SPANS_CTE}, {CATALOGUE_CTE},
grouped AS (
    SELECT priority, count(duration_us) AS acknowledged, count(*) - count(duration_us) AS waiting,
           list(duration_us ORDER BY duration_us NULLS LAST) AS waits
    FROM spans LEFT JOIN catalogue USING (name) WHERE slot = 'Latched' GROUP BY priority)
SELECT priority, acknowledged, waiting, waits[(acknowledged + 1) // 2] AS p50_us,
       waits[(9 * acknowledged + 9) // 10] AS p90_us, waits[acknowledged] AS max_us
FROM grouped"""

STALE_CONDITIONS_SQL = f"""
WITH {SPANS_CTE},
aged AS (
    SELECT *, epoch_us((SELECT max(ts) FROM log WHERE source <> 'registered')) - epoch_us(started)
              AS age_us
    FROM spans WHERE source <> 'registered' AND end_seq IS NULL)
SELECT name, if(source = 'active', 'Active', slot) AS condition_type, started AS since,
       age_us // 3600000000 AS age_hours
FROM aged WHERE age_us >= 24 * 3600000000"""
