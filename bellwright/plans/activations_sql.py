"""Reference SQL queries for the jobs in `activations`."""

from bellwright.plans.common_sql import (
    CATALOGUE_CTE,
    HISTORY_CTE,
    ONSETS_CTE,
    SPANS_CTE,
)

ACTIVATION_EPISODES_SQL = f"""
WITH {SPANS_CTE}
SELECT start_seq AS onset_seq, name, started, ended, duration_us, updates
FROM spans WHERE source = 'active'"""

ONSET_CONTEXT_SQL = f"""
WITH {HISTORY_CTE}
SELECT h.seq, h.ts, h.name, if(r.value IS NULL, NULL, r.seq) AS registration_seq,
       r.value.priority, r.value.location, state, state NOT IN ('Active', 'Latched') AS suppressed
FROM history h ASOF LEFT JOIN registered_alarms r ON h.name = r.name AND h.seq >= r.seq
WHERE source = 'active' AND NOT was_live"""

TOP_ALARMS_BY_LOCATION_SQL = f"""
WITH {ONSETS_CTE}, {CATALOGUE_CTE}
SELECT name, location,
       row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, name)::INT AS position,
       count(*) AS onsets, count(*) / sum(count(*)) OVER (PARTITION BY location) AS share
FROM onsets LEFT JOIN catalogue USING (name) GROUP BY name, location QUALIFY position <= 10"""

CHATTERING_ALARMS_SQL = f"""
WITH {ONSETS_CTE},
loaded AS (
    SELECT *, count(*) OVER (PARTITION BY name ORDER BY ts RANGE INTERVAL 60 SECOND PRECEDING) AS n
    FROM onsets)
SELECT name, count(*) AS onsets, count(*) FILTER (n >= 3) AS chatter_onsets, max(n) AS peak,
       first(ts ORDER BY n DESC, ts) AS peak_ts
FROM loaded GROUP BY name HAVING peak >= 3"""

DELAY_TUNING_SQL = f"""
WITH {SPANS_CTE},
episodes AS (
    SELECT name, duration_us,
           epoch_us(started) - epoch_us(lag(ended) OVER (PARTITION BY name ORDER BY start_seq))
               AS pause_us
    FROM spans WHERE source = 'active')
SELECT name, delay_s, count(*) AS onsets,
       count(*) FILTER (duration_us < delay_s * 1000000) AS on_delay_spared,
       count(*) FILTER (pause_us < delay_s * 1000000) AS off_delay_spared
FROM (SELECT *, unnest([5, 15, 60]) AS delay_s FROM episodes) GROUP BY ALL"""

ACTIVATION_ANOMALIES_SQL = f"""
WITH {ONSETS_CTE}, daily AS (SELECT name, ts::DATE AS day, count(*) AS n FROM onsets GROUP BY ALL)
SELECT d.name, d.day, d.n AS onsets, coalesce(sum(b.n), 0)::BIGINT AS baseline_total,
       coalesce(max(b.n), 0) AS baseline_max
FROM daily d LEFT JOIN daily b ON b.name = d.name AND b.day BETWEEN d.day - 7 AND d.day - 1
WHERE d.day >= (SELECT min(ts)::DATE + 7 FROM active_alarms)
GROUP BY d.name, d.day, d.n HAVING d.n >= 10 AND d.n > 2 * baseline_max"""
