"""Reference SQL for the jobs in `floods`."""

from bellwright.plans.common_sql import CATALOGUE_CTE, ONSETS_CTE

_FLOOD_ONSETS_CTE = f"""{ONSETS_CTE}, {CATALOGUE_CTE},
flooded AS (
    SELECT onsets.*, screenpath, category, time_bucket(INTERVAL 10 MINUTE, onsets.ts) AS slot
    FROM onsets JOIN catalogue USING (name) WHERE screenpath IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY screenpath, slot) >= 10),
flood_onsets AS (
    SELECT *, slot - INTERVAL 10 MINUTE * dense_rank() OVER (PARTITION BY screenpath ORDER BY slot)
              AS flood
    FROM flooded)"""

_COACTIVATION_PAIRS_CTE = f"""{ONSETS_CTE}, {CATALOGUE_CTE},
minutes AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS total
    FROM (SELECT DISTINCT name, screenpath, maskedby, date_trunc('minute', onsets.ts) AS minute
          FROM onsets JOIN catalogue USING (name))),
pairs AS (
    SELECT a.name AS name_a, b.name AS name_b, screenpath, count(*) AS together,
           count(*) / (a.total + b.total - count(*)) AS similarity,
           (a.maskedby = b.name OR b.maskedby = a.name) IS TRUE AS already_masked
    FROM minutes a JOIN minutes b USING (screenpath, minute) WHERE a.name < b.name
    GROUP BY a.name, b.name, screenpath, a.total, b.total, a.maskedby, b.maskedby
    HAVING together >= 3)"""

ALARM_FLOODS_SQL = f"""
WITH {_FLOOD_ONSETS_CTE}
SELECT screenpath, min(slot) AS flood_start, max(slot) + INTERVAL 10 MINUTE AS flood_end,
       count(*) AS onsets, count(DISTINCT name) AS alarms,
       first(name ORDER BY ts, seq) AS first_alarm
FROM flood_onsets GROUP BY screenpath, flood"""

FLOOD_SEQUENCE_PATTERNS_SQL = f"""
WITH RECURSIVE {_FLOOD_ONSETS_CTE},
items AS (
    SELECT screenpath, flood, category, min((ts, seq)) AS place
    FROM flood_onsets WHERE category IS NOT NULL GROUP BY ALL),
patterns AS (
    SELECT screenpath, flood, category AS pattern, 1 AS length, place FROM items
    UNION ALL
    SELECT screenpath, flood, pattern || '>' || category, length + 1, items.place
    FROM patterns JOIN items USING (screenpath, flood) WHERE items.place > patterns.place)
SELECT pattern, length, count(*) AS floods FROM patterns WHERE length >= 2 GROUP BY pattern, length
HAVING floods >= 2
   AND floods * 50 >= (SELECT count(DISTINCT (screenpath, flood)) FROM flood_onsets)"""

COACTIVATION_PAIRS_SQL = f"WITH {_COACTIVATION_PAIRS_CTE} SELECT * FROM pairs"

COACTIVATION_GROUPS_SQL = f"""
WITH RECURSIVE {_COACTIVATION_PAIRS_CTE},
links AS (
    SELECT unnest([name_a, name_b]) AS name, unnest([name_b, name_a]) AS other
    FROM pairs WHERE similarity >= 0.25),
reached AS (
    SELECT name, other FROM links
    UNION
    SELECT reached.name, links.other FROM reached JOIN links ON links.name = reached.other)
SELECT name, min(other) AS group_name, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.name = reached.name) AS links
FROM reached GROUP BY name"""
