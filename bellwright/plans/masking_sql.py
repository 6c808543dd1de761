"""Reference SQL for the jobs in `masking`, traversing the hierarchy with a recursive CTE."""

from bellwright.plans.common_sql import CATALOGUE_CTE, ONSETS_CTE, build_live_rows_query

_MASK_ANCESTORS_CTE = f"""{CATALOGUE_CTE},
active AS (SELECT name FROM ({build_live_rows_query("active_alarms")})),
walks AS (
    SELECT name AS origin, name, 0 AS distance, [name] AS seen
    FROM (SELECT name FROM catalogue UNION SELECT name FROM active)
    UNION ALL
    SELECT origin, maskedby, distance + 1, list_append(seen, maskedby)
    FROM walks JOIN catalogue USING (name) WHERE NOT list_contains(seen, maskedby))"""

MASK_HIERARCHY_SQL = f"""
WITH RECURSIVE {_MASK_ANCESTORS_CTE}
SELECT origin AS name,
       CASE WHEN maskedby IS NULL THEN 'rooted' WHEN list_contains(seen, maskedby) THEN 'cycle'
            ELSE 'dangling' END AS outcome,
       if(outcome = 'cycle', NULL, walks.name) AS top_alarm,
       if(outcome = 'cycle', NULL, distance) AS depth
FROM walks JOIN catalogue USING (name)
QUALIFY distance = max(distance) OVER (PARTITION BY origin)"""

MASK_ROOT_CAUSES_SQL = f"""
WITH RECURSIVE {_MASK_ANCESTORS_CTE}
SELECT origin AS name, arg_max(walks.name, distance) AS root_cause, max(distance) AS distance
FROM walks JOIN active USING (name) WHERE origin IN (SELECT name FROM active) GROUP BY origin"""

MASK_REACH_SQL = f"""
WITH RECURSIVE {_MASK_ANCESTORS_CTE}
SELECT walks.name, count(*) FILTER (distance = 1) AS children, count(*) AS descendants,
       count(active.name) AS active_descendants, max(distance) AS max_distance
FROM walks LEFT JOIN active ON active.name = origin WHERE distance > 0 GROUP BY walks.name"""

MASK_EFFECTIVENESS_SQL = f"""
WITH {CATALOGUE_CTE}, {ONSETS_CTE}
SELECT c.name, maskedby, count(o.seq) AS onsets, count(m.value) AS covered
FROM catalogue c LEFT JOIN onsets o ON o.name = c.name
ASOF LEFT JOIN active_alarms m ON m.name = c.maskedby AND o.seq > m.seq
WHERE maskedby IS NOT NULL GROUP BY ALL"""
