"""Common table expressions, in DuckDB's dialect, shared by the jobs' SQL statements.

They reimplement the rules instead of importing them, to validate the library independently.
"""

IS_KNOWN_OVERRIDE_TYPE = """override_type IN
    ('Latched', 'OffDelayed', 'Shelved', 'OnDelayed', 'Masked', 'Filtered', 'Disabled')"""

OVERRIDE_FLAGS = """off_delayed, latched, continuous_shelved, oneshot_shelved, on_delayed, masked,
    filtered, disabled"""
FLAGS = f"registered, active, {OVERRIDE_FLAGS}"

ANNUNCIATED_STATES = "('Active', 'Latched', 'NormalLatched', 'OffDelayed')"

STATE_EXPR = """CASE
    WHEN disabled THEN if(active, 'Disabled', 'NormalDisabled')
    WHEN filtered THEN if(active, 'Filtered', 'NormalFiltered')
    WHEN masked AND active THEN 'Masked'
    WHEN oneshot_shelved AND active THEN 'OneShotShelved'
    WHEN continuous_shelved THEN if(active, 'ContinuousShelved', 'NormalContinuousShelved')
    WHEN on_delayed AND active THEN 'OnDelayed'
    WHEN latched THEN if(active, 'Latched', 'NormalLatched')
    WHEN off_delayed AND NOT active THEN 'OffDelayed'
    ELSE if(active, 'Active', 'Normal') END"""

# Maps each flag to the slot whose latest record determines it and the predicate on that record.
_FLAG_RULES = {
    "registered": ("registered", "NOT deleted"),
    "active": ("active", "NOT deleted"),
    "off_delayed": ("OffDelayed", "NOT deleted"),
    "latched": ("Latched", "NOT deleted"),
    "continuous_shelved": ("Shelved", "oneshot IS FALSE"),
    "oneshot_shelved": ("Shelved", "oneshot IS TRUE"),
    "on_delayed": ("OnDelayed", "NOT deleted"),
    "masked": ("Masked", "NOT deleted"),
    "filtered": ("Filtered", "NOT deleted"),
    "disabled": ("Disabled", "NOT deleted"),
}


def render_flag_columns(template: str) -> str:
    """Render one column per flag from a template that may use ``flag``, ``slot`` and ``test``."""
    return ", ".join(
        f"{template.format(flag=flag, slot=slot, test=predicate)} AS {flag}"
        for flag, (slot, predicate) in _FLAG_RULES.items()
    )


def build_states_query(
    table: str, group_by: str = "name", newest_first: str = "seq DESC"
) -> str:
    """Build a query for the flags and state of the alarms that are present in ``table``."""
    return f"""
    SELECT *, {STATE_EXPR} AS state FROM (
        SELECT {group_by}, {render_flag_columns("bool_or(is_last AND slot = '{slot}' AND {test})")}
        FROM (SELECT *, row_number() OVER (PARTITION BY {group_by}, slot ORDER BY {newest_first}) = 1
                        AS is_last
              FROM {table})
        GROUP BY {group_by}
        HAVING bool_or(NOT deleted AND (is_last OR source = 'overridden')))"""


def build_live_rows_query(table: str, key: str = "name") -> str:
    """Build a query for each key's latest row, unless it is a tombstone or its name is null."""
    return f"""
    SELECT * FROM {table} WHERE name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY seq DESC) = 1 AND value IS NOT NULL"""


LOG_CTE = """log AS (
    SELECT 'registered' AS source, 1 AS source_rank, seq, ts, name, NULL::VARCHAR AS override_type,
           value IS NULL AS deleted, NULL::BOOLEAN AS oneshot
    FROM registered_alarms
    UNION ALL
    SELECT 'active', 2, seq, ts, name, NULL, value IS NULL, NULL FROM active_alarms
    UNION ALL
    SELECT 'overridden', 3, seq, ts, name, override_type, value IS NULL,
           if(override_type = 'Shelved' AND value.msg.kind = 'ShelvedAlarm',
              value.msg.oneshot, NULL)
    FROM overridden_alarms)"""

RECORDS_CTE = f"""{LOG_CTE},
records AS (
    SELECT *, coalesce(lag(NOT deleted) OVER (PARTITION BY name, slot ORDER BY seq), false)
              AS was_live
    FROM (SELECT DISTINCT *, coalesce(override_type, source) AS slot FROM log
          WHERE name IS NOT NULL AND (source <> 'overridden' OR {IS_KNOWN_OVERRIDE_TYPE})))"""

STATES_CTE = f"{RECORDS_CTE}, states AS ({build_states_query('records')})"

HISTORY_CTE = f"""{RECORDS_CTE},
history AS (
    SELECT *, if(registered OR active OR ever_overridden, {STATE_EXPR}, NULL) AS state FROM (
        SELECT *, row_number() OVER alarm AS step,
               bool_or(source = 'overridden' AND NOT deleted) OVER alarm AS ever_overridden,
               {render_flag_columns(
                   "coalesce(arg_max({test}, seq) FILTER (slot = '{slot}') OVER alarm, false)"
               )}
        FROM records WHERE was_live OR NOT deleted
        WINDOW alarm AS (PARTITION BY name ORDER BY seq, source_rank)))"""

ANNUNCIATIONS_CTE = f"""{HISTORY_CTE},
calls AS (
    SELECT source, seq, ts, name, state FROM history
    QUALIFY state IN {ANNUNCIATED_STATES}
        AND (lag(state) OVER (PARTITION BY name ORDER BY step) IN {ANNUNCIATED_STATES}) IS NOT TRUE)"""

CATALOGUE_CTE = f"catalogue AS (SELECT name, seq, ts, value.* FROM ({build_live_rows_query('registered_alarms')}))"

ONSETS_CTE = """onsets AS (
    SELECT name, seq, ts
    FROM (SELECT DISTINCT name, seq, ts, value IS NOT NULL AS live
          FROM active_alarms WHERE name IS NOT NULL)
    QUALIFY live AND NOT coalesce(lag(live) OVER (PARTITION BY name ORDER BY seq), false))"""

SPANS_CTE = f"""{RECORDS_CTE},
numbered AS (
    SELECT *, sum((NOT deleted AND NOT was_live)::INT)
              OVER (PARTITION BY name, slot ORDER BY seq) AS span
    FROM records WHERE was_live OR NOT deleted),
spans AS (
    SELECT name, source, slot, min(seq) AS start_seq, arg_min(ts, seq) AS started,
           max(seq) FILTER (deleted) AS end_seq, max(ts) FILTER (deleted) AS ended,
           count(*) FILTER (NOT deleted) - 1 AS updates,
           if(ended < started, 0, epoch_us(ended) - epoch_us(started)) AS duration_us
    FROM numbered GROUP BY name, source, slot, span)"""
