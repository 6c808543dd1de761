"""Compact encoding of alarm records for shuffles and stored state.

An alarm has nine *slots*: its registration, its activation and one per override type. State depends
only on each record's slot and a small integer *setting*, so payloads are dropped at the scan.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bellwright.functions.criteria import Flags, resolve_state
from bellwright.model import FLAGS, OVERRIDE_TYPES

# A slot's number is its index in SLOTS, and breaks ties between an alarm's simultaneous records.
_TYPES = sorted(OVERRIDE_TYPES)
SLOTS = (
    "registered",
    "active",
    *(OVERRIDE_TYPES[override_type] for override_type in _TYPES),
)
REGISTERED, ACTIVE, FIRST_OVERRIDE = 0, 1, 2
SHELVED = SLOTS.index("shelved")
OVERRIDE_SLOTS = dict(enumerate(_TYPES, FIRST_OVERRIDE))

# Slot settings. CONTINUOUS and ONESHOT apply only to the shelved slot, where LIVE sets no flag.
DELETED, LIVE, CONTINUOUS, ONESHOT = 0, 1, 2, 3


def slot_number() -> Column:
    """Derive a record's slot number from ``source`` and ``override_type``."""
    cases = " ".join(
        f"WHEN '{name}' THEN {slot}" for slot, name in OVERRIDE_SLOTS.items()
    )
    return F.expr(
        f"""CASE source WHEN 'registered' THEN {REGISTERED} WHEN 'active' THEN {ACTIVE}
            ELSE CASE override_type {cases} END END AS slot"""
    )


def slot_setting() -> Column:
    """Derive a record's setting from ``deleted`` and ``oneshot``."""
    return F.expr(f"""CASE WHEN deleted THEN {DELETED} WHEN oneshot THEN {ONESHOT}
            WHEN NOT oneshot THEN {CONTINUOUS} ELSE {LIVE} END AS setting""")


def slot_source() -> Column:
    """Map ``slot`` to its source changelog."""
    return F.expr(
        f"""CASE slot WHEN {REGISTERED} THEN 'registered' WHEN {ACTIVE} THEN 'active'
            ELSE 'overridden' END AS source"""
    )


def slot_override_type() -> Column:
    """Map ``slot`` to its override type; null for the registered and active slots."""
    cases = " ".join(
        f"WHEN {slot} THEN '{name}'" for slot, name in OVERRIDE_SLOTS.items()
    )
    return F.expr(f"CASE slot {cases} END AS override_type")


def record_flags(setting: str = "setting") -> Flags:
    """Decode one record's ``slot`` and ``setting`` into flags, at most one of which is set."""
    return _flags_from_settings(
        {name: f"if(slot = {slot}, {setting}, NULL)" for slot, name in enumerate(SLOTS)}
    )


def alarm_flags(suffix: str = "now") -> Flags:
    """Derive an alarm's flags from the settings in its ``<slot>_<suffix>`` columns."""
    return _flags_from_settings({name: f"{name}_{suffix}" for name in SLOTS})


def alarm_present(suffix: str = "now") -> str:
    """Build a SQL predicate for alarms that have a state: registered, active or ever overridden."""
    flags = alarm_flags(suffix)
    return (
        f"({flags['registered']} OR {flags['active']} OR overridden_{suffix} IS TRUE)"
    )


def alarm_state(suffix: str = "now") -> Column:
    """Resolve an alarm's state from its slots; null if the alarm is not present."""
    return resolve_state(alarm_flags(suffix), alarm_present(suffix))


def _flags_from_settings(settings: dict[str, str]) -> Flags:
    predicates = {name: f"{setting} > {DELETED}" for name, setting in settings.items()}
    predicates["continuous_shelved"] = f"{settings['shelved']} = {CONTINUOUS}"
    predicates["oneshot_shelved"] = f"{settings['shelved']} = {ONESHOT}"
    return {flag: f"coalesce({predicates[flag]}, false)" for flag in FLAGS}
