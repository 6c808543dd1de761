"""Expressions for alarm criteria (an alarm's ten flags) and state resolution.

`Flags` represents criteria as one non-null SQL expression per flag, so the same rules apply to flat
columns, structs and derived flags, in both batch and streaming queries.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from bellwright.model import ATTENTION_STATES, FLAGS, PRECEDENCE

Flags = Mapping[str, str]

FLAG_COLUMNS: Flags = {flag: flag for flag in FLAGS}


def struct_flags(struct_col: str) -> Flags:
    """Return the flags of a struct column, treating a null flag or null struct as false."""
    return {flag: f"({struct_col}.{flag} IS TRUE)" for flag in FLAGS}


def merge_flags(left: Flags, right: Flags) -> Flags:
    """Combine two sets of flags with a logical OR."""
    return {flag: f"({left[flag]} OR {right[flag]})" for flag in FLAGS}


def subtract_flags(left: Flags, right: Flags) -> Flags:
    """Return the flags that are set in ``left`` but not in ``right``."""
    return {flag: f"({left[flag]} AND NOT {right[flag]})" for flag in FLAGS}


def flag_columns(flags: Flags, flag_names: Iterable[str] = FLAGS) -> list[Column]:
    """Return one aliased boolean column per flag in ``flag_names``."""
    return [F.expr(f"{flags[flag]} AS {flag}") for flag in flag_names]


def resolve_state(flags: Flags = FLAG_COLUMNS, present: str = "true") -> Column:
    """Return the highest-precedence matching state, or null unless ``present`` is true."""
    active_cases = " ".join(
        f"WHEN {flags[rule.flag]} THEN '{rule.if_active}'"
        for rule in PRECEDENCE
        if rule.if_active
    )
    inactive_cases = " ".join(
        f"WHEN {flags[rule.flag]} THEN '{rule.if_inactive}'"
        for rule in PRECEDENCE
        if rule.if_inactive
    )
    return F.expr(f"""CASE WHEN ({present}) IS NOT TRUE THEN NULL
                 WHEN {flags["active"]} THEN CASE {active_cases} ELSE 'Active' END
                 ELSE CASE {inactive_cases} ELSE 'Normal' END END""")


def requires_attention(state: str) -> Column:
    """Return whether a state requires operator attention; false for a null state."""
    return F.expr(f"({state} IN {ATTENTION_STATES}) IS TRUE")


def criteria_line(name: str, flags: Flags) -> Column:
    """Format criteria as ``[name,<ten flags>,state]``."""
    fields = [
        F.expr(f"coalesce({name}, 'null')"),
        *(F.expr(f"CAST({flags[flag]} AS STRING)") for flag in FLAGS),
        resolve_state(flags),
    ]
    return F.concat(F.lit("["), F.concat_ws(",", *fields), F.lit("]"))


def set_name_from_key(value_col: str, key_col: str) -> Column:
    """Set a criteria struct's ``name`` field to the record key. A tombstone stays null."""
    return F.col(value_col).withField("name", F.col(key_col))
