"""Domain model of the alarm system: logs, override types, flags and states."""

from typing import NamedTuple

# The three input logs and their tables. Records with equal `seq` are applied in this order.
LOG_TABLES = {
    "registered": "registered_alarms",
    "active": "active_alarms",
    "overridden": "overridden_alarms",
}
SOURCES = tuple(LOG_TABLES)

# The seven override types, mapped to the base name of their columns.
OVERRIDE_TYPES = {
    "Latched": "latched",
    "OffDelayed": "off_delayed",
    "Shelved": "shelved",
    "OnDelayed": "on_delayed",
    "Masked": "masked",
    "Filtered": "filtered",
    "Disabled": "disabled",
}

# An alarm's criteria: ten flags, in the order in which they are stored and printed.
FLAGS = (
    "registered",
    "active",
    "off_delayed",
    "latched",
    "continuous_shelved",
    "oneshot_shelved",
    "on_delayed",
    "masked",
    "filtered",
    "disabled",
)
OVERRIDE_FLAGS = FLAGS[2:]


class PrecedenceRule(NamedTuple):
    """Maps a flag to a state for active and inactive alarms; None defers to the next rule."""

    flag: str
    if_active: str | None
    if_inactive: str | None


# State rules, highest precedence first. An alarm that matches no rule is Active or Normal.
PRECEDENCE = (
    PrecedenceRule("disabled", "Disabled", "NormalDisabled"),
    PrecedenceRule("filtered", "Filtered", "NormalFiltered"),
    PrecedenceRule("masked", "Masked", None),
    PrecedenceRule("oneshot_shelved", "OneShotShelved", None),
    PrecedenceRule(
        "continuous_shelved", "ContinuousShelved", "NormalContinuousShelved"
    ),
    PrecedenceRule("on_delayed", "OnDelayed", None),
    PrecedenceRule("latched", "Latched", "NormalLatched"),
    PrecedenceRule("off_delayed", None, "OffDelayed"),
)

# The fourteen states, in the order of the enum that serialized state records index into.
STATES = (
    "Active",
    "ContinuousShelved",
    "Disabled",
    "Filtered",
    "Latched",
    "Masked",
    "Normal",
    "NormalContinuousShelved",
    "NormalDisabled",
    "NormalFiltered",
    "NormalLatched",
    "OffDelayed",
    "OnDelayed",
    "OneShotShelved",
)

# Schema registry subject for published state records.
STATE_SUBJECT = "state-value"

# States that require operator attention.
ATTENTION_STATES = ("Active", "Latched", "NormalLatched", "OffDelayed")


class RejectedRecordError(ValueError):
    """Raised in strict mode for a record that lenient mode would quarantine."""
