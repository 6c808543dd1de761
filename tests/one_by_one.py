"""Record-by-record Python reference implementation of the state rules, to verify the Spark jobs."""

from collections import defaultdict

# (condition, state when active, state when inactive), from highest to lowest precedence.
_OVERRIDE_STATE_NAMES = [
    ("Disabled", "Disabled", "NormalDisabled"),
    ("Filtered", "Filtered", "NormalFiltered"),
    ("Masked", "Masked", None),
    ("oneshot", "OneShotShelved", None),
    ("continuous", "ContinuousShelved", "NormalContinuousShelved"),
    ("OnDelayed", "OnDelayed", None),
    ("Latched", "Latched", "NormalLatched"),
    ("OffDelayed", None, "OffDelayed"),
]


class ReferenceStateModel:
    def __init__(self):
        self.live = defaultdict(dict)
        self.ever_overridden = set()

    def apply(
        self, name: str, key: str, deleted: bool, oneshot: bool | None = None
    ) -> bool:
        """Apply a record keyed by source or override type. Return False for a no-op delete."""
        if deleted:
            return self.live[name].pop(key, None) is not None
        shelve_modes = (
            {True: "oneshot", False: "continuous"} if key == "Shelved" else {}
        )
        self.live[name][key] = shelve_modes.get(oneshot, key)
        if key not in ("registered", "active"):
            self.ever_overridden.add(name)
        return True

    def state(self, name: str) -> str | None:
        conditions = set(self.live[name].values())
        if not conditions and name not in self.ever_overridden:
            return None
        index = 1 if "active" in conditions else 2
        candidates = [
            rule[index]
            for rule in _OVERRIDE_STATE_NAMES
            if rule[0] in conditions and rule[index]
        ]
        return candidates[0] if candidates else (None, "Active", "Normal")[index]
