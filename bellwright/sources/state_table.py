"""A persistent alarm state table that accepts incremental loads in any order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bellwright.folders import Folder
from bellwright.operators.alarm_state import ALARM_JOIN, state_changes
from bellwright.sources.keyed_table import KeyedTable
from bellwright.sources.outputs import AppendLog


def fingerprint(df: DataFrame) -> Column:
    """Build an aggregate that computes an order-independent checksum of a set of distinct rows."""
    row_json = F.to_json(F.struct(*df.columns))
    return F.concat_ws("-", F.count("*"), F.hex(F.bit_xor(F.xxhash64(row_json)))).alias(
        "fingerprint"
    )


class StateTable:
    """Stores the current ``states``, the ``changes`` made by each load, and every alarm's slots
    (in ``memory``), so that a load does not have to reread old records.

    A load is the `ALARM_JOIN` summary of a set of records. Loads are numbered sequentially, stored
    in ``loads``, and identified by their `fingerprint`. The states are written last, so readers
    see the previous table until then. An interrupted load is completed before the next one starts.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self.states = KeyedTable(
            folder / "states", ["name"], "name STRING, state STRING"
        )
        self.changes = AppendLog(
            folder / "changes",
            "label STRING, name STRING, change STRING, old_state STRING, new_state STRING",
        )
        self._loads = folder / "loads"

    def has_taken(self, label: str, fingerprint: str) -> bool:
        loads = (load_name.split("_", 1) for load_name in self._loads.names("0"))
        return any(
            load_key == f"{fingerprint}_{label}"
            and self.states.has_batch(int(batch_prefix))
            for batch_prefix, load_key in loads
        )

    def load(self, label: str, fingerprint: str, summary_df: DataFrame) -> DataFrame:
        """Merge a load and return its alarms' slots before and after the merge."""
        load_names = self._loads.names("0")
        if load_names and load_names[-1].endswith(f"_{fingerprint}_{label}"):
            return self._merge(load_names[-1], summary_df)
        if load_names and not self.states.has_batch(len(load_names) - 1):
            self._merge(
                load_names[-1],
                self.folder.spark.read.parquet((self._loads / load_names[-1]).path),
            )
        load_name = f"{len(load_names):012d}_{fingerprint}_{label}"
        load_folder = self._loads.commit(load_name, summary_df)
        return self._merge(
            load_name,
            self.folder.spark.read.schema(summary_df.schema).parquet(load_folder.path),
        )

    def _merge(self, load_name: str, summary_df: DataFrame) -> DataFrame:
        batch_prefix, _, label = load_name.split("_", 2)
        batch = int(batch_prefix)
        slot_table = KeyedTable(self.folder / "memory", ["name"], summary_df.schema)
        previous_df = slot_table.find(summary_df.select("name"), before=batch)
        updated_df = slot_table.upsert(
            batch, ALARM_JOIN.advance(previous_df, summary_df)
        )
        changes_df = state_changes(updated_df)
        self.changes.append(batch, changes_df.withColumn("label", F.lit(label)))
        states_df = changes_df.selectExpr("name", "new_state AS state")
        self.states.upsert(batch, states_df, delete_if="state IS NULL")
        return updated_df
