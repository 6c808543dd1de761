"""Alarm notes: four keyed text logs, one per topic, joined on the alarm name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bellwright.operators.changelog_join import ChangelogJoin

TOPICS = ("a", "b", "c", "d")

NOTE_JOIN = ChangelogJoin(sides=TOPICS, live="{}.text IS NOT NULL")


def note_records(notes: DataFrame) -> DataFrame:
    """Convert notes with a non-null name and a known topic to the `NOTE_JOIN` input schema."""
    when_clauses = " ".join(
        f"WHEN '{topic}' THEN {slot}" for slot, topic in enumerate(TOPICS)
    )
    return notes.where(f"name IS NOT NULL AND topic IN {TOPICS}").selectExpr(
        "name",
        "seq",
        f"CASE topic {when_clauses} END AS slot",
        "struct(value AS text) AS setting",
    )


def joined_notes() -> Column:
    """Return the live notes concatenated in topic order, or null if there are none."""
    texts = ", ".join(f"{topic}_now.text" for topic in TOPICS)
    return F.expr(
        f"if(coalesce({texts}) IS NULL, NULL, concat_ws('', {texts})) AS joined"
    )


def live_topics() -> Column:
    """Return the concatenated letters of the topics that have a live note."""
    letters = ", ".join(
        f"if({topic}_now.text IS NULL, '', '{topic}')" for topic in TOPICS
    )
    return F.expr(f"concat({letters}) AS topics")
