"""Test the precursor search against brute force and on screens too large to compare pairwise."""

import random
from collections import Counter
from datetime import timedelta

import pytest

from bellwright.operators import forerunners
from bellwright.operators.forerunners import PrecursorThresholds, find_best_precursors
from bellwright.operators.hot_keys import SEGMENT_ROWS_SETTING
from bellwright.session import changed_settings
from tests.support import START, collect_multiset

EVIDENCE = PrecursorThresholds(
    max_lag_seconds=30, min_leads=3, min_lead_share=0.8, min_lift=0
)


def brute_force_best_precursor(times: dict[str, set[int]], name: str) -> tuple | None:
    """Return an alarm's best precursor, or None. A name's first letter identifies its screen."""
    candidates = []
    for other in (other for other in times if other != name and other[0] == name[0]):
        gaps = [
            [onset - t for t in times[other] if abs(onset - t) <= 30]
            for onset in times[name]
        ]
        lags = [
            min(gap for gap in near if gap > 0)
            for near in gaps
            if max(near, default=0) > 0
        ]
        cooccurrences = sum(map(bool, gaps))
        if len(lags) >= 3 and 5 * len(lags) >= 4 * cooccurrences:
            candidates.append((len(lags), -sum(lags), other, cooccurrences))
    if not candidates:
        return None
    lead_count, _, other, cooccurrences = max(candidates)
    return name, other, lead_count, cooccurrences


@pytest.mark.parametrize("segment_rows", ["50000", "20"], ids=["whole", "cut"])
def test_precursors_match_brute_force(spark, segment_rows):
    rng = random.Random(7)
    # Cascade patterns: fixed order, fixed order with ties, missing alarms, and random order.
    patterns = {"a": (3, 0, 1), "b": (0.4, 0, 1), "c": (4, 0, 0.7), "d": (1, 50, 0.9)}
    times = {
        f"{screen}{n}": {
            1013 * incident + int(n * step) + rng.randint(0, jitter)
            for incident in range(8)
            if rng.random() < probability
        }
        for screen, (step, jitter, probability) in patterns.items()
        for n in range(12)
    }
    # Edge cases: e0 is preceded only by itself, and f2's nearest candidate too often follows it.
    times["e0"] = {0, 5, 10, 15}
    times |= {
        "f0": {0, 100, 200},
        "f1": {1, 101, 201, 303, 403},
        "f2": {2, 102, 202, 302, 402},
    }
    onsets = spark.createDataFrame(
        [(name, START + timedelta(seconds=t)) for name in times for t in times[name]],
        "name STRING, ts TIMESTAMP_NTZ",
    )
    catalogue = onsets.selectExpr(
        "name", "left(name, 1) AS screenpath", "if(name = 'a5', 'a0', NULL) AS maskedby"
    ).distinct()
    with changed_settings(spark, {SEGMENT_ROWS_SETTING: segment_rows}):
        actual = find_best_precursors(onsets, catalogue, EVIDENCE)
        actual = collect_multiset(
            actual.select("name", "forerunner", "leads", "together")
        )
    expected = (
        brute_force_best_precursor(times, name) for name in times if name != "a5"
    )
    assert actual == Counter(filter(None, expected))
    assert ("f2", "f0", 3, 3) in actual


@pytest.mark.parametrize(
    ("delay_ms", "forerunner", "proposals"),
    [
        ("0", "NULL", 0),
        ("id", "bigint(name) - 1", 99_999),
        ("least(id, 1)", "0", 99_999),
    ],
    ids=["at_once", "chain", "one_cause"],
)
def test_ordered_flood_on_large_screen_avoids_pairwise_join(
    spark, delay_ms, forerunner, proposals
):
    alarms = spark.range(100_000).selectExpr("id", "string(id) AS name")
    onsets = alarms.selectExpr("*", "explode(sequence(1, 3)) AS hour").selectExpr(
        "name",
        f"timestamp_ntz'2026-03-02' + make_dt_interval(0, hour, 0, {delay_ms} / 1000) AS ts",
    )
    catalogue = alarms.selectExpr(
        "name", "'/' AS screenpath", "string(NULL) AS maskedby"
    )
    actual = find_best_precursors(onsets, catalogue, EVIDENCE)
    correct_count_expr = f"count_if(bigint(forerunner) = {forerunner} AND leads = 3)"
    assert actual.selectExpr("count(*)", correct_count_expr).first() == (
        proposals,
        proposals,
    )


def test_onsets_without_nearby_followers_are_not_replicated(spark, monkeypatch):
    cascade = [
        (name, 1000 * trip + lag) for trip in range(3) for lag, name in enumerate("abc")
    ]
    # The immediate predecessor of "d" varies, so "d" is compared with every nearby onset.
    cascade += [("d", 1), ("d", 1002), ("d", 2003)]
    isolated = [("lonely", 10_000 + 1000 * trip) for trip in range(500)]
    onsets = spark.createDataFrame(
        [(name, START + timedelta(seconds=t)) for name, t in cascade + isolated],
        "name STRING, ts TIMESTAMP_NTZ",
    )
    catalogue = onsets.selectExpr(
        "name", "'/' AS screenpath", "if(name = 'lonely', 'a', NULL) AS maskedby"
    ).distinct()
    staged, stage = [], forerunners.stage
    monkeypatch.setattr(
        forerunners, "stage", lambda df: staged.append(stage(df)) or staged[-1]
    )
    actual = find_best_precursors(onsets, catalogue, EVIDENCE).select(
        "name", "forerunner"
    )
    assert collect_multiset(actual) == Counter([("b", "a"), ("c", "b"), ("d", "a")])
    assert max(df.count() for df in staged) <= len(isolated) + 3 * len(cascade)
