"""Evaluate the machine learning jobs on held-out data."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import islice

import numpy as np
import pytest

from bellwright.plans.common_sql import CATALOGUE_CTE, ONSETS_CTE, SPANS_CTE
from bellwright.plans.learning import (
    activation_forecast,
    alarm_behaviour_clusters,
    priority_suggestions,
)
from bellwright.plans.masking import mask_suggestions
from bellwright.sources.inputs import override_table_paths
from tests.support import (
    START,
    assert_same_table,
    collect_multiset,
    run_sql,
    build_logs_from_scripts,
    write_tables,
)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def site(request, data_dir):
    return str(data_dir / request.param)


def test_forecast_beats_constant_baseline(spark, site):
    forecast = activation_forecast(spark, site).toPandas()
    assert forecast.probability.between(0, 1).all()
    brier_score = ((forecast.probability - forecast.activated) ** 2).mean()
    assert brier_score <= 0.95 * forecast.activated.var(ddof=0)


def test_forecast_has_correct_labels_and_no_data_leakage(spark, awkward_site, tmp_path):
    forecast = activation_forecast(spark, awkward_site)
    expected_labels = run_sql(
        awkward_site,
        f"""WITH {ONSETS_CTE},
        known AS (SELECT name, list(ts::DATE) AS days,
                         DATE '2026-03-23' + unnest(range(7))::INT AS day
                  FROM onsets GROUP BY name HAVING min(ts) < DATE '2026-03-23')
        SELECT name, day, list_contains(days, day) AS activated FROM known""",
    )
    assert_same_table(forecast.drop("probability").toArrow(), expected_labels)

    history = run_sql(
        awkward_site, "FROM active_alarms WHERE ts < DATE '2026-03-27'"
    ).to_pylist()
    cutoff_forecast = activation_forecast(
        spark, write_tables(tmp_path, active_alarms=history)
    )
    joined = forecast.join(cutoff_forecast, ["name", "day"]).where(
        "day <= DATE '2026-03-27'"
    )
    pairs = np.array(
        joined.select(forecast.probability, cutoff_forecast.probability).collect()
    )
    assert len(pairs) > 100
    assert pairs[:, 0] == pytest.approx(pairs[:, 1], abs=1e-6)


def test_suggested_priorities_beat_majority_class_baseline(spark, site):
    held_out = priority_suggestions(spark, site).where("split = 'test'").toPandas()
    baseline_accuracy = held_out.priority.value_counts(normalize=True).max()
    assert (held_out.suggested == held_out.priority).mean() >= baseline_accuracy + 0.2


def test_priorities_are_learned_from_the_train_split_only(spark, tmp_path):
    values = {1: {"priority": "P2"}, 5: {"priority": "P1", "rationale": "fire"}, 6: {}}
    rows = [
        {"seq": seq, "ts": START, "name": str(seq), "value": v}
        for seq, v in values.items()
    ]
    suggestions = priority_suggestions(
        spark, write_tables(tmp_path / "a", registered_alarms=rows)
    )
    assert collect_multiset(suggestions) == Counter(
        [
            ("1", "train", "P2", "P2"),
            ("5", "test", "P1", "P2"),
            ("6", "unlabelled", None, "P2"),
        ]
    )
    site_without_training_data = write_tables(
        tmp_path / "b", registered_alarms=rows[1:]
    )
    suggestions = priority_suggestions(spark, site_without_training_data)
    assert [row.suggested for row in suggestions.collect()] == [None, None]


def test_behaviour_clusters_have_low_within_cluster_variance(spark, site):
    result = alarm_behaviour_clusters(spark, site)
    expected_features = run_sql(
        site,
        f"""WITH {SPANS_CTE}
        SELECT name, ln(count(*)) AS frequency, avg(ln(1 + duration_us / 1e6)) AS persistence
        FROM spans WHERE source = 'active' AND end_seq IS NOT NULL GROUP BY name""",
    )
    assert_same_table(result.drop("cluster").toArrow(), expected_features)

    alarms = result.toPandas()
    points = alarms[["frequency", "persistence"]].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[alarms.cluster == label].mean(axis=0) for label in range(4)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        sq_distances[np.arange(len(points)), alarms.cluster].sum()
        <= 0.45 * (points**2).sum()
    )
    assert (sq_distances.argmin(axis=1) == alarms.cluster).mean() >= 0.95


def test_identical_alarms_share_a_cluster(spark, tmp_path):
    site = write_tables(
        tmp_path, **build_logs_from_scripts({"a": "+A -A", "b": "+A -A", "open": "+A"})
    )
    clusters = alarm_behaviour_clusters(spark, site).select("name", "cluster")
    assert collect_multiset(clusters) == Counter([("a", 0), ("b", 0)])


def write_site_with_onsets(
    site_dir, masks: dict, onsets: list[tuple[datetime, str]]
) -> str:
    """Write a single-screen site with the given alarms and masks. Each onset clears immediately."""
    records = [
        (ts, name, value)
        for ts, name in sorted(onsets)
        for value in ({"msg": None}, None)
    ]
    return write_tables(
        site_dir,
        registered_alarms=[
            {
                "seq": seq,
                "ts": START,
                "name": name,
                "value": {"screenpath": "/", "maskedby": mask},
            }
            for seq, (name, mask) in enumerate(masks.items())
        ],
        active_alarms=[
            {"seq": seq, "ts": ts, "name": name, "value": value}
            for seq, (ts, name, value) in enumerate(records)
        ],
    )


def test_mask_suggestions_recover_synthetic_causal_tree(spark, tmp_path):
    rng = random.Random(4)
    causes = {f"n{n}": f"n{rng.randrange(n)}" if n > 3 else None for n in range(60)}
    onsets = []
    for incident in range(600):
        start = START + timedelta(seconds=1800 * incident + rng.uniform(0, 60))
        cascade = [(start, rng.choice(list(causes)))]
        for ts, name in cascade:
            effects = [
                other
                for other in causes
                if causes[other] == name and rng.random() < 0.7
            ]
            cascade += [
                (ts + timedelta(seconds=rng.uniform(1, 8)), other) for other in effects
            ]
        onsets += cascade
    site = write_site_with_onsets(tmp_path, dict.fromkeys(causes), onsets)
    correct = [
        row.maskedby == causes[row.name]
        for row in mask_suggestions(spark, site).collect()
    ]
    assert np.mean(correct) >= 0.9
    assert sum(correct) >= 0.9 * sum(map(bool, causes.values()))


@pytest.mark.parametrize("second", [10, 29, 59])
def test_short_lead_is_detected_at_any_second_of_the_minute(spark, tmp_path, second):
    starts = [START + timedelta(hours=hour, seconds=second) for hour in range(20)]
    onsets = [
        (ts + timedelta(seconds=lag), name)
        for ts in starts
        for lag, name in ((0, "a"), (2, "b"))
    ]
    suggestions = mask_suggestions(
        spark, write_site_with_onsets(tmp_path, {"a": None, "b": None}, onsets)
    )
    assert suggestions.select("name", "maskedby", "leads", "mean_lag_s").collect() == [
        ("b", "a", 20, 2)
    ]


def test_forecast_uses_activity_before_training_window(spark, tmp_path):
    days = {f"every {step}": range(0, 200, step) for step in (1, 2, 3, 5, 20)}
    days |= {"was busy": [*range(90), 150], "was quiet": [0, 150]}
    onsets = [
        (START + timedelta(days=day - 179), name) for name in days for day in days[name]
    ]
    forecast = activation_forecast(
        spark, write_site_with_onsets(tmp_path, {}, onsets), days=1
    )
    probabilities = dict(forecast.select("name", "probability").collect())
    assert probabilities["was busy"] > 2 * probabilities["was quiet"]


def test_mask_suggestions_beat_random_baseline_on_held_out_masks(spark, site, tmp_path):
    """Accuracy is limited because several sample alarms predict a masked alarm equally well."""
    alarms = run_sql(
        site,
        f"""WITH {CATALOGUE_CTE}
        SELECT name, maskedby, count(*) OVER (PARTITION BY screenpath) AS neighbours
        FROM catalogue""",
    ).to_pydict()
    true_masks = dict(zip(alarms["name"], alarms["maskedby"]))
    neighbours = dict(zip(alarms["name"], alarms["neighbours"]))
    registrations = run_sql(site, "FROM registered_alarms").to_pylist()
    for row in registrations:
        if row["value"]:
            row["value"]["maskedby"] = None
    write_tables(tmp_path, registered_alarms=registrations)
    inputs = override_table_paths(
        site, {"registered_alarms": f"{tmp_path}/registered_alarms.parquet"}
    )
    suggestions = dict(
        mask_suggestions(spark, inputs).select("name", "maskedby").collect()
    )
    num_correct = sum(mask == true_masks[name] for name, mask in suggestions.items())
    num_reversed = sum(name == true_masks[mask] for name, mask in suggestions.items())
    assert num_correct >= 3 * sum(
        1 / neighbours[name] for name in suggestions if true_masks[name]
    )
    assert num_reversed <= 0.05 * num_correct


def test_mask_suggestions_avoid_cycles_and_ignore_chatter(spark, tmp_path):
    masks = {
        "a": None,
        "b": None,
        "c": None,
        "x": "y",
        "y": None,
        "noise": None,
        "quiet": None,
    }
    # (precursor, follower, count): a cycle, the reverse of an existing mask, a chattering alarm.
    leads = [
        ("a", "b", 6),
        ("b", "c", 5),
        ("c", "a", 4),
        ("x", "y", 5),
        ("noise", "quiet", 5),
    ]
    minutes = [START + timedelta(minutes=minute) for minute in range(1000)]
    onsets = [(minute, "noise") for minute in minutes]
    starts = iter(minutes[::40])
    for precursor, follower, count in leads:
        for start in islice(starts, count):
            onsets.append((start + timedelta(seconds=5), precursor))
            onsets.append((start + timedelta(seconds=7), follower))
    suggestions = mask_suggestions(
        spark, write_site_with_onsets(tmp_path, masks, onsets)
    )
    assert collect_multiset(
        suggestions.select("name", "maskedby", "leads", "mean_lag_s")
    ) == Counter([("b", "a", 6, 2.0), ("c", "b", 5, 2.0)])


def test_all_mask_suggestions_can_be_applied_together(spark, sample_site):
    edges = run_sql(
        sample_site, f"WITH {CATALOGUE_CTE} SELECT name, maskedby FROM catalogue"
    )
    masks = dict(zip(*edges.to_pydict().values()))
    suggestions = dict(
        mask_suggestions(spark, sample_site).select("name", "maskedby").collect()
    )
    assert suggestions and all(masks[name] is None for name in suggestions)
    masks |= suggestions
    for name in suggestions:
        ancestors = [masks[name]]
        while masks.get(ancestors[-1]) not in (None, *ancestors):
            ancestors.append(masks[ancestors[-1]])
        assert name not in ancestors


def test_priority_suggestions_handle_blank_labels_and_non_ascii_text(spark, tmp_path):
    examples = [
        ("", "Überdruck"),
        (" ", "火災"),
        (None, "überdruck!"),
        (None, "火災\n"),
    ]
    rows = [
        {
            "seq": seq,
            "ts": START,
            "name": str(seq),
            "value": {"priority": label, "rationale": text},
        }
        for seq, (label, text) in enumerate(examples, 1)
    ]
    suggestions = priority_suggestions(
        spark, write_tables(tmp_path, registered_alarms=rows)
    )
    assert [row.suggested for row in suggestions.orderBy("name").collect()] == [
        "",
        " ",
        "",
        " ",
    ]
