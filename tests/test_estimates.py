"""Estimates must stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from bellwright.plans.common_sql import CATALOGUE_CTE, LOG_CTE, SPANS_CTE
from bellwright.plans.estimates import (
    distinct_alarms_approx,
    episode_quantiles_approx,
    heavy_alarms_approx,
)
from tests.support import run_sql


@pytest.fixture(params=["awkward", "large"])
def site(request, awkward_site, data_dir):
    return awkward_site if request.param == "awkward" else str(data_dir / "sf0.1")


def test_approx_distinct_counts_are_within_relative_error(spark, site):
    exact = run_sql(
        site,
        f"""WITH {CATALOGUE_CTE},
        raised AS (SELECT DISTINCT name, location, a.ts::DATE AS day
                   FROM active_alarms a LEFT JOIN catalogue USING (name)
                   WHERE name IS NOT NULL AND value IS NOT NULL)
        SELECT DISTINCT location, day, count(*) OVER (PARTITION BY location, day) AS day_alarms,
               count(DISTINCT name) OVER (PARTITION BY location ORDER BY day
                                          RANGE INTERVAL 6 DAY PRECEDING) AS week_alarms
        FROM raised""",
    ).to_pylist()
    rows = distinct_alarms_approx(spark, site).collect()
    estimates = {(row.location, row.day): row for row in rows}
    assert len(rows) == len(exact)
    for expected in exact:
        for column in ("day_alarms", "week_alarms"):
            estimate = estimates[expected["location"], expected["day"]][column]
            assert estimate == pytest.approx(expected[column], rel=0.05)


def test_approx_episode_quantiles_are_within_rank_error(spark, site):
    exact = run_sql(
        site,
        f"""WITH {SPANS_CTE}, {CATALOGUE_CTE}
        SELECT category, list(duration_us ORDER BY duration_us) AS durations
        FROM spans LEFT JOIN catalogue USING (name)
        WHERE source = 'active' AND end_seq IS NOT NULL GROUP BY category""",
    )
    durations_by_category = dict(zip(*exact.to_pydict().values()))
    for row in episode_quantiles_approx(spark, site).collect():
        durations = durations_by_category.pop(row.category)
        assert row.episodes == len(durations)
        rank_tolerance = 0.005 * row.episodes + 1
        for quantile, estimate in (
            (0.5, row.p50_us),
            (0.9, row.p90_us),
            (0.99, row.p99_us),
        ):
            first = bisect_left(durations, estimate) + 1
            last = bisect_right(durations, estimate)
            assert first <= last
            assert (
                first - rank_tolerance
                <= quantile * row.episodes
                <= last + rank_tolerance
            )
    assert not durations_by_category


def test_approx_heavy_hitters_are_within_count_error(spark, site):
    exact = run_sql(
        site,
        f"""WITH {LOG_CTE}
        SELECT ts::DATE AS day, name, count(*) AS sent,
               (sum(count(*)) OVER (PARTITION BY ts::DATE))::BIGINT AS total
        FROM log WHERE name IS NOT NULL GROUP BY ts::DATE, name""",
    )
    heavy_hitters = {
        (row.day, row.name): row for row in heavy_alarms_approx(spark, site).collect()
    }
    assert heavy_hitters
    for day, name, exact_count, day_total in zip(*exact.to_pydict().values()):
        if row := heavy_hitters.pop((day, name), None):
            assert row.day_rows == day_total and exact_count >= 0.005 * day_total
            assert abs(row.rows_estimate - exact_count) <= 0.001 * day_total
        else:
            assert exact_count < 0.01 * day_total
    assert not heavy_hitters
