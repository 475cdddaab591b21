"""Intervals of efficiency scores, against brute force and a known frontier of made-up units."""

import math
import random

import pytest
from pyspark.sql import functions as F

from panelkit.plans import intervals as I
from panelkit.plans.efficiency import frontier_units
from tests.test_frontier import _panel, brute_theta_at


def _units(n, seed=3):
    draw = random.Random(seed)
    rows = [(2017, draw.uniform(500, 9000), round(draw.uniform(0, 10), 1), round(draw.uniform(0, 10), 1)) for _ in range(n)]
    rows[1] = rows[0]  # exact twins
    rows[2] = (2017, 800.0, 0.0, 7.0)
    return rows


def test_equals_brute_force_over_the_same_samples(spark):
    samples, seed = 25, 4
    panel = _panel(spark, _units(30))
    got = {r.id_municipio: r for r in I.efficiency_intervals(panel, samples, 0.9, seed).collect()}
    marks = [F.pmod(F.xxhash64("id_municipio", "ano", F.lit(s), F.lit(seed)), F.lit(I.DRAWS)).alias(f"s{s}") for s in range(samples)]
    units = frontier_units(panel).select("id_municipio", "p1", "p2", *marks).collect()
    share = len(units) ** (I.SAMPLE_POWER - 1)
    drawn = [[(u.p1, u.p2) for u in units if u[f"s{s}"] < share * I.DRAWS] for s in range(samples)]
    drawn = [points for points in drawn if points]
    for unit in units:
        whole = 1 / min(1.0, brute_theta_at([(u.p1, u.p2) for u in units], (unit.p1, unit.p2)))
        gaps = sorted(max(0.0, whole - 1 / brute_theta_at(points, (unit.p1, unit.p2))) for points in drawn)
        row, n = got[unit.id_municipio], len(drawn)
        at = [sum(gaps) / n, gaps[math.ceil(0.95 * n) - 1], gaps[math.ceil(n * 0.05) - 1]]
        want = [1 / whole, *(1 / (whole + share**I.RATE * gap) for gap in at), n]
        assert [row.efficiency, row.corrected, row.low, row.high, row.samples] == pytest.approx(want, rel=1e-7)


def test_seed_alone_decides(spark):
    panel = _panel(spark, _units(40))
    runs = [{tuple(r) for r in I.efficiency_intervals(panel.repartition(n), 30, seed=s).select("id_municipio", "low").collect()}
            for n, s in ((1, 1), (7, 1), (7, 2))]
    assert runs[0] == runs[1] != runs[2]


def test_interval_holds_the_true_efficiency(spark):
    """On a known frontier, the corrected score is nearer the truth, and the interval holds it for most units."""
    rows, truth, draw = [], {}, random.Random(8)
    for i in range(40):
        angle, true = draw.uniform(0.1, 1.4), math.exp(-abs(draw.gauss(0, 0.4)))
        rows.append((2017, 100.0, 100 * true * math.cos(angle), 100 * true * math.sin(angle)))
        truth[f"{1000000 + i}"] = true
    got = I.efficiency_intervals(_panel(spark, rows), 200).collect()
    assert all(r.corrected <= r.efficiency and r.low <= r.high <= r.efficiency for r in got)
    error = lambda name: sum(abs(r[name] - truth[r.id_municipio]) for r in got)
    assert error("corrected") < error("efficiency")
    assert sum(r.low <= truth[r.id_municipio] <= r.high + 1e-9 for r in got) >= 0.9 * len(got)


def test_no_units_and_a_single_unit(spark):
    assert I.efficiency_intervals(_panel(spark, [(2017, 0.0, 1.0, 1.0)]), 5).collect() == []
    assert [tuple(r)[2:] for r in I.efficiency_intervals(_panel(spark, [(2017, 9.0, 1.0, 0.0)]), 5).collect()] == [(1.0, 1.0, 1.0, 1.0, 5)]
