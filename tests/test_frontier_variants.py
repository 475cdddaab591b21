"""Variable-returns scores and the influence of frontier units, against brute force on made-up units."""

import itertools
import random

import numpy as np
import pytest

from panelkit.operators.convex_frontier import lower_hull
from panelkit.plans import efficiency as EF
from tests.test_frontier import _panel, brute_theta_at


def least_by_search(units, target):
    """Least input for a target's outputs over all combinations of one, two or three units.

    A best combination exists with at most three units, where shares and binding outputs solve equations.
    """
    y = np.array([u[1:] for u in units])
    x = np.array([u[0] for u in units])
    best = min((u[0] for u in units if u[1] >= target[0] and u[2] >= target[1]), default=np.inf)
    for i, j in itertools.combinations(range(len(units)), 2):
        for k in (0, 1):
            if y[i, k] != y[j, k]:
                share = (target[k] - y[j, k]) / (y[i, k] - y[j, k])
                mix = share * y[i] + (1 - share) * y[j]
                if -1e-12 <= share <= 1 + 1e-12 and (mix >= np.array(target) - 1e-9).all():
                    best = min(best, share * x[i] + (1 - share) * x[j])
    for some in itertools.combinations(range(len(units)), 3):
        some = list(some)
        matrix = np.vstack([y[some].T, np.ones(3)])
        if abs(np.linalg.det(matrix)) > 1e-12:
            shares = np.linalg.solve(matrix, [*target, 1.0])
            if (shares >= -1e-12).all():
                best = min(best, shares @ x[some])
    return best


def made_up(seed, n, digits=1):
    draw = random.Random(seed)
    units = [(round(draw.uniform(500, 9000), 2), round(draw.uniform(0, 10), digits), round(draw.uniform(0, 10), digits)) for _ in range(n)]
    units[1] = units[0]  # exact twins
    units[2] = (units[2][0], 0.0, 5.0)
    return units


def test_variable_returns_match_a_search_over_small_sets(spark):
    years = {2017: made_up(1, 30), 2019: made_up(2, 30)}
    years[2019][5] = (300.0, 9.9, 9.9)  # cheapest and best: the only frontier unit
    rows = [(year, *u) for year, units in years.items() for u in units]
    panel = _panel(spark, [r for pair in zip(rows[:30], rows[30:]) for r in pair])
    ids = {(r.id_municipio, r.ano): (r.gasto_por_aluno, r.ideb_iniciais, r.ideb_finais) for r in panel.collect()}
    once = {k for k in ids if sum(r.id_municipio == k[0] and r.ano == k[1] for r in panel.collect()) == 1}
    found = {(r.id_municipio, r.ano): r for r in EF.variable_returns(panel).collect()}
    assert set(found) == once
    for (name, year), row in found.items():
        units = [ids[k] for k in once if k[1] == year]
        x, *y = ids[name, year]
        assert row.efficiency_vrs == pytest.approx(least_by_search(units, y) / x, rel=1e-8)
        assert 0 < row.efficiency_crs <= row.efficiency_vrs <= 1
        assert row.scale_efficiency == row.efficiency_crs / row.efficiency_vrs


@pytest.mark.parametrize("seed", range(6))
def test_hull_of_many_units(seed):
    """Facets lie below all units, touch some, and need nothing but the hull's own units."""
    draw = np.random.default_rng(seed)
    y = draw.uniform(0, 10, (3000, 2)).round(seed % 3)
    units = np.column_stack([y, 500 + y @ [90, 60] * (1 + draw.exponential(0.5, 3000))])
    hull, facets = lower_hull(units)
    height = units[:, :2] @ facets[:, :2].T + facets[:, 2]
    assert (facets[:, :2] >= 0).all() and (height <= units[:, 2:] * (1 + 1e-9)).all()
    again, same = lower_hull(np.vstack([hull, hull[:3]]))
    best = lambda planes: (units[:, :2] @ planes[:, :2].T + planes[:, 2]).max(axis=1)
    assert len(again) == len(hull) < 200 and np.allclose(best(facets), best(same), rtol=1e-9)
    assert (np.isclose(best(facets), units[:, 2], rtol=1e-9)).sum() >= len(hull)


def test_influence_matches_scoring_again_without_each_unit(spark):
    units = made_up(7, 25) + [(1000.0, 9.0, 9.5), (1000.0, 9.0, 9.5)]  # twins on the frontier
    rows = [(2017, *u) for u in units] + [(2019, 700.0, 5.0, 5.0)]  # a year with one unit alone
    panel = _panel(spark, rows)
    found = {(r.id_municipio, r.ano): r for r in EF.outlier_influence(panel).collect()}
    points = [(b / a, c / a) for a, b, c in units]
    scores = [brute_theta_at(points, p) for p in points]
    front = [k for k, s in enumerate(scores) if s > 1 - 1e-9]
    assert set(found) == {(f"{1000000 + k}", 2017) for k in front}
    for k in front:
        row = found[f"{1000000 + k}", 2017]
        rest = [j for j in range(len(points)) if j != k]
        new = [brute_theta_at([points[j] for j in rest], points[j]) for j in rest]
        assert row.others == len(rest)
        assert row.affected == sum(n - scores[j] > 1e-6 for n, j in zip(new, rest))
        assert row.mean_efficiency == pytest.approx(np.mean([scores[j] for j in rest]), rel=1e-9)
        assert row.mean_efficiency_without == pytest.approx(np.mean(new), rel=1e-9)


def test_one_unit_shapes_the_frontier_alone(spark):
    rows = [(2017, 100.0, 9.0, 9.0)] + [(2017, 1000.0 + k, 5.0, 5.0) for k in range(5)]
    (row,) = EF.outlier_influence(_panel(spark, rows)).collect()
    assert row.affected == 5 and row.mean_efficiency < 0.06 and row.mean_efficiency_without > 0.99
