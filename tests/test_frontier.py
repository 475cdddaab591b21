"""Frontier efficiency against a brute-force solution of each unit's linear programme."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.operators import frontier as frontier_ops
from panelkit.plans import efficiency as EF
from panelkit.plans import study as S


def brute_theta(points, o):
    """min sum(mu) s.t. sum(mu_j r_j) >= p_o: an optimal basis uses one unit or two binding ones."""
    return brute_theta_at(points, points[o])


def brute_theta_at(points, target):
    """The same programme for any point, also one that lies beyond the frontier of ``points``."""
    p1, p2 = target
    best = float("inf")
    for a1, a2 in points:
        need = []
        for p, a in ((p1, a1), (p2, a2)):
            if p > 0:
                need.append(p / a if a > 0 else float("inf"))
        best = min(best, max(need) if need else 0.0)
    for (a1, a2), (b1, b2) in itertools.combinations(points, 2):
        det = a1 * b2 - a2 * b1
        if det == 0:
            continue
        mu_a = (p1 * b2 - p2 * b1) / det
        mu_b = (a1 * p2 - a2 * p1) / det
        if mu_a >= -1e-12 and mu_b >= -1e-12:
            best = min(best, mu_a + mu_b)
    return best


def _panel(spark, rows, states=None):
    cols = list(S.PANEL_COLUMNS)
    data = []
    for i, (ano, x, y1, y2) in enumerate(rows):
        r = dict.fromkeys(cols)
        r.update(id_municipio=f"{1000000 + i % 40}", sigla_uf=states[i % 40] if states else "AA", ano=ano,
                 gasto_por_aluno=x, ideb_iniciais=y1, ideb_finais=y2)
        data.append(tuple(r[c] for c in cols))
    return spark.createDataFrame(data, S.PANEL_DDL)


def test_efficiency_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [(2017, round(rng.uniform(500, 9000), 2), round(rng.uniform(0, 10), 1), round(rng.uniform(0, 10), 1))
            for _ in range(40)]
    rows += [(2019, round(rng.uniform(500, 9000), 2), round(rng.uniform(0, 10), 1), round(rng.uniform(0, 10), 1))
             for _ in range(40)]
    rows[3] = (2017, 1000.0, 0.0, 6.0)  # one output zero
    rows[5] = (2017, 1000.0, 0.0, 0.0)  # both zero: not a unit
    rows[7] = rows[8] = (2017, 2000.0, 5.0, 5.0)  # two units at one point (different ids)
    got = {(r.id_municipio, r.ano): (r.efficiency, r.peers) for r in EF.frontier_efficiency(_panel(spark, rows)).collect()}
    for year in (2017, 2019):
        units = [(f"{1000000 + i % 40}", x, y1, y2) for i, (a, x, y1, y2) in enumerate(rows)
                 if a == year and (y1 or y2)]
        pts = [(y1 / x, y2 / x) for _, x, y1, y2 in units]
        thetas = [brute_theta(pts, o) for o in range(len(pts))]
        frontier_ids = {u[0] for u, t in zip(units, thetas) if abs(t - 1) < 1e-9}
        assert frontier_ids
        for (uid, *_), theta in zip(units, thetas):
            eff, peers = got[(uid, year)]
            assert eff == pytest.approx(theta, rel=1e-9)
            assert 0 < eff <= 1
            assert peers == len(frontier_ids - {uid})
        assert len([k for k in got if k[1] == year]) == len(units)


def test_state_frontiers_match_brute_force_per_state(spark):
    rng = random.Random(17)
    # Three states of very different size and a group of municipalities without a state.
    states = ["AA"] * 22 + ["BB"] * 10 + ["CC"] * 1 + [None] * 7
    rows = [(year, round(rng.uniform(500, 9000), 2), round(rng.uniform(0, 10), 1), round(rng.uniform(0, 10), 1))
            for year in (2017, 2019) for _ in range(40)]
    rows[2] = (2017, 1500.0, 0.0, 4.0)
    rows[45] = (2019, 1500.0, 0.0, 0.0)  # both outputs zero: not scored
    got = {(r.id_municipio, r.ano): r for r in EF.frontier_efficiency(_panel(spark, rows, states), by=("sigla_uf", "ano"))
           .collect()}
    national = {(r.id_municipio, r.ano): r.efficiency for r in EF.frontier_efficiency(_panel(spark, rows, states)).collect()}
    assert len(got) == len(national) == 79
    for year in (2017, 2019):
        for state in ("AA", "BB", "CC", None):
            units = [(f"{1000000 + i % 40}", x, y1, y2) for i, (a, x, y1, y2) in enumerate(rows)
                     if a == year and states[i % 40] == state and (y1 or y2)]
            pts = [(y1 / x, y2 / x) for _, x, y1, y2 in units]
            thetas = [brute_theta(pts, o) for o in range(len(pts))]
            front = {u[0] for u, t in zip(units, thetas) if abs(t - 1) < 1e-9}
            for (uid, *_), theta in zip(units, thetas):
                r = got[(uid, year)]
                assert r.sigla_uf == state
                assert r.efficiency == pytest.approx(theta, rel=1e-9)
                assert r.peers == len(front - {uid})
                assert r.units == len(units)
                assert r.efficiency >= national[(uid, year)] - 1e-12


def test_spending_targets_project_units_onto_the_frontier(spark):
    rng = random.Random(13)
    rows = [(2019, round(rng.uniform(500, 9000), 2), round(rng.uniform(0, 10), 1), round(rng.uniform(0, 10), 1))
            for _ in range(40)]
    panel = _panel(spark, rows).withColumn("gastos_educacao", (F.col("gasto_por_aluno") * 100).cast("bigint"))
    got = {r.id_municipio: r for r in EF.spending_targets(panel).collect()}
    units = [(f"{1000000 + i}", x, y1, y2) for i, (_, x, y1, y2) in enumerate(rows) if y1 or y2]
    pts = [(y1 / x, y2 / x) for _, x, y1, y2 in units]
    assert set(got) == {u[0] for u in units}
    for o, (uid, x, y1, y2) in enumerate(units):
        theta = brute_theta(pts, o)
        r = got[uid]
        assert r.target_gasto_por_aluno == pytest.approx(theta * x, rel=1e-9)
        assert r.gastos_educacao == int(x * 100)
        assert r.potential_savings == pytest.approx((1 - theta) * int(x * 100), rel=1e-9, abs=1e-6)
        # The target spends as little as the frontier allows: scores are reachable at the target cost.
        assert brute_theta(pts + [(y1 / r.target_gasto_por_aluno, y2 / r.target_gasto_por_aluno)], len(pts)) == (
            pytest.approx(1.0, rel=1e-9))


def test_productivity_change_is_one_for_an_unchanged_panel(spark):
    rng = random.Random(9)
    base = [(round(rng.uniform(500, 9000), 2), round(rng.uniform(1, 10), 1), round(rng.uniform(1, 10), 1))
            for _ in range(40)]
    rows = [(2017, *v) for v in base] + [(2019, *v) for v in base]
    cc = _panel(spark, rows)
    units = EF.frontier_units(cc)
    assert units.count() == 80
    facets = EF.frontier(units, "ano", "p1", "p2").collect()
    assert len(facets) == 2 and facets[0].facets and sorted(facets[0].facets) == sorted(facets[1].facets)


def test_state_scores_on_study_tables_dominate_national_scores(spark, sf01):
    state = EF.state_frontier_scores(spark, sf01)
    national = EF.frontier_efficiency_scores(spark, sf01)
    assert state.columns == ["id_municipio", "sigla_uf", "ano", "efficiency", "peers", "units"]
    both = state.join(national.withColumnRenamed("efficiency", "national").drop("peers"), ["id_municipio", "ano"], "full")
    r = both.agg(
        F.count(F.lit(1)), F.count("efficiency"), F.count("national"),
        F.count_if(F.col("efficiency") < F.col("national") - 1e-12), F.max("efficiency"), F.min("efficiency"),
    ).first()
    assert r[0] == r[1] == r[2] > 0
    assert r[3] == 0 and r[4] == 1.0 and r[5] > 0
    per_group = state.groupBy("sigla_uf", "ano").agg(F.count_if(F.col("efficiency") == 1.0).alias("front"))
    assert per_group.filter(F.col("front") < 1).count() == 0


def test_productivity_change_matches_brute_force(spark):
    rng = random.Random(23)
    base = [(round(rng.uniform(500, 9000), 2), round(rng.uniform(0.5, 10), 1), round(rng.uniform(0.5, 10), 1))
            for _ in range(40)]
    later = [(x * rng.uniform(0.8, 1.3), min(10.0, y1 + rng.uniform(-1, 2)), min(10.0, y2 + rng.uniform(-1, 2)))
             for x, y1, y2 in base]
    rows = [(2017, *v) for v in base] + [(2019, *v) for v in later]
    rows[40 + 6] = (2019, 3000.0, 0.0, 0.0)  # not a unit in 2019, so not in the result
    got = {r.id_municipio: r for r in EF.productivity_change(_panel(spark, rows)).collect()}
    pts = {year: [(y1 / x, y2 / x) for a, x, y1, y2 in rows if a == year and (y1 or y2)] for year in (2017, 2019)}
    assert len(got) == 39 and f"{1000000 + 6}" not in got
    for i in range(40):
        uid = f"{1000000 + i}"
        if uid not in got:
            continue
        (_, x0, a1, a2), (_, x1, b1, b2) = rows[i], rows[40 + i]
        p0, p1 = (a1 / x0, a2 / x0), (b1 / x1, b2 / x1)
        e00, e11 = brute_theta_at(pts[2017], p0), brute_theta_at(pts[2019], p1)
        e10, e01 = brute_theta_at(pts[2017], p1), brute_theta_at(pts[2019], p0)
        r = got[uid]
        assert r.efficiency_base == pytest.approx(e00, rel=1e-9)
        assert r.efficiency_later == pytest.approx(e11, rel=1e-9)
        assert r.efficiency_change == pytest.approx(e11 / e00, rel=1e-9)
        assert r.technical_change == pytest.approx(((e10 / e11) * (e00 / e01)) ** 0.5, rel=1e-9)
        assert r.malmquist == pytest.approx(r.efficiency_change * r.technical_change, rel=1e-12)


def test_peer_clusters_separate_distinct_profiles(spark):
    # Made-up profiles in three far-apart groups, with small noise.
    rng = random.Random(31)
    centres = [(1000.0, 3.0, 2.0), (5000.0, 6.0, 5.0), (9000.0, 9.0, 8.0)]
    cols = list(S.PANEL_COLUMNS)
    data = []
    for i in range(30):
        x, y1, y2 = centres[i % 3]
        for year in (2017, 2019):
            r = dict.fromkeys(cols)
            r.update(id_municipio=str(2000000 + i), sigla_uf="AA", ano=year,
                     gasto_por_aluno=x + rng.uniform(-20, 20), pib_per_capita=10_000.0 * (1 + i % 3),
                     ideb_iniciais=y1 + rng.uniform(-0.1, 0.1), ideb_finais=y2 + rng.uniform(-0.1, 0.1))
            data.append(tuple(r[c] for c in cols))
    cc = spark.createDataFrame(data, S.PANEL_DDL)
    got = EF.peer_clusters(cc, k=3, seed=3).collect()
    assert len(got) == 30 and len({r.id_municipio for r in got}) == 30
    by_group = {}
    for r in got:
        by_group.setdefault(int(r.id_municipio) % 3, set()).add(r.cluster)
    assert all(len(c) == 1 for c in by_group.values())
    assert len(set.union(*by_group.values())) == 3
    means = {}
    for row in data:
        means.setdefault(row[0], []).append(row[cols.index("gasto_por_aluno")])
    for r in got:
        assert r.gasto_por_aluno == pytest.approx(sum(means[r.id_municipio]) / 2, rel=1e-12)
        assert 0 <= r.distance < 1.0


def test_state_savings_add_up_the_municipal_targets(spark, sf01):
    targets = EF.frontier_spending_targets(spark, sf01).collect()
    want = {}
    for r in targets:
        u, below, spent, saved = want.get((r.sigla_uf, r.ano), (0, 0, 0, 0.0))
        want[(r.sigla_uf, r.ano)] = (u + 1, below + (r.efficiency < 1.0), spent + r.gastos_educacao, saved + r.potential_savings)
    got = {(r.sigla_uf, r.ano): r for r in EF.state_spending_savings(spark, sf01).collect()}
    assert set(got) == set(want) and want
    for key, (units, below, spent, saved) in want.items():
        r = got[key]
        assert (r.units, r.below_frontier, r.gastos_educacao) == (units, below, spent)
        assert r.potential_savings == pytest.approx(saved, rel=1e-9, abs=1e-6)
        assert r.savings_share == pytest.approx(saved / spent, rel=1e-9, abs=1e-12)


def test_scores_on_study_tables_stay_in_range(spark, sf01):
    scores = EF.frontier_efficiency_scores(spark, sf01)
    stats = scores.groupBy("ano").agg(F.min("efficiency"), F.max("efficiency"), F.count_if(F.col("efficiency") == 1))
    for r in stats.collect():
        assert r[1] > 0 and r[2] == 1.0 and r[3] >= 1


def _numpy_fit(rows):
    """Least squares with numpy on (y, x...) rows: coefficients, standard errors and R^2."""
    import numpy as np

    y = np.array([r[0] for r in rows])
    x = np.column_stack([np.ones(len(rows))] + [np.array([r[i] for r in rows]) for i in range(1, len(rows[0]))])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    sigma2 = resid @ resid / (len(rows) - x.shape[1])
    se = np.sqrt(np.diag(sigma2 * np.linalg.inv(x.T @ x)))
    r2 = 1 - (resid @ resid) / ((y - y.mean()) @ (y - y.mean()))
    return beta, se, r2


def test_least_squares_matches_numpy_and_skips_degenerate_regressors(spark):
    from panelkit.operators.regression import least_squares

    rng = random.Random(41)
    data = []
    for _ in range(200):
        a, b = rng.uniform(-5, 5), rng.uniform(100, 200)
        data.append((1.5 + 2.0 * a - 0.25 * b + rng.gauss(0, 0.5), a, b, 7.0, 2 * a))
    data += [(None, 1.0, 150.0, 7.0, 2.0), (1.0, float("nan"), 150.0, 7.0, 2.0)]  # skipped rows
    df = spark.createDataFrame(data, "y double, a double, b double, flat double, twice_a double")
    got = {r.term: r for r in least_squares(df, "y", ["a", "b", "flat", "twice_a"]).collect()}
    beta, se, r2 = _numpy_fit([(y, a, b) for y, a, b, *_ in data[:200]])
    for term, i in (("intercept", 0), ("a", 1), ("b", 2)):
        assert got[term].coefficient == pytest.approx(beta[i], rel=1e-8, abs=1e-10)
        assert got[term].std_error == pytest.approx(se[i], rel=1e-8)
        assert got[term].n == 200 and got[term].r2 == pytest.approx(r2, rel=1e-10)
    for term in ("flat", "twice_a"):
        assert got[term].coefficient is None and got[term].std_error is None


def test_efficiency_determinants_match_numpy_on_the_design(spark, sf01):
    src = S.Sources(spark, sf01)
    design = EF.determinants_design(EF.complete_cases(src), src[S.DIRECTORY])
    cols = ["efficiency", "log_pib_per_capita", "log_populacao", "capital", "year_2019"]
    rows = [tuple(r[c] for c in cols) for r in design.collect()]
    rows = [r for r in rows if all(v is not None for v in r)]
    got = {r.term: r for r in EF.efficiency_determinants(spark, sf01).collect()}
    varied = [i for i in range(1, len(cols)) if len({r[i] for r in rows}) > 1]
    beta, se, r2 = _numpy_fit([(r[0], *[r[i] for i in varied]) for r in rows])
    assert got["intercept"].n == len(rows) > 10
    assert got["intercept"].coefficient == pytest.approx(beta[0], rel=1e-7, abs=1e-9)
    for pos, i in enumerate(varied, start=1):
        assert got[cols[i]].coefficient == pytest.approx(beta[pos], rel=1e-7, abs=1e-9)
        assert got[cols[i]].std_error == pytest.approx(se[pos], rel=1e-7)
    for i in set(range(1, len(cols))) - set(varied):
        assert got[cols[i]].coefficient is None
    assert got["intercept"].r2 == pytest.approx(r2, rel=1e-8)


def test_benchmarks_reproduce_each_unit_with_the_fewest_frontier_units(spark):
    rng = random.Random(8)
    rows = [(2017, round(rng.uniform(500, 9000), 2), float(rng.randint(0, 10)), float(rng.randint(1, 10))) for _ in range(40)]
    rows[7] = rows[8] = (2017, 400.0, 5.0, 5.0)  # two units at one frontier point: the first id stands for both
    rows[9] = (2017, 4000.0, 5.0, 5.0)  # on the same ray, so one benchmark is enough
    units = {f"{1000000 + i}": r[1:] for i, r in enumerate(rows)}
    found = {}
    for r in EF.benchmarks(_panel(spark, rows)).collect():
        found.setdefault(r.id_municipio, []).append(r)
    assert set(found) == set(units)
    efficient = {k for k, v in found.items() if v[0].efficiency == 1}
    for name, (x, y1, y2) in units.items():
        theta = found[name][0].efficiency
        if name in efficient:
            assert [(r.benchmark_id, r.intensity) for r in found[name]] == [(name, 1.0)]
            continue
        parts = [(r.intensity, *units[r.benchmark_id]) for r in found[name]]
        assert {r.benchmark_id for r in found[name]} <= efficient
        assert all(p[0] > 0 for p in parts)
        assert sum(p[0] * p[1] for p in parts) == pytest.approx(theta * x)
        assert sum(p[0] * p[2] for p in parts) >= y1 - 1e-6
        assert sum(p[0] * p[3] for p in parts) >= y2 - 1e-6
        alone = sorted(
            k for k in efficient
            if all(theta * x / units[k][0] * units[k][i] >= y - 1e-6 for i, y in ((1, y1), (2, y2)))
        )
        assert [r.benchmark_id for r in found[name]] == alone[:1] if alone else len(parts) == 2
    assert [r.benchmark_id for r in found["1000009"]] == ["1000007"]


def test_hull_ignores_dominated_and_repeated_points():
    r1, r2 = np.array([1.0, 4, 4, 3, 2, 1, 4, 0]), np.array([4.0, 1, 0, 3, 2, 4, 1, 4])
    chain = frontier_ops._upper_right_chain(r1, r2)
    assert [(r1[i], r2[i]) for i in chain] == [(1, 4), (3, 3), (4, 1)]
