"""Efficiency of municipal education spending.

DEA scores against the national frontier of a year or a state's own frontier,
productivity change between years, a second-stage regression of the scores and
peer clusters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.convex_frontier import convex_frontier, least_input
from panelkit.operators.frontier import efficiency, frontier, frontiers_without_each, reference_points, snap_to_one
from panelkit.operators.regression import least_squares
from panelkit.plans import study as S
from panelkit.plans.analysis import complete_cases


def frontier_units(cc: DataFrame) -> DataFrame:
    """Per year, ids with exactly one complete-case row, positive spending and some score."""
    one = cc.filter(F.col("id_municipio").isNotNull()).groupBy("id_municipio", "ano").agg(
        F.count(F.lit(1)).alias("_n"),
        F.first("sigla_uf").alias("sigla_uf"),
        F.first("gasto_por_aluno").alias("x"),
        F.first("gastos_educacao").alias("spending"),
        F.first("ideb_iniciais").alias("y1"),
        F.first("ideb_finais").alias("y2"),
    )
    units = one.filter((F.col("_n") == 1) & (F.col("x") > 0) & ((F.col("y1") != 0) | (F.col("y2") != 0)))
    return units.select(
        "id_municipio",
        "sigla_uf",
        "ano",
        "x",
        "spending",
        "y1",
        "y2",
        (F.col("y1") / F.col("x")).alias("p1"),
        (F.col("y2") / F.col("x")).alias("p2"),
    )


def frontier_efficiency(cc: DataFrame, by: tuple[str, ...] = ("ano",), carry: tuple[str, ...] = ()) -> DataFrame:
    """Each unit's efficiency against the frontier of its group (``by``), and its group's other frontier units.

    Groups are matched null-safely, so units with a NULL key (a missing state)
    are scored against each other rather than dropped.  ``carry`` names unit
    columns (``x``, ``spending``, ...) to keep beside the score.
    """
    keys = list(by)
    units = frontier_units(cc)
    facets = frontier(units, keys, "p1", "p2").select(*[F.col(k).alias(f"_g_{k}") for k in keys], "facets")
    same_group = reduce(lambda a, b: a & b, [units[k].eqNullSafe(facets[f"_g_{k}"]) for k in keys])
    scored = units.join(facets, same_group).select(
        "id_municipio", "sigla_uf", "ano", *carry,
        snap_to_one(efficiency(F.col("facets"), F.col("p1"), F.col("p2"))).alias("efficiency"),
    )
    per_group = scored.groupBy(*keys).agg(
        F.count_if(F.col("efficiency") == 1.0).alias("_front"), F.count(F.lit(1)).alias("units")
    ).select(*[F.col(k).alias(f"_g_{k}") for k in keys], "_front", "units")
    in_group = reduce(lambda a, b: a & b, [scored[k].eqNullSafe(per_group[f"_g_{k}"]) for k in keys])
    return scored.join(per_group, in_group).select(
        "id_municipio",
        "sigla_uf",
        "ano",
        "efficiency",
        (F.col("_front") - F.when(F.col("efficiency") == 1.0, 1).otherwise(0)).cast("bigint").alias("peers"),
        "units",
        *carry,
    )


def frontier_efficiency_scores(spark: SparkSession, root: str) -> DataFrame:
    """Input-oriented constant-returns efficiency of each complete-case municipality per study year."""
    return frontier_efficiency(complete_cases(S.Sources(spark, root))).select(
        "id_municipio", "ano", "efficiency", "peers"
    )


def state_frontier_scores(spark: SparkSession, root: str) -> DataFrame:
    """Efficiency of each complete-case municipality against its own state's frontier in each study year.

    Within-state scores compare a municipality only with peers that share its
    state's funding rules; ``peers`` counts the other municipalities on that
    state frontier and ``units`` the municipalities scored in the state-year.
    A state score is never below the national score of the same unit.
    """
    return frontier_efficiency(complete_cases(S.Sources(spark, root)), by=("sigla_uf", "ano"))


def frontier_productivity_change(
    spark: SparkSession, root: str, base_year: int = 2017, later_year: int = 2019
) -> DataFrame:
    """Malmquist productivity change of each complete-case municipality between two years."""
    return productivity_change(complete_cases(S.Sources(spark, root), (base_year, later_year)), base_year, later_year)


def productivity_change(cc: DataFrame, base_year: int = 2017, later_year: int = 2019) -> DataFrame:
    """Malmquist productivity index between two years, split into efficiency and technical change.

    Each unit present in both years is scored against both years' frontiers:
    ``malmquist = efficiency_change x technical_change``, above 1 meaning more
    quality per unit of spending.
    """
    units = frontier_units(cc).filter(F.col("ano").isin(base_year, later_year))
    facets = frontier(units, "ano", "p1", "p2")
    other = F.when(F.col("ano") == base_year, F.lit(later_year)).otherwise(F.lit(base_year))
    own = units.join(facets, "ano").select(
        "id_municipio", "ano", snap_to_one(efficiency(F.col("facets"), F.col("p1"), F.col("p2"))).alias("own")
    )
    cross_facets = facets.select(F.col("ano").alias("_other"), F.col("facets").alias("_f"))
    cross = units.withColumn("_other", other).join(cross_facets, "_other").select(
        "id_municipio",
        "ano",
        snap_to_one(efficiency(F.col("_f"), F.col("p1"), F.col("p2")), cap=False).alias("cross"),
    )
    both = own.join(cross, ["id_municipio", "ano"])

    def at(year, c):
        return F.max(F.when(F.col("ano") == year, F.col(c)))

    per_unit = both.groupBy("id_municipio").agg(
        F.count(F.lit(1)).alias("_years"),
        at(base_year, "own").alias("efficiency_base"),
        at(later_year, "own").alias("efficiency_later"),
        at(later_year, "cross").alias("_later_on_base"),
        at(base_year, "cross").alias("_base_on_later"),
    ).filter(F.col("_years") == 2)
    ec = F.col("efficiency_later") / F.col("efficiency_base")
    tc = F.sqrt(
        (F.col("_later_on_base") / F.col("efficiency_later")) * (F.col("efficiency_base") / F.col("_base_on_later"))
    )
    return per_unit.select(
        "id_municipio",
        "efficiency_base",
        "efficiency_later",
        ec.alias("efficiency_change"),
        tc.alias("technical_change"),
        (ec * tc).alias("malmquist"),
    )


def spending_targets(cc: DataFrame) -> DataFrame:
    """Per scored unit and year, the spending per student that would put it on its year's frontier.

    With one input and constant returns the frontier projection is radial: the
    target is ``efficiency x gasto_por_aluno`` at unchanged scores, and
    ``(1 - efficiency)`` of the unit's education spending is its potential saving.
    """
    scored = frontier_efficiency(cc, carry=("x", "spending"))
    return scored.select(
        "id_municipio",
        "sigla_uf",
        "ano",
        "efficiency",
        F.col("x").alias("gasto_por_aluno"),
        (F.col("efficiency") * F.col("x")).alias("target_gasto_por_aluno"),
        F.col("spending").alias("gastos_educacao"),
        ((F.lit(1.0) - F.col("efficiency")) * F.col("spending")).alias("potential_savings"),
    )


def frontier_spending_targets(spark: SparkSession, root: str) -> DataFrame:
    """Target spending per student and potential savings of each complete-case municipality per study year."""
    return spending_targets(complete_cases(S.Sources(spark, root)))


def state_spending_savings(spark: SparkSession, root: str) -> DataFrame:
    """Per state and study year: scored municipalities, those below the frontier, and their potential savings.

    Sums of the per-municipality targets (a map-side combined aggregation, so a
    large state ships one partial row per task); ``savings_share`` is the part
    of the state's education spending that the frontier says could be saved.
    """
    targets = spending_targets(complete_cases(S.Sources(spark, root)))
    summary = targets.groupBy("sigla_uf", "ano").agg(
        F.count(F.lit(1)).alias("units"),
        F.count_if(F.col("efficiency") < 1.0).alias("below_frontier"),
        F.sum("gastos_educacao").alias("gastos_educacao"),
        F.sum("potential_savings").alias("potential_savings"),
    )
    return summary.withColumn(
        "savings_share",
        F.when(F.col("gastos_educacao") > 0, F.col("potential_savings") / F.col("gastos_educacao")),
    )


def benchmarks(cc: DataFrame) -> DataFrame:
    """Per scored unit and year, the frontier units whose combination it is measured against.

    ``intensity`` is the multiple of the benchmark's spending per student and scores
    that enters the combination.  A unit on the frontier has only itself.
    """
    units = frontier_units(cc)
    scored = units.join(frontier(units, "ano", "p1", "p2"), "ano")
    scored = scored.withColumn("efficiency", snap_to_one(efficiency(F.col("facets"), F.col("p1"), F.col("p2"))))
    efficient = scored.filter(F.col("efficiency") == 1.0)
    # Units at one point are interchangeable; the first id stands for them.
    points = efficient.groupBy("ano", "p1", "p2").agg(F.min(F.struct("id_municipio", "x")).alias("_u"))
    points = points.groupBy("ano").agg(
        F.collect_list(F.struct("_u.id_municipio", "_u.x", F.col("p1").alias("r1"), F.col("p2").alias("r2"))).alias("points")
    )
    found = reference_points(F.col("points"), F.col("facets"), F.col("efficiency"), F.col("p1"), F.col("p2"))
    others = (
        scored.filter(F.col("efficiency") < 1.0)
        .join(points, "ano")
        .select("id_municipio", "ano", "x", "efficiency", F.explode(found).alias("b"))
        .select(
            "id_municipio",
            "ano",
            F.col("b.point.id_municipio").alias("benchmark_id"),
            (F.col("b.share") * F.col("x") / F.col("b.point.x")).alias("intensity"),
            "efficiency",
        )
    )
    own = efficient.select(
        "id_municipio", "ano", F.col("id_municipio").alias("benchmark_id"), F.lit(1.0).alias("intensity"), "efficiency"
    )
    return own.unionByName(others)


def frontier_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    """Frontier municipalities that each complete-case municipality is measured against per study year."""
    return benchmarks(complete_cases(S.Sources(spark, root)))


# ---------------------------------------------------------------- second stage

DETERMINANTS = ("log_pib_per_capita", "log_populacao", "capital")


def determinants_design(cc: DataFrame, directory: DataFrame, years=S.STUDY_YEARS) -> DataFrame:
    """One row per scored unit: its national frontier score and the regressors of the second stage.

    Regressors are the logs of GDP per head and population, whether the
    municipality is its state's capital, and one indicator per year after the
    first.  Non-positive values have no logarithm and give NULL.
    """
    years = sorted(int(y) for y in years)
    scores = frontier_efficiency(cc).select("id_municipio", "ano", "efficiency")
    sizes = cc.filter(F.col("id_municipio").isNotNull()).groupBy("id_municipio", "ano").agg(
        F.count(F.lit(1)).alias("_n"), F.first("populacao").alias("_pop"), F.first("pib_per_capita").alias("_gdp")
    ).filter(F.col("_n") == 1)
    capitals = directory.select("id_municipio", F.col("capital_uf").cast("double").alias("capital"))
    joined = scores.join(sizes, ["id_municipio", "ano"]).join(capitals, "id_municipio", "left")
    return joined.select(
        "id_municipio",
        "ano",
        "efficiency",
        F.when(F.col("_gdp") > 0, F.log(F.col("_gdp"))).alias("log_pib_per_capita"),
        F.when(F.col("_pop") > 0, F.log(F.col("_pop").cast("double"))).alias("log_populacao"),
        "capital",
        *[(F.col("ano") == y).cast("double").alias(f"year_{y}") for y in years[1:]],
    )


def efficiency_determinants(spark: SparkSession, root: str, years=S.STUDY_YEARS) -> DataFrame:
    """Second stage of the efficiency study: least squares of the frontier score on wealth, size and capital status.

    Pooled over the study years with a year indicator; one row per term with
    its coefficient, standard error, t value, the rows used and R^2.
    """
    src = S.Sources(spark, root)
    design = determinants_design(complete_cases(src, years), src[S.DIRECTORY], years)
    later = [f"year_{y}" for y in sorted(int(y) for y in years)[1:]]
    return least_squares(design, "efficiency", [*DETERMINANTS, *later])


# ---------------------------------------------------------------- peer clusters

PROFILE = ("gasto_por_aluno", "pib_per_capita", "ideb_iniciais", "ideb_finais")


def municipality_clusters(spark: SparkSession, root: str, k: int = 5, seed: int = 11) -> DataFrame:
    """Peer groups of complete-case municipalities by spending, wealth and quality."""
    return peer_clusters(complete_cases(S.Sources(spark, root)), k, seed)


def peer_clusters(cc: DataFrame, k: int = 5, seed: int = 11) -> DataFrame:
    """Cluster municipalities of a complete-case panel by their mean profile.

    A municipality's profile is the mean of its complete-case rows; profiles are
    standardised and grouped with Spark ML's distributed k-means (k-means||
    initialisation, one aggregation per iteration).  Each row carries the
    cluster id and the distance to its cluster centre in standardised units.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    spark = cc.sparkSession
    profiles = cc.filter(F.col("id_municipio").isNotNull()).groupBy("id_municipio").agg(
        F.max("sigla_uf").alias("sigla_uf"), *[F.avg(c).alias(c) for c in PROFILE]
    )
    assembled = VectorAssembler(inputCols=list(PROFILE), outputCol="_raw").transform(profiles)
    scaled = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True).fit(assembled).transform(
        assembled
    )
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    centres = spark.createDataFrame(
        [(i, [float(v) for v in c]) for i, c in enumerate(model.clusterCenters())], "cluster int, centre array<double>"
    )
    assigned = model.transform(scaled).join(centres, "cluster")
    diff = F.zip_with(vector_to_array("features"), F.col("centre"), lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, v: acc + v))
    return assigned.select(
        "id_municipio", "sigla_uf", F.col("cluster").cast("int"), *PROFILE, distance.alias("distance")
    )


# ---------------------------------------------------------------- returns to scale and outliers


def variable_returns(cc: DataFrame) -> DataFrame:
    """Efficiency of each unit against combinations of units of its own scale, and what its scale costs it.

    ``scale_efficiency`` is the constant-returns efficiency over the variable-returns one.
    """
    units = frontier_units(cc)
    constant = frontier(units, "ano", "p1", "p2").withColumnRenamed("facets", "rays")
    variable = convex_frontier(units, ["ano"], "y1", "y2", "x")
    crs = snap_to_one(efficiency(F.col("rays"), F.col("p1"), F.col("p2")))
    vrs = F.greatest(snap_to_one(least_input(F.col("facets"), F.col("y1"), F.col("y2")) / F.col("x")), crs)
    return units.join(constant, "ano").join(variable, "ano").select(
        "id_municipio", "ano", vrs.alias("efficiency_vrs"), crs.alias("efficiency_crs"), (crs / vrs).alias("scale_efficiency")
    )


def frontier_variable_returns(spark: SparkSession, root: str) -> DataFrame:
    """Efficiency under variable returns to scale of each complete-case municipality per study year."""
    return variable_returns(complete_cases(S.Sources(spark, root)))


NOTICEABLE = 1e-6


def outlier_influence(cc: DataFrame) -> DataFrame:
    """For each unit on its year's frontier, the others' mean efficiency with and without it.

    A data error that puts a unit on the frontier pulls down every unit that is
    measured against it, which shows as a large gap and many affected units.
    """
    units = frontier_units(cc).select("id_municipio", "ano", "p1", "p2")
    score = lambda: snap_to_one(efficiency(F.col("facets"), F.col("p1"), F.col("p2")))
    scored = units.join(frontier(units, "ano", "p1", "p2"), "ano").withColumn("efficiency", score()).drop("facets")
    years = scored.groupBy("ano").agg((F.count(F.lit(1)) - 1).alias("others"), F.sum("efficiency").alias("total"))
    # Only units that gain from a removal are kept and summed: few per unit, as few facets bound each.
    gained = scored.join(frontiers_without_each(units, ["ano"], "p1", "p2"), "ano").select(
        "ano", "r1", "r2", (score() - F.col("efficiency")).alias("gain")
    ).where("gain > 0")
    gains = gained.groupBy("ano", F.col("r1").alias("p1"), F.col("r2").alias("p2")).agg(
        F.sum("gain").alias("gain"), F.count_if(F.col("gain") > NOTICEABLE).alias("affected")
    )
    front = scored.where("efficiency = 1").join(years.where("others > 0"), "ano").join(gains, ["ano", "p1", "p2"], "left")
    mean = (F.col("total") - 1) / F.col("others")
    return front.select(
        "id_municipio", "ano", "others", F.coalesce("affected", F.lit(0)).alias("affected"), mean.alias("mean_efficiency"),
        (mean + F.coalesce("gain", F.lit(0.0)) / F.col("others")).alias("mean_efficiency_without"),
    )


def frontier_outlier_influence(spark: SparkSession, root: str) -> DataFrame:
    """How far each frontier municipality alone pulls down the others' efficiency."""
    return outlier_influence(complete_cases(S.Sources(spark, root)))
