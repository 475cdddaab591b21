"""Analyses of the panel: state summaries, changes, rankings, deciles, outliers,
stage pivots, spending shares, quantiles, heavy hitters, trends, regression and sampling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions import non_negative_or_null, round2, within_or_null
from panelkit.operators.completeness import any_missing, balanced_complete_cases
from panelkit.operators.ordering import equal_buckets, exact_median, positions_within
from panelkit.plans import education as E
from panelkit.plans import study as S
from panelkit.plans.layers import label_panel
from panelkit.sources.sql import sql_source
from panelkit.sources.tables import read_source


def _src(spark: SparkSession, root: str) -> S.Sources:
    return S.Sources(spark, root)


def complete_cases(src, years=S.STUDY_YEARS) -> DataFrame:
    """The balanced complete-case panel: null-free municipalities seen in each of the years."""
    return balanced_complete_cases(label_panel(E.silver_panel(src, years), years))


# ---------------------------------------------------------------- state summaries


def state_year_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per state and study year: municipalities, totals, mean scores and complete rows."""
    panel = E.silver_panel(_src(spark, root))
    complete = ~any_missing(panel, list(S.REQUIRED_COLUMNS))
    return panel.groupBy("sigla_uf", "ano").agg(
        F.count_distinct("id_municipio").alias("municipalities"),
        F.sum("populacao").alias("populacao_total"),
        F.sum("pib").alias("pib_total"),
        F.sum("gastos_educacao").alias("gastos_total"),
        F.sum("quantidade_matricula").alias("matricula_total"),
        F.avg("ideb_iniciais").alias("ideb_iniciais_mean"),
        F.avg("ideb_finais").alias("ideb_finais_mean"),
        F.count_if(complete).alias("complete_rows"),
    )


def enrolment_weighted_state_ideb(spark: SparkSession, root: str) -> DataFrame:
    """Early-grade index per state and year, each complete-case row weighted by its enrolment."""
    cc = complete_cases(_src(spark, root))
    weight = F.sum("quantidade_matricula")
    agg = cc.groupBy("sigla_uf", "ano").agg(
        F.count(F.lit(1)).alias("n_rows"),
        weight.alias("weight_total"),
        F.sum(F.col("ideb_iniciais") * F.col("quantidade_matricula")).alias("_weighted"),
    )
    return agg.select(
        "sigla_uf",
        "ano",
        "n_rows",
        "weight_total",
        F.when(F.col("weight_total") != 0, F.col("_weighted") / F.col("weight_total")).alias("ideb_iniciais_weighted"),
    )


def municipality_change_2017_2019(spark: SparkSession, root: str) -> DataFrame:
    """Change from 2017 to 2019 per complete-case municipality with exactly one row in each year."""
    cc = complete_cases(_src(spark, root)).filter(F.col("id_municipio").isNotNull())
    measures = ["pib_per_capita", "gasto_por_aluno", "ideb_iniciais", "ideb_finais"]

    def at(year: int, c: str):
        return F.max(F.when(F.col("ano") == year, F.col(c)))

    agg = cc.groupBy("id_municipio").agg(
        F.count_if(F.col("ano") == 2017).alias("_n17"),
        F.count_if(F.col("ano") == 2019).alias("_n19"),
        at(2019, "sigla_uf").alias("sigla_uf"),
        *[(at(2019, m) - at(2017, m)).alias(f"d_{m}") for m in measures],
    )
    return agg.filter((F.col("_n17") == 1) & (F.col("_n19") == 1)).select(
        "id_municipio", "sigla_uf", *[f"d_{m}" for m in measures]
    )


# ---------------------------------------------------------------- rankings and distributions


def ideb_top10_by_state(spark: SparkSession, root: str, year: int = 2019, top: int = 10) -> DataFrame:
    """The ``top`` municipalities by early-grade index in each state (ties broken by id).

    The row-number filter is planned as a per-partition group limit before the
    shuffle, so only ``top`` rows per state leave each map task.
    """
    panel = E.silver_panel(_src(spark, root), [year]).filter(
        F.col("id_municipio").isNotNull() & F.col("sigla_uf").isNotNull() & F.col("ideb_iniciais").isNotNull()
    )
    best = panel.groupBy("sigla_uf", "id_municipio").agg(
        F.max("ideb_iniciais").alias("ideb_iniciais"), F.max("nome").alias("nome")
    )
    w = Window.partitionBy("sigla_uf").orderBy(F.col("ideb_iniciais").desc(), F.col("id_municipio").asc())
    ranked = best.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.select("sigla_uf", F.col("rank").cast("int"), "id_municipio", "nome", "ideb_iniciais")


def gdp_per_capita_deciles(spark: SparkSession, root: str, buckets: int = 10) -> DataFrame:
    """Decile of GDP per head within each year for every complete-case row."""
    cc = complete_cases(_src(spark, root)).select("id_municipio", "ano", "pib_per_capita")
    ranked = positions_within(cc, ["ano"], [F.col("pib_per_capita").asc(), F.col("id_municipio").asc()])
    return ranked.select(
        "id_municipio", "ano", "pib_per_capita", equal_buckets("position", "group_size", buckets).alias("decile")
    )


def spending_outliers_by_state(spark: SparkSession, root: str, factor: float = 3.0) -> DataFrame:
    """Rows whose spending per student exceeds ``factor`` times their state's median that year."""
    rows = E.silver_panel(_src(spark, root)).filter(
        F.col("gasto_por_aluno").isNotNull() & F.col("sigla_uf").isNotNull()
    ).select("id_municipio", "sigla_uf", "ano", "gasto_por_aluno")
    medians = exact_median(rows, ["sigla_uf", "ano"], "gasto_por_aluno", "state_median")
    return rows.join(medians, ["sigla_uf", "ano"]).filter(
        F.col("gasto_por_aluno") > factor * F.col("state_median")
    ).select("id_municipio", "sigla_uf", "ano", "gasto_por_aluno", "state_median")


QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def approx_spending_per_student_quantiles(
    spark: SparkSession, root: str, accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of spending per student per state and year.

    ``percentile_approx`` keeps a mergeable sketch per group, so the work is
    partial-aggregated; its rank error is at most ``n / accuracy``.
    """
    rows = E.silver_panel(_src(spark, root)).filter(
        F.col("gasto_por_aluno").isNotNull() & F.col("sigla_uf").isNotNull()
    )
    agg = rows.groupBy("sigla_uf", "ano").agg(
        F.percentile_approx("gasto_por_aluno", list(QUANTILES), accuracy).alias("_values"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    zipped = agg.select("sigla_uf", "ano", "n_rows", F.explode(F.arrays_zip(qs.alias("q"), F.col("_values").alias("value"))).alias("_z"))
    return zipped.select("sigla_uf", "ano", F.col("_z.q").alias("q"), F.col("_z.value").alias("value"), "n_rows")


def enrolment_heavy_hitters(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Municipalities holding at least ``share`` of all enrolment rows, with their exact row counts.

    Counting per id is a map-side combined aggregation, so the hot keys this
    report looks for never gather their rows in one task.
    """
    rows = read_source(spark, root, S.ENROLMENT)
    total = rows.count()
    counts = rows.groupBy("id_municipio").agg(F.count(F.lit(1)).alias("est_rows"))
    return counts.filter(F.col("est_rows") >= F.lit(share) * F.lit(total)).select("id_municipio", "est_rows")


# ---------------------------------------------------------------- sources by stage and location

# Enrolment stages by exact label prefix.
STAGE_PREFIXES = (
    ("Educação Infantil - Creche", "creche"),
    ("Educação Infantil - Pré-Escola", "pre_escola"),
    ("Ensino Fundamental - Anos Iniciais", "fund_iniciais"),
    ("Ensino Fundamental - Anos Finais", "fund_finais"),
    ("Ensino Médio", "medio"),
    ("EJA", "eja"),
)


def enrolment_stage_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Validated municipal enrolment per municipality and year, one column per school stage."""
    rows = read_source(spark, root, S.ENROLMENT).filter(F.col("rede") == F.lit(S.ENROLMENT_NETWORK))
    stage = None
    for prefix, name in STAGE_PREFIXES:
        cond = F.col("etapa_ensino").startswith(prefix)
        stage = F.when(cond, F.lit(name)) if stage is None else stage.when(cond, F.lit(name))
    staged = rows.select(
        "id_municipio", "sigla_uf", "ano", stage.alias("_stage"),
        non_negative_or_null(F.col("quantidade_matricula")).alias("_n"),
    ).filter(F.col("_stage").isNotNull())
    return staged.groupBy("id_municipio", "sigla_uf", "ano").agg(
        *[F.sum(F.when(F.col("_stage") == name, F.col("_n"))).alias(name) for _, name in STAGE_PREFIXES]
    )


def dropout_location_gap(spark: SparkSession, root: str) -> DataFrame:
    """Rural minus urban early-grade dropout rate in the municipal network, per municipality and year."""
    rows = read_source(spark, root, S.DROPOUT).filter(
        (F.col("rede") == F.lit(S.DROPOUT_NETWORK)) & F.col("localizacao").isin("rural", "urbana")
    )
    rate = non_negative_or_null(F.col("taxa_abandono_ef_anos_iniciais"), is_float=True)
    agg = rows.groupBy("id_municipio", "ano").agg(
        F.avg(F.when(F.col("localizacao") == "rural", rate)).alias("rural_rate"),
        F.avg(F.when(F.col("localizacao") == "urbana", rate)).alias("urban_rate"),
    )
    return agg.filter(F.col("rural_rate").isNotNull() & F.col("urban_rate").isNotNull()).select(
        "id_municipio", "ano", "rural_rate", "urban_rate", (F.col("rural_rate") - F.col("urban_rate")).alias("gap")
    )


def _valid_amount():
    return non_negative_or_null(F.col("valor"), is_float=True)


def education_spending_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of total paid spending that went to education, per municipality and year."""
    rows = read_source(spark, root, S.SPENDING).filter(F.col("estagio") == F.lit(S.PAID_STAGE))
    agg = rows.groupBy("id_municipio", "ano").agg(
        F.sum(F.when(F.col("conta") == F.lit(S.EDUCATION_ACCOUNT), _valid_amount())).alias("educacao"),
        F.sum(F.when(F.col("conta") == F.lit("Total Despesas"), _valid_amount())).alias("total"),
    )
    share = F.when(
        (F.col("total") > 0) & F.col("educacao").isNotNull(), round2(F.lit(100.0) * F.col("educacao") / F.col("total"))
    )
    return agg.select("id_municipio", "ano", "educacao", "total", share.alias("share_pct"))


# Budget execution stages: committed, liquidated, paid.
EXECUTION_STAGES = (
    ("Despesas Empenhadas", "empenhado"),
    ("Despesas Liquidadas", "liquidado"),
    ("Despesas Pagas", "pago"),
)


def spending_stage_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Education spending committed, liquidated and paid, and the paid share of committed."""
    rows = read_source(spark, root, S.SPENDING).filter(F.col("conta") == F.lit(S.EDUCATION_ACCOUNT))
    agg = rows.groupBy("id_municipio", "ano").agg(
        *[F.sum(F.when(F.col("estagio") == F.lit(label), _valid_amount())).alias(name) for label, name in EXECUTION_STAGES]
    )
    ratio = F.when((F.col("empenhado") > 0) & F.col("pago").isNotNull(), round2(F.col("pago") / F.col("empenhado")))
    return agg.select("id_municipio", "ano", "empenhado", "liquidado", "pago", ratio.alias("paid_ratio"))


# ---------------------------------------------------------------- trends and fits


def ideb_trend_slope(spark: SparkSession, root: str, min_years: int = 3) -> DataFrame:
    """Least-squares trend per year of each municipality's valid early-grade index."""
    rows = read_source(spark, root, S.SCORES).filter(
        (F.col("ensino") == F.lit(S.SCORE_LEVEL))
        & (F.col("rede") == F.lit(S.SCORE_NETWORK))
        & (F.col("anos_escolares") == F.lit(S.EARLY_GRADES))
        & F.col("id_municipio").isNotNull()
    )
    valid = within_or_null(F.col("ideb"), S.SCORE_MIN, S.SCORE_MAX)
    yearly = rows.groupBy("id_municipio", "ano").agg(F.max(valid).alias("ideb")).filter(F.col("ideb").isNotNull())
    fit = yearly.groupBy("id_municipio").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.min("ano").alias("first_ano"),
        F.max("ano").alias("last_ano"),
        F.regr_slope("ideb", F.col("ano").cast("double")).alias("slope"),
    )
    return fit.filter(F.col("n_years") >= min_years)


def ideb_spending_regression(spark: SparkSession, root: str) -> DataFrame:
    """OLS of the early-grade index on spending per student and GDP per head (complete cases, pooled).

    Two aggregation passes: the means (one row, read back as literals), then the
    centred cross-products; the 2x2 normal equations are solved with column
    arithmetic, so no data rows leave the executors.
    """
    cc = complete_cases(_src(spark, root)).select(
        F.col("ideb_iniciais").alias("y"), F.col("gasto_por_aluno").alias("x1"), F.col("pib_per_capita").alias("x2")
    )

    m = cc.agg(F.count(F.lit(1)), F.avg("y"), F.avg("x1"), F.avg("x2")).first()
    n, my, m1, m2 = m[0], m[1] or 0.0, m[2] or 0.0, m[3] or 0.0
    centred = cc.select(
        (F.col("y") - F.lit(my)).alias("dy"), (F.col("x1") - F.lit(m1)).alias("d1"), (F.col("x2") - F.lit(m2)).alias("d2")
    )
    sums = centred.agg(
        F.lit(n).cast("bigint").alias("n"),
        F.lit(my).alias("my"),
        F.lit(m1).alias("m1"),
        F.lit(m2).alias("m2"),
        F.sum(F.col("d1") * F.col("d1")).alias("s11"),
        F.sum(F.col("d2") * F.col("d2")).alias("s22"),
        F.sum(F.col("d1") * F.col("d2")).alias("s12"),
        F.sum(F.col("d1") * F.col("dy")).alias("s1y"),
        F.sum(F.col("d2") * F.col("dy")).alias("s2y"),
        F.sum(F.col("dy") * F.col("dy")).alias("syy"),
    )
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    scale = F.col("s11") * F.col("s22")
    solvable = (F.col("n") >= 3) & (det > F.lit(1e-12) * scale) & (scale > 0)
    b1 = F.when(solvable, (F.col("s22") * F.col("s1y") - F.col("s12") * F.col("s2y")) / det)
    b2 = F.when(solvable, (F.col("s11") * F.col("s2y") - F.col("s12") * F.col("s1y")) / det)
    fitted = sums.select("n", "my", "m1", "m2", "s1y", "s2y", "syy", b1.alias("b1"), b2.alias("b2"))
    b0 = F.col("my") - F.col("b1") * F.col("m1") - F.col("b2") * F.col("m2")
    r2 = F.when(
        F.col("b1").isNotNull() & (F.col("syy") > 0),
        1 - (F.col("syy") - F.col("b1") * F.col("s1y") - F.col("b2") * F.col("s2y")) / F.col("syy"),
    )
    terms = F.array(
        F.struct(F.lit("intercept").alias("term"), b0.alias("coefficient")),
        F.struct(F.lit("gasto_por_aluno").alias("term"), F.col("b1").alias("coefficient")),
        F.struct(F.lit("pib_per_capita").alias("term"), F.col("b2").alias("coefficient")),
    )
    out = fitted.select(F.explode(terms).alias("_t"), F.col("n").cast("bigint").alias("n"), r2.alias("r2"))
    return out.select(F.col("_t.term").alias("term"), F.col("_t.coefficient").alias("coefficient"), "n", "r2")


# ---------------------------------------------------------------- sampling


def stratified_panel_sample(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Exactly ceil(fraction x k) of the k complete-case municipalities of each state, all their rows.

    Entities are ordered within their state by a seeded hash of the id, which
    draws uniformly without replacement and gives the same sample for the same
    seed and input.  An entity's state is the largest ``sigla_uf`` of its rows.
    """
    cc = complete_cases(_src(spark, root))
    entities = cc.filter(F.col("id_municipio").isNotNull()).groupBy("id_municipio").agg(
        F.max("sigla_uf").alias("_state")
    ).withColumn("_h", F.xxhash64(F.lit(seed), "id_municipio"))
    ranked = positions_within(entities, ["_state"], ["_h", "id_municipio"])
    drawn = ranked.filter(F.col("position") <= F.ceil(F.lit(fraction) * F.col("group_size"))).select("id_municipio")
    return cc.join(drawn, "id_municipio", "left_semi").select(*S.PANEL_COLUMNS)


# ---------------------------------------------------------------- longer panels

PANEL_YEARS = (2013, 2015, 2017, 2019, 2021)


def balanced_panel(src, years) -> DataFrame:
    """Complete-case panel over ``years``: null-free municipalities present in every one of them.

    The year list reaches every source scan, so only those years are read.
    """
    years = tuple(int(y) for y in years)
    return balanced_complete_cases(label_panel(E.silver_panel(src, years), years))


def balanced_panel_n_periods(spark: SparkSession, root: str, years=PANEL_YEARS) -> DataFrame:
    return balanced_panel(_src(spark, root), years)


# ---------------------------------------------------------------- questions in SQL

SPENDING_BY_FUNCTION = """
SELECT sigla_uf, ano, conta, COUNT(DISTINCT id_municipio) AS municipalities,
       SUM(CASE WHEN ABS(valor) <= 1.7976931348623157e308 THEN valor END) AS valor_total
FROM despesas_funcao
WHERE estagio = 'Despesas Pagas' AND ano IN (:base_year, :later_year)
GROUP BY sigla_uf, ano, conta
"""


def sql_spending_by_function(spark: SparkSession, root: str, base_year: int = 2017, later_year: int = 2019) -> DataFrame:
    """What the municipalities of each state paid per budget function in two years; amounts that are no number are left out."""
    years = {"base_year": base_year, "later_year": later_year}
    return sql_source(spark, root, SPENDING_BY_FUNCTION, [S.SPENDING], years)


# ---------------------------------------------------------------- targets


def ideb_target_attainment(spark: SparkSession, root: str) -> DataFrame:
    """Municipalities whose municipal schools reached their projected quality index, per state, year and grade span."""
    rows = E.score_rows(_src(spark, root), None).where(
        F.col("anos_escolares").isin(S.EARLY_GRADES, S.LATE_GRADES) & F.col("id_municipio").isNotNull()
    )
    span = ["sigla_uf", "ano", "anos_escolares"]
    best = rows.groupBy("id_municipio", *span).agg(
        F.max(E.valid_score("ideb")).alias("score"), F.max(E.valid_score("projecao")).alias("target")
    )
    both = F.col("score").isNotNull() & F.col("target").isNotNull()
    counts = best.groupBy(*span).agg(
        F.count_if(both).alias("compared"),
        F.count_if(both & (F.col("score") >= F.col("target"))).alias("met"),
        F.count_if(~both).alias("not_compared"),
    )
    return counts.withColumn("met_share", F.try_divide("met", "compared"))
