"""Source slices, validation and the silver panel of the education study.

Each function takes a :class:`~panelkit.plans.study.Sources` mapping and a
year list (``None`` for every year) and returns a lazy DataFrame.  Bronze
extracts keep values as they are; clean sources apply the validation rules;
:func:`silver_panel` joins the clean sources onto the population spine.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions import (
    guarded_ratio,
    non_negative_or_null,
    positive_or_null,
    safe_double,
    safe_long,
    within_or_null,
)
from panelkit.operators.panel import attach
from panelkit.operators.shape import pivot_max, slice_rows, sum_by
from panelkit.plans import study as S

Years = Iterable[int] | None


# ---------------------------------------------------------------- slices


def population_rows(src: Mapping[str, DataFrame], years: Years = S.STUDY_YEARS) -> DataFrame:
    return slice_rows(src[S.POPULATION], years)


def gdp_rows(src: Mapping[str, DataFrame], years: Years = S.STUDY_YEARS) -> DataFrame:
    return slice_rows(src[S.GDP], years)


def spending_rows(src: Mapping[str, DataFrame], years: Years = S.STUDY_YEARS) -> DataFrame:
    """Paid spending on the education budget function."""
    return slice_rows(src[S.SPENDING], years, equals={"estagio": S.PAID_STAGE, "conta": S.EDUCATION_ACCOUNT})


def enrolment_rows(src: Mapping[str, DataFrame], years: Years = S.STUDY_YEARS) -> DataFrame:
    """Municipal-network enrolment in primary-school stages."""
    return slice_rows(
        src[S.ENROLMENT],
        years,
        equals={"rede": S.ENROLMENT_NETWORK},
        prefixes={"etapa_ensino": S.PRIMARY_STAGE_PREFIX},
    )


def score_rows(src: Mapping[str, DataFrame], years: Years = S.STUDY_YEARS) -> DataFrame:
    """Municipal-network, primary-level quality-index rows."""
    return slice_rows(src[S.SCORES], years, equals={"ensino": S.SCORE_LEVEL, "rede": S.SCORE_NETWORK})


def dropout_rows(src: Mapping[str, DataFrame], years: Years = S.STUDY_YEARS) -> DataFrame:
    """Municipal-network dropout indicators over all locations."""
    return slice_rows(src[S.DROPOUT], years, equals={"rede": S.DROPOUT_NETWORK, "localizacao": S.ALL_LOCATIONS})


# ---------------------------------------------------------------- bronze extracts (no validation)


def bronze_population(src, years: Years = S.STUDY_YEARS) -> DataFrame:
    return population_rows(src, years).select("id_municipio", "sigla_uf", "ano", "populacao")


def bronze_gdp(src, years: Years = S.STUDY_YEARS) -> DataFrame:
    return gdp_rows(src, years).select("id_municipio", "ano", "pib")


def bronze_spending(src, years: Years = S.STUDY_YEARS) -> DataFrame:
    return spending_rows(src, years).select("id_municipio", "sigla_uf", "ano", "valor")


def bronze_enrolment(src, years: Years = S.STUDY_YEARS) -> DataFrame:
    """Raw enrolment sum per municipality, state and year; negatives are added too."""
    return sum_by(enrolment_rows(src, years), ["id_municipio", "sigla_uf", "ano"], "quantidade_matricula")


def bronze_scores(src, years: Years = S.STUDY_YEARS) -> DataFrame:
    return score_rows(src, years).select("id_municipio", "sigla_uf", "ano", "anos_escolares", "ideb")


def bronze_dropout(src, years: Years = S.STUDY_YEARS) -> DataFrame:
    return dropout_rows(src, years).select(
        "id_municipio", "ano", "taxa_abandono_ef_anos_iniciais", "taxa_abandono_ef_anos_finais"
    )


# ---------------------------------------------------------------- validation rules


def _as_long(df: DataFrame, name: str):
    """``name`` as a 64-bit integer; the cast rule follows the column's type."""
    return safe_long(F.col(name), df.schema[name].dataType)


def valid_population(df: DataFrame, name: str = "populacao"):
    return positive_or_null(_as_long(df, name))


def valid_gdp(df: DataFrame, name: str = "pib"):
    return positive_or_null(_as_long(df, name))


def valid_spending(df: DataFrame, name: str = "valor"):
    """Whole currency units (halves away from zero) that are above zero."""
    return positive_or_null(_as_long(df, name))


def valid_enrolment(df: DataFrame, name: str = "quantidade_matricula"):
    return non_negative_or_null(_as_long(df, name))


def valid_score(c, dtype=None):
    """A score within its range; ``dtype`` is the column's type, needed for texts."""
    return within_or_null(safe_double(c, dtype), S.SCORE_MIN, S.SCORE_MAX)


def valid_rate(c, dtype=None):
    return non_negative_or_null(safe_double(c, dtype), is_float=True)


# ---------------------------------------------------------------- clean sources


def clean_population(src, years: Years = S.STUDY_YEARS) -> DataFrame:
    """The panel spine: every population row, invalid population as NULL."""
    rows = population_rows(src, years)
    return rows.select("id_municipio", "sigla_uf", "ano", valid_population(rows).alias("populacao"))


def name_dimension(src) -> DataFrame:
    return src[S.DIRECTORY].select("id_municipio", "nome")


def clean_gdp(src, years: Years = S.STUDY_YEARS) -> DataFrame:
    rows = gdp_rows(src, years)
    return rows.select("id_municipio", "ano", valid_gdp(rows).alias("pib"))


def clean_spending(src, years: Years = S.STUDY_YEARS) -> DataFrame:
    rows = spending_rows(src, years)
    return rows.select("id_municipio", "sigla_uf", "ano", valid_spending(rows).alias("valor"))


def clean_enrolment(src, years: Years = S.STUDY_YEARS) -> DataFrame:
    """Row-validated enrolment summed per municipality, state and year."""
    rows = enrolment_rows(src, years)
    keys = ["id_municipio", "sigla_uf", "ano"]
    return rows.groupBy(*keys).agg(F.sum(valid_enrolment(rows)).alias("quantidade_matricula"))


def clean_scores(src, years: Years = S.STUDY_YEARS) -> DataFrame:
    """Largest valid early-grade and late-grade score per municipality, state and year."""
    rows = score_rows(src, years)
    return pivot_max(
        rows,
        ["id_municipio", "sigla_uf", "ano"],
        "anos_escolares",
        "ideb",
        {S.EARLY_GRADES: "ideb_iniciais", S.LATE_GRADES: "ideb_finais"},
        lambda c: valid_score(c, rows.schema["ideb"].dataType),
    )


def clean_dropout(src, years: Years = S.STUDY_YEARS) -> DataFrame:
    rows = dropout_rows(src, years)
    rates = ("taxa_abandono_ef_anos_iniciais", "taxa_abandono_ef_anos_finais")
    return rows.select("id_municipio", "ano", *[valid_rate(c, rows.schema[c].dataType).alias(c) for c in rates])


# ---------------------------------------------------------------- ratios


def gdp_per_capita(src, years: Years = S.STUDY_YEARS) -> DataFrame:
    """Spine rows with their GDP (left join) and GDP per head to two decimals."""
    joined = attach(clean_population(src, years), [clean_gdp(src, years)], ["id_municipio", "ano"])
    return joined.select(
        "id_municipio", "ano", "populacao", "pib", guarded_ratio("pib", "populacao").alias("pib_per_capita")
    )


def spending_per_student(src, years: Years = S.STUDY_YEARS) -> DataFrame:
    """Spending rows matched with enrolment on municipality and year (state ignored)."""
    spending = clean_spending(src, years).select("id_municipio", "ano", "valor")
    enrolment = clean_enrolment(src, years).select("id_municipio", "ano", "quantidade_matricula")
    joined = spending.join(enrolment, ["id_municipio", "ano"], "inner")
    return joined.select(
        "id_municipio",
        "ano",
        "valor",
        "quantidade_matricula",
        guarded_ratio("valor", "quantidade_matricula").alias("gasto_por_aluno"),
    )


# ---------------------------------------------------------------- the panel


def silver_panel(src, years: Years = S.STUDY_YEARS) -> DataFrame:
    """Validated municipality x year panel: clean sources left-joined onto the population spine.

    Repeated keys in a joined source multiply spine rows; entity-years absent
    from the spine are absent.  ``years=None`` builds the panel for every year.
    """
    keys = ["id_municipio", "ano"]
    facts = [
        clean_gdp(src, years),
        clean_spending(src, years).select("id_municipio", "ano", F.col("valor").alias("gastos_educacao")),
        clean_enrolment(src, years).select("id_municipio", "ano", "quantidade_matricula"),
        clean_scores(src, years).select("id_municipio", "ano", "ideb_iniciais", "ideb_finais"),
        clean_dropout(src, years),
    ]
    panel = attach(clean_population(src, years), facts, keys, dimensions=[(name_dimension(src), ["id_municipio"])])
    return panel.select(
        *S.PANEL_COLUMNS[:-2],
        guarded_ratio("pib", "populacao").alias("pib_per_capita"),
        guarded_ratio("gastos_educacao", "quantidade_matricula").alias("gasto_por_aluno"),
    )
