"""Constants of the municipal education and finance study.

The panel is municipality (``id_municipio``) by year (``ano``).  Labels are
compared as whole strings, exactly as the sources spell them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from panelkit.sources.tables import read_source

# The two study years of the panel.
STUDY_YEARS = (2017, 2019)

ENTITY = "id_municipio"
PERIOD = "ano"
STATE = "sigla_uf"

# Source table names.
POPULATION = "populacao"
DIRECTORY = "diretorio_municipio"
GDP = "pib_municipio"
SPENDING = "despesas_funcao"
ENROLMENT = "matriculas_etapa"
SCORES = "ideb_municipio"
DROPOUT = "indicadores_educacionais"
RESPONSES = "respostas_api"

DATED_SOURCES = (POPULATION, GDP, SPENDING, ENROLMENT, SCORES, DROPOUT)
PANEL_SOURCES = (POPULATION, DIRECTORY, GDP, SPENDING, ENROLMENT, SCORES, DROPOUT)

# Slice labels: paid spending on the education budget function, the municipal
# school network (capitalised in enrolment, lower case elsewhere), primary
# school stages, the primary level of the quality index and all locations.
PAID_STAGE = "Despesas Pagas"
EDUCATION_ACCOUNT = "Educação"
ENROLMENT_NETWORK = "Municipal"
PRIMARY_STAGE_PREFIX = "Ensino Fundamental"
SCORE_LEVEL = "fundamental"
SCORE_NETWORK = "municipal"
DROPOUT_NETWORK = "municipal"
ALL_LOCATIONS = "total"
EARLY_GRADES = "iniciais (1-5)"
LATE_GRADES = "finais (6-9)"

# Valid range of the quality index.
SCORE_MIN, SCORE_MAX = 0.0, 10.0

# The panel's columns in order, and the eight that must be present for an
# entity to count as complete.
PANEL_COLUMNS = (
    "id_municipio",
    "sigla_uf",
    "ano",
    "populacao",
    "nome",
    "pib",
    "gastos_educacao",
    "quantidade_matricula",
    "ideb_iniciais",
    "ideb_finais",
    "taxa_abandono_ef_anos_iniciais",
    "taxa_abandono_ef_anos_finais",
    "pib_per_capita",
    "gasto_por_aluno",
)
REQUIRED_COLUMNS = (
    "gastos_educacao",
    "quantidade_matricula",
    "ideb_iniciais",
    "ideb_finais",
    "taxa_abandono_ef_anos_iniciais",
    "taxa_abandono_ef_anos_finais",
    "pib_per_capita",
    "gasto_por_aluno",
)
PANEL_DDL = (
    "id_municipio STRING, sigla_uf STRING, ano BIGINT, populacao BIGINT, nome STRING, pib BIGINT, "
    "gastos_educacao BIGINT, quantidade_matricula BIGINT, ideb_iniciais DOUBLE, ideb_finais DOUBLE, "
    "taxa_abandono_ef_anos_iniciais DOUBLE, taxa_abandono_ef_anos_finais DOUBLE, "
    "pib_per_capita DOUBLE, gasto_por_aluno DOUBLE"
)


class Sources(Mapping):
    """Source tables by name, scanned lazily from a root folder or given as DataFrames."""

    def __init__(self, spark: SparkSession | None = None, root: str | None = None,
                 tables: Mapping[str, DataFrame] | None = None):
        self._spark = spark
        self._root = root
        self._tables: dict[str, DataFrame] = dict(tables or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self._spark is None or self._root is None:
                raise KeyError(name)
            self._tables[name] = read_source(self._spark, self._root, name)
        return self._tables[name]

    def __iter__(self):
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def replace(self, **tables: DataFrame) -> Sources:
        """A copy with some tables swapped, e.g. restricted to rows loaded before a date."""
        out = Sources(self._spark, self._root, self._tables)
        out._tables.update(tables)
        return out
