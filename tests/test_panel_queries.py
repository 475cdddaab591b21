"""Each study query against its reference SQL, on the small and the dirty tables."""

import os

import pytest

from panelkit.plans import education_sql as Q
from panelkit.plans import run
from tests.helpers import assert_same_rows

CASES = [
    (run.bronze_population_extract, Q.BRONZE_POPULATION_SQL),
    (run.bronze_gdp_extract, Q.BRONZE_GDP_SQL),
    (run.bronze_spending_extract, Q.BRONZE_SPENDING_SQL),
    (run.bronze_enrolment_sum, Q.BRONZE_ENROLMENT_SQL),
    (run.bronze_scores_extract, Q.BRONZE_SCORES_SQL),
    (run.bronze_dropout_extract, Q.BRONZE_DROPOUT_SQL),
    (run.clean_population_spine, Q.CLEAN_POPULATION_SQL),
    (run.municipality_name_dimension, Q.NAME_DIMENSION_SQL),
    (run.clean_gdp, Q.CLEAN_GDP_SQL),
    (run.clean_spending, Q.CLEAN_SPENDING_SQL),
    (run.clean_enrolment_sum, Q.CLEAN_ENROLMENT_SQL),
    (run.clean_scores_pivot, Q.CLEAN_SCORES_SQL),
    (run.clean_dropout, Q.CLEAN_DROPOUT_SQL),
    (run.gdp_per_capita, Q.GDP_PER_CAPITA_SQL),
    (run.spending_per_student, Q.SPENDING_PER_STUDENT_SQL),
    (run.silver_panel_rows, Q.SILVER_PANEL_SQL),
    (run.panel_all_years, Q.PANEL_ALL_YEARS_SQL),
    (run.panel_completeness_labels, Q.PANEL_COMPLETENESS_LABELS_SQL),
    (run.gold_incomplete_cases, Q.GOLD_INCOMPLETE_CASES_SQL),
    (run.gold_null_free_entities, Q.GOLD_NULL_FREE_ENTITIES_SQL),
    (run.gold_balanced_complete_cases, Q.GOLD_BALANCED_COMPLETE_CASES_SQL),
    (run.gold_row_conservation_check, Q.GOLD_ROW_CONSERVATION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, data_dir, folder, query, sql):
    root = os.path.join(data_dir, folder)
    assert_same_rows(query(spark, root), sql, root)


@pytest.mark.parametrize("years", [(2013, 2015, 2017, 2019, 2021), (2017, 2019)])
def test_balanced_panel_over_year_lists(spark, data_dir, years):
    from panelkit.plans import analysis

    root = os.path.join(data_dir, "odd")
    got = analysis.balanced_panel_n_periods(spark, root, years)
    assert_same_rows(got, Q.balanced_panel_sql(years), root)
    if years == (2017, 2019):
        assert_same_rows(got, Q.GOLD_BALANCED_COMPLETE_CASES_SQL, root)
