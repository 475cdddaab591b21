"""Panels from sources stored by municipality and year."""

import os
import re

from panelkit.plans import education as E
from panelkit.plans import education_sql as Q
from panelkit.plans import keyed as K
from panelkit.plans import study as S
from tests.helpers import assert_same_rows


def test_panels_of_any_years_without_moving_stored_rows(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    src = S.Sources(spark, root)
    for _ in range(2):  # storing again replaces
        K.store_keyed(src, scratch, "test_keyed_", buckets=5)
    stored = K.keyed_sources(spark, src[S.DIRECTORY], "test_keyed_")
    for name in S.DATED_SOURCES:
        assert stored[name].count() == src[name].count()
        assert sorted(stored[name].columns) == sorted(src[name].columns)
    panel = E.silver_panel(stored)
    plan = panel._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") >= 5
    # The directory is joined last, by municipality alone; nothing is dealt by municipality and year.
    assert not re.search(r"Exchange hashpartitioning\([^)]*ano#", plan)
    assert plan.count("BroadcastExchange") <= 1
    assert assert_same_rows(panel, Q.SILVER_PANEL_SQL, root) > 0
    assert assert_same_rows(E.silver_panel(stored, None), Q.PANEL_ALL_YEARS_SQL, root) > 0
    for name in S.DATED_SOURCES:
        spark.sql(f"DROP TABLE test_keyed_{name}")
