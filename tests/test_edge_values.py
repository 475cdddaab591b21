"""Values at the edges: regressors of very different size, casts, response bodies, other years, repeated rows."""

import os
import subprocess
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.functions import validation
from panelkit.operators.history import multiset_difference
from panelkit.operators.regression import least_squares
from panelkit.plans import education, efficiency, names


def test_regressors_of_very_different_scale(spark):
    rng = np.random.default_rng(1)
    a, b = rng.random(200), rng.random(200) * 1e7
    y = 1 + 2 * a + 3e-6 * b + rng.normal(0, 0.01, 200)
    rows = spark.createDataFrame([tuple(map(float, r)) for r in zip(y, a, b)], "y double, a double, b double")
    got = [r.coefficient for r in least_squares(rows, "y", ["a", "b"]).orderBy(F.expr("term = 'b'"), F.expr("term = 'a'")).collect()]
    want = np.linalg.lstsq(np.column_stack([np.ones(200), a, b]), y, rcond=None)[0]
    assert got == pytest.approx(list(want), rel=1e-6)


def test_text_scores_and_the_largest_long(spark):
    row = spark.createDataFrame([("5,5", "5.5", 2.0**63, 2.0**62)], "bad string, good string, over double, under double").select(
        education.valid_score(F.col("bad")), education.valid_score(F.col("good")),
        validation.safe_long(F.col("over"), None), validation.safe_long(F.col("under"), None),
    )
    assert tuple(row.first()) == (None, 5.5, None, 2**62)


def test_response_bodies(spark):
    # Made-up bodies: an object, an empty array, text cut off and text after the array.
    bodies = {'{"error": "x"}': "no_series", "[]": "empty", '[{"id": "1"': "malformed", "[] junk": "malformed", "": "malformed"}
    rows = spark.createDataFrame(list(enumerate(bodies)), "id_resposta long, corpo string").withColumn("consulta", F.lit("q"))
    assert {r.corpo: r.status for r in names.document_status(rows).collect()} == bodies


def test_productivity_change_of_other_years(spark, sf01):
    assert efficiency.frontier_productivity_change(spark, sf01, 2015, 2019).count() > 0


def test_repeated_rows_count_in_a_difference(spark):
    new = spark.createDataFrame([(1, None), (1, None), (2, "b")], "a int, b string")
    old = spark.createDataFrame([(1, None), (3, "c"), (3, "c")], "a int, b string")
    changed = sorted(map(tuple, multiset_difference(new, old).collect()), key=str)
    assert changed == [(1, None, "added"), (2, "b", "added"), (3, "c", "removed"), (3, "c", "removed")]


@pytest.mark.parametrize("own", [False, True])
def test_stored_tables_in_a_plain_session(own, scratch):
    code = f"""
from pyspark.sql import SparkSession
from panelkit.sources.storage import stored
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
if {own}: spark.sparkContext.setCheckpointDir({scratch!r})
before = spark.sparkContext.getCheckpointDir()
assert stored(spark.range(3), "t").count() == 3
assert before in (None, spark.sparkContext.getCheckpointDir())
"""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {k: v for k, v in os.environ.items() if not k.startswith(("PYSPARK", "SPARK_GATEWAY"))}
    subprocess.run([sys.executable, "-c", code], check=True, env=env | {"SPARK_CONF_DIR": scratch, "PYTHONPATH": root}, timeout=120)
