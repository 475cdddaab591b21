"""How certain efficiency scores are: bias correction and confidence intervals by subsampling.

A frontier made of observed units lies inside the true one, so scores are too high.
How much is learned by drawing smaller samples: the frontier of a sample lies
inside that of all units in the same way, only farther.  The distance shrinks with
the number of units n as n^(-2/3) for one input, two outputs and constant returns,
which scales the sampled distances to the size of the whole.

All samples of a year are drawn and reduced to their frontiers together.  A unit is in
a sample if a hash of its id, the year, the sample's number and the seed says so, so results
don't depend on how rows are dealt over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.frontier import efficiency, frontier, snap_to_one
from panelkit.plans import study as S
from panelkit.plans.analysis import complete_cases
from panelkit.plans.efficiency import frontier_units

RATE = 2 / 3
#: A sample holds n^SAMPLE_POWER of n units on average.  With larger samples, 95 % intervals held the truth for only
#: 60 to 90 % of simulated units on a known frontier; with this size for 96 % or more, from 40 to 800 units.
SAMPLE_POWER = 0.5
DRAWS = 1 << 40


def _inverse_on(facets: Column) -> Column:
    """Inverse efficiency of the point (p1, p2) on a frontier; zero if its units lack an output that the point has."""
    p1, p2 = F.col("p1"), F.col("p2")
    reached = ((p1 == 0) | F.exists(facets, lambda w: w["w1"] > 0)) & ((p2 == 0) | F.exists(facets, lambda w: w["w2"] > 0))
    return F.when(reached, F.try_divide(F.lit(1.0), efficiency(facets, p1, p2))).otherwise(F.lit(0.0))


def efficiency_intervals(cc: DataFrame, samples: int = 400, level: float = 0.95, seed: int = 11) -> DataFrame:
    """Efficiency of each unit with its bias-corrected value and a confidence interval.

    Returns (id_municipio, ano, efficiency, corrected, low, high, samples), with low <= high <= efficiency.
    Distances are taken between inverse efficiencies, which keeps all values above zero.
    ``samples`` counts the samples of a year that held any unit; in years of very few units some hold none.
    """
    units = frontier_units(cc).select("id_municipio", "ano", "p1", "p2")
    sizes = units.groupBy("ano").agg(F.count(F.lit(1)).cast("double").alias("n"))
    sizes = sizes.withColumn("share", F.pow("n", F.lit(SAMPLE_POWER - 1)))
    sized = units.join(F.broadcast(sizes), "ano")  # one row a year

    number = F.explode(F.filter(
        F.sequence(F.lit(0), F.lit(samples - 1)),
        lambda s: F.pmod(F.xxhash64("id_municipio", "ano", s, F.lit(seed)), F.lit(DRAWS)) < F.col("share") * DRAWS,
    ))
    drawn = sized.select("ano", number.alias("sample"), "p1", "p2")
    sampled = frontier(drawn, ["ano", "sample"], "p1", "p2").groupBy("ano").agg(
        F.array_sort(F.collect_list(F.struct("sample", "facets"))).alias("sampled")
    )
    whole = frontier(units, "ano", "p1", "p2")

    # Every unit meets its year's sampled frontiers as one array, so no row is multiplied.
    inverse = 1 / F.col("efficiency")
    gaps = F.array_sort(F.transform("sampled", lambda s: F.greatest(inverse - _inverse_on(s["facets"]), F.lit(0.0))))
    scored = (
        sized.join(whole, "ano").join(sampled, "ano")
        .withColumn("efficiency", snap_to_one(efficiency(F.col("facets"), F.col("p1"), F.col("p2"))))
        .select("id_municipio", "ano", "efficiency", gaps.alias("gaps"), F.pow("share", F.lit(RATE)).alias("scale"))
    )
    count = F.size("gaps")

    def moved(gap):
        """The score whose inverse lies a scaled gap above the unit's own."""
        return F.col("efficiency") / (1 + F.col("efficiency") * F.col("scale") * gap)

    def quantile(q: float):
        return F.element_at("gaps", F.greatest(F.ceil(count * q), F.lit(1)).cast("int"))

    mean = F.aggregate("gaps", F.lit(0.0), lambda a, b: a + b) / count
    tail = (1 - level) / 2
    return scored.select(
        "id_municipio", "ano", "efficiency", moved(mean).alias("corrected"),
        moved(quantile(1 - tail)).alias("low"), moved(quantile(tail)).alias("high"), count.alias("samples"),
    )


def frontier_bootstrap_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Bias-corrected efficiency and its 95 % interval for each complete-case municipality per study year."""
    return efficiency_intervals(complete_cases(S.Sources(spark, root)))
