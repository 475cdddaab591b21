"""panelkit: validated entity-by-period panels on Spark.

The library turns raw statistical tables into analysis-ready panels: it
extracts filtered slices, replaces invalid values with NULL, aggregates and
pivots measures, joins them onto a population spine, derives guarded ratios,
splits complete from incomplete entities and publishes bronze, silver and gold
layers.  Everything runs as Spark DataFrame plans.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
