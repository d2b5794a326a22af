"""flockrank: ranking and selection of breeding animals on Spark.

Upload lines of animal records are parsed, validated and reduced to one
current record per animal; the records are cleaned, grouped into
contemporary groups, enriched with performance indicators, filtered by a
selection preset, scored, ranked, and turned into ram selections, cull
recommendations, explanations and report tables. Every step is a DataFrame
transformation, so the same job runs on a sample or on a cluster.
"""

__version__ = "0.1.0"
