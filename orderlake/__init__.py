"""orderlake: retail order analytics on Spark.

Loads landed order lines and customer profile responses, joins them,
derives revenue and calendar columns, stores the enriched detail table and
computes revenue reports, data-quality checks, profile maintenance jobs and
streaming updates, all as DataFrame plans that Catalyst optimises and
executors run in parallel.
"""

__version__ = "0.1.0"
