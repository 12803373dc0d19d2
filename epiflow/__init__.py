"""epiflow: epidemic count analytics on Spark.

Daily case and death counts per location, a population dimension and raw CSV feeds go in;
totals, rates per million, time series, quality checks, reconciliations and text reports
come out, as Spark DataFrames planned by Catalyst and run on any cluster.
"""

__version__ = "0.1.0"
