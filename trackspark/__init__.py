"""trackspark: music-catalogue analytics as composable Spark DataFrame jobs.

The library ingests messy CSV exports, profiles data quality, computes
statistics, rankings, correlations and distributions, segments tracks with
k-means and PCA, trains classifiers that predict the segments, and answers
recommendation requests in batch and as streams.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst can prune columns, push filters into the
Parquet scan and keep the work inside whole-stage code generation.
"""

__version__ = "0.1.0"
