"""driftwise: credit-risk feature monitoring on Spark DataFrames.

The package bins features by quantile, compares each period's class
distribution with a baseline through the Population Stability Index,
profiles modes and null rates by month, sizes survey samples per group,
selects features with Boruta (forest or SHAP importance) on Spark MLlib,
and flattens and ranks keyed JSON roster documents.

Layout:

* ``functions``  column expressions shared by the operators (text, rounding, dates, sizing)
* ``sources``    declared schemas and readers of the monitored tables
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      the jobs: operators composed over the tables, writing their outputs
* ``streaming``  incremental, restartable versions of the ingestion and scoring-log jobs
"""

__version__ = "0.1.0"
