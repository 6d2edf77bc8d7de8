"""Jobs over the monitored tables: operators composed, outputs written.

Every public function takes ``(spark, folder)``, where ``folder`` holds the
tables as ``<name>.parquet``, and returns a DataFrame.
"""
