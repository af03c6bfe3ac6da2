"""End-to-end jobs.  Each takes ``(spark, root)``, where ``root`` is the folder that
holds the corpus tables as Parquet, and returns a DataFrame."""
