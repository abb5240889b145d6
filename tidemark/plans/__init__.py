"""End-to-end jobs over a folder of input tables, each ``job(spark, data_dir, **params)``."""
