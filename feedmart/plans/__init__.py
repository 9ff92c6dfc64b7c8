"""End-to-end jobs and reports over a feed folder; each takes ``(spark, tables_dir)``."""
