"""Query plans: one function per report, each taking ``(spark, tables_dir)``."""
