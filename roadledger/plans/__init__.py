"""Jobs wired from input tables: each takes ``(spark, tables_dir)``."""
