"""The jobs, each a function of (spark, tables_dir), with reference SQL beside them."""
