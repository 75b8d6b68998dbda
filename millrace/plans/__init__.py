"""Batch jobs, grouped by domain.

Each module has two kinds of function. *Jobs* take DataFrames and an output folder. *Queries*
take ``(spark, data_dir)``, run a job or an operator on the tables in a data directory, and write
any output to scratch space. Each module's ``_sql`` counterpart computes the same results in
DuckDB SQL, as an independent reference implementation.
"""
