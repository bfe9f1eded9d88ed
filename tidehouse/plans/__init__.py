"""The mall's jobs, configured to run against a directory of Parquet table exports.

Every plan is a function of ``(spark, data_dir)`` that returns a DataFrame. It restores the tables
its job needs into a new workspace, runs the production code and reads back the result. The exports
are never modified, so a plan is a safe dry run of its job.

Each module has a companion module that computes the same results independently in DuckDB SQL.
"""
