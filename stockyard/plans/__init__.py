"""Runnable jobs. Each takes `(spark, data_dir)` plus keyword options and returns its result.

Jobs that write tables take an `output` directory. Rerunning with the same directory resumes from its
existing state; if `output` is omitted, a new directory is created under `spark.checkpoint.dir`.

Each module has a companion `*_sql.py` with equivalent DuckDB SQL queries (time zone UTC), which the
tests use as a reference implementation.
"""

# Job logic never depends on the system clock, so results are reproducible. Pass `as_of` to override this date.
DEFAULT_AS_OF = "2024-01-31T00:00:00Z"
