"""Ready-to-run jobs over the platform's tables, grouped into one package per topic.

Each job is a function ``job(spark, data_dir, *, ...)`` that returns its result as a DataFrame.
Keyword arguments override the replay defaults in :mod:`backspool.jobs.defaults`. Jobs that write
tables take an ``output`` directory, which defaults to scratch space. No job modifies its input.

Where possible, a ``NAME.sql`` file next to the job defines its expected result in plain DuckDB SQL.
"""
