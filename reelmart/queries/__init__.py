"""Entry points that run each job on a dataset directory, as `function(spark, data_dir) -> DataFrame`.

The dataset is never modified: jobs that write use a working store in the shared scratch directory.
Most modules have a companion `*_sql` module with equivalent DuckDB SQL, used by the tests.
"""
