"""Bank jobs composed from the generic operators.

Every ``*_job`` function takes ``(spark, data_dir)``, reads the bank tables found in
``data_dir`` and returns a DataFrame. SQL constants beside a job state the same
result for DuckDB over views named after the tables; the tests compare the two.
"""
