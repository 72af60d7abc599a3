"""Job entry points. Each takes `(spark, data_dir)`, reads its tables from that directory and returns a DataFrame.

Jobs that publish output also take an `output_dir`, which defaults to a new directory under the cluster's shared
directory. Each module has a companion `<module>_sql.py` with equivalent DuckDB SQL queries, which the tests use
as a reference.
"""
