"""Predefined jobs that combine sources, operators and models.

Apart from the CSV jobs in ``prepare``, a plan is a function ``(spark, data_dir) -> DataFrame`` over the
tables in ``data_dir``. Plans that write data also take ``output``, which defaults to a new directory under
the cluster's shared directory. Each module has a ``<module>_sql`` counterpart with equivalent DuckDB SQL queries.
"""
