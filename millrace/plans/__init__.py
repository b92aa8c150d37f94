"""Predefined queries over the standard tables, each a function of ``(spark, data_dir)``.

Where a result can be expressed in SQL, a ``*_SQL`` constant next to the query provides a simple
reference implementation in DuckDB's dialect. The tests compare each query against its SQL.
"""
