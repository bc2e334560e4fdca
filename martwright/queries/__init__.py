"""Predefined queries over a folder of raw extracts, each a function of `(spark, folder)`.

Each module has a companion `<module>_sql.py` with the equivalent DuckDB SQL. The tests compare
their results.
"""
