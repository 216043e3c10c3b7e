"""Job entry points. Each takes a SparkSession and the landing directory, and returns a DataFrame.

Jobs that write data also take an `output` location, which defaults to a new directory under
`spark.checkpoint.dir`. Each module has a companion `<module>_sql` with equivalent DuckDB SQL queries.
"""
