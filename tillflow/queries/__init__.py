"""Named queries over a dataset folder, each a function of ``(spark, data_dir)``.

A query reads full tables from the dataset, applies operators or runs a job in a scratch folder, and
returns a DataFrame with amounts cast to double. Each module has a companion ``<module>_sql`` with the
reference DuckDB SQL for its queries; the tests compare the results of the two.
"""
