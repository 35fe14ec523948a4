"""The gym's reports and jobs, one package per subject area.

In each package, `queries.py` has the entry points, which take a SparkSession and a data directory.
The other modules implement the DataFrame transformations. Each `.sql` file is a DuckDB reference
implementation of the query of the same name, and the tests check that their results match.
"""
