"""Regression on wide claim tables, built on the Spark DataFrame and pyspark.ml APIs.

The package loads, profiles, cleans and splits a wide table of categorical and
continuous columns, encodes its categories with frequency-ranked dictionaries,
trains and cross-validates elastic-net and gradient-boosted-tree models, reports
metrics and importances as DataFrames, saves and reuses fitted models, and scores
new rows in batch or as a stream.

Subpackages:

- ``sources``: table and CSV reading and writing, shared working folders.
- ``functions``: column expressions and reusable DataFrame building blocks.
- ``operators``: profiling, cleaning, dictionaries, features, models, metrics.
- ``plans``: whole jobs composed from the operators, one function per job.
- ``streaming``: Structured Streaming jobs over arriving claims.
"""

from tabreg.roles import ColumnRoles

__all__ = ["ColumnRoles"]
