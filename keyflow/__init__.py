"""keyflow: batch algebra over bags and keyed bags, on Spark DataFrames.

Operators take and return DataFrames, so Catalyst plans the work and it
scales with the cluster: set operations, sampling, filters, global and
per-key folds and aggregates, grouping and co-grouping, joins and global
sorts, plus streaming versions of the keyed aggregates.
"""

__version__ = "0.1.0"
