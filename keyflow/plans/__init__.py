"""Named jobs over the keyed tables: each takes (spark, folder) and returns a DataFrame.

- ``keyed``: the keyed values feed; counts, per-key folds, reports, caller-defined
  aggregators and group functions.
- ``bags``: the integer bags of ``numbers``; reduce, fold, one-pass aggregates,
  bag algebra, thresholds, sampling and the product with ``letters``.
- ``relations``: the three keyed tables together; joins, co-groups, key sets and
  summaries.
- ``persons``: person records and the entries filed under them.
- ``sorts``: global sorts with positions, ordered ranges, stored sorted outputs.
- ``texts_vectors``: text lengths, a caller-written text reduce, vector sums.
- ``history``: keys through time; ledger, latest values, flags in force, percentiles, trends.
- ``upkeep``: profiles of all columns, and one spelling for each key.
- ``jobs``: jobs that read with a declared schema and store their result.

Beside most jobs, a ``JOB_NAME_SQL`` constant states the same result in SQL over
tables registered under their names; the tests run it on DuckDB.
"""
