"""Series operators.  Each takes and returns DataFrames and a list of key columns.

Series keys are the partitioning unit: operators that need a whole series
(grids, fills, contexts, run lengths) use windows partitioned by the keys, so
after one shuffle on the keys every later step reuses that partitioning.
A series is bounded by its time span, never by the size of the raw table, and
raw rows are always aggregated before they are grouped by series.
"""
