"""Ready-made jobs: each reads the tables of a data folder and returns a DataFrame.

Every job takes ``(spark, folder)`` plus keyword parameters with defaults, so
it can be scheduled as is; the operators it composes live in
``voxframe.operators``.
"""
