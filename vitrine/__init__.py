"""vitrine: e-commerce and marketing analytics marts on Apache Spark.

Every mart is a pure function from DataFrames to a DataFrame; sources and
sinks live in :mod:`vitrine.sources`, the refresh plan in :mod:`vitrine.plans`
and the live KPI stream in :mod:`vitrine.streaming`.  :mod:`vitrine.jobs`
binds each mart to the tables of a data directory.
"""

__version__ = "0.1.0"
