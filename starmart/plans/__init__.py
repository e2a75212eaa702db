"""Plans: the warehouse jobs and the analytic queries built on them.

Every public query function takes ``(spark, source_dir)``, reads the five sources
from ``source_dir`` and returns a DataFrame.
"""
