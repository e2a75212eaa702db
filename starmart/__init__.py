"""starmart: a PySpark library that loads a review-platform star schema.

Raw business, check-in, tip, user and review records are cleaned and turned into
a date dimension, business, user, category and review-detail dimensions, tip and
review facts, reject sets and audits, plus analytic queries over the result.
Every step is a DataFrame function made of Spark built-ins.
"""

__version__ = "0.1.0"
