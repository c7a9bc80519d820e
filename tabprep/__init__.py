"""tabprep: tabular preprocessing for analysis and machine learning on Spark.

Every operator takes a ``DataFrame`` and column roles and returns a ``DataFrame``.
Statistics that decide an output schema (null shares, fences, variances, category
levels, principal components) are fitted by one small aggregate job; the rest of
the work stays lazy so Catalyst can prune, push down and pipeline it.
"""

from tabprep.roles import Roles

__all__ = ["Roles"]
