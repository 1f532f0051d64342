"""Housing-needs analytics on Spark.

From a person-level social registry, family geocodes with manual corrections
and the outlines of precarious settlements, the jobs in this package score
families on 16 housing deficit and inadequacy indicators, place them inside or
outside settlements, reconcile registry counts with territorial estimates and
report by component, by settlement and by combination of problems.
"""

__version__ = "0.1.0"
