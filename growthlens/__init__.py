"""growthlens: funnel, cohort and experiment analytics for large event logs, on Spark.

Every analytic is a lazy ``DataFrame -> DataFrame`` function built from Spark's own
aggregation, window and join operators.  Python runs only for the few statistics Spark
has no function for (Student t and noncentral t distributions), and only on rows that
are already aggregated to one per experiment.
"""

__version__ = "0.1.0"
