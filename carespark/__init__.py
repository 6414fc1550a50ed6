"""carespark: clinical-trial dropout scoring and revenue-cycle reporting on Apache Spark.

Two data products share one library:

* Trials: ingest and clean participant form submissions, score whole cohorts with a
  boosted-tree dropout model held as a node table or trained with MLlib, explain every
  score with exact path-dependent TreeSHAP, and evaluate the model.
* Revenue cycle: turn a change feed of claim versions into current claims and compute
  collection, denial, payer, department, receivables-aging, underpayment and trend reports.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL expressions so
Catalyst can prune columns, push filters into the Parquet scan and plan partial aggregation.
"""

__version__ = "0.1.0"
