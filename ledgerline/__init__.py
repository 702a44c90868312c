"""ledgerline: sales, purchasing and inventory analytics and ETL on Apache Spark.

Every job is a plain function that builds a DataFrame plan from the wholesale
model's tables and returns it; writes are explicit and go to locations the
caller names.  See the README for the list of jobs.
"""

__version__ = "0.1.0"
