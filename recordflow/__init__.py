"""recordflow: query, change and audit operational records with Spark.

The library re-expresses relational and document queries, business-rule
updates, trigger-style change processing, event-log policies, transaction
resolution and balance transfers as DataFrame jobs.  Operators take and
return DataFrames (or Columns); the jobs in ``recordflow.plans`` read a
folder of Parquet tables and return a result DataFrame.
"""

from recordflow.operators.mutations import Mutation

__all__ = ["Mutation"]
__version__ = "0.1.0"
