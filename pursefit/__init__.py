"""Personal finance and fitness analytics on Spark.

The package turns landed bank, shared-expense, wearable and sport-activity
payloads into typed tables, merges increments into stored tables, categorises
transactions with an ordered rule set, reconciles bank rows against shared
expenses by amount and date tolerances, and computes spending, ski-season and
health summaries.  Every job is a function from DataFrames (or table paths) to
a DataFrame, so Catalyst plans the whole chain and nothing passes through the
Spark driver.
"""

__version__ = "0.1.0"
