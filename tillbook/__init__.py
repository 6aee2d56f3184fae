"""tillbook: a retail and salon sales warehouse built from Spark DataFrame operators.

Raw snapshots of a store database and a salon export are loaded, cleaned and
conformed into a star schema: a sales ledger that stacks ticket headers, sold
lines, returns and salon services; customer recency-frequency-value scores;
product, stock and store dimensions; budgets, DC cost allocation and a signed
profit-and-loss ledger; and wide reporting views.

Every model is a pure function of DataFrames.  Models never read the clock,
never collect table data to the driver and use only Spark's built-in
expressions, so Catalyst plans, prunes and pushes down the whole pipeline.
"""

from tillbook.config import RetailConfig

__all__ = ["RetailConfig"]
