"""merchlens: payments and subscription-revenue analytics on Spark DataFrames.

Every operator is a function from DataFrames to a DataFrame, built from
Spark's own expressions so that Catalyst can prune, push down and plan it.
`merchlens.plans` wires operators to the stored tables; `merchlens.streaming`
holds the incremental jobs.
"""

from merchlens.config import Config

__all__ = ["Config"]
