"""DataFrame transformations. Each processes all tickers in a single query plan.

Raw bars can be arbitrarily skewed by ticker or key, so they are first reduced with aggregations, which Spark partially
computes before the shuffle. Each ticker then has at most one row per calendar day, which bounds the partition size of
windows over a ticker's history.
"""
