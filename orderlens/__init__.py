"""Order-fulfilment analytics on Spark.

The package turns raw marketplace extracts (orders, items, payments, reviews,
customers, products, sellers) into order facts, monthly reports, delivery and
seller scorecards, data-quality verdicts and streaming views.  Every operator is
a function over DataFrames, so Catalyst plans the whole chain; only the I/O
helpers and the composed refresh jobs run actions.
"""

__all__ = ["schemas", "workspace"]
