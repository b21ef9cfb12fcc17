"""Low-review risk analytics on Spark.

The library turns raw marketplace exports (orders, items, payments, reviews,
customers, sellers, products, category names and zip-prefix geolocation) into
one labelled row per reviewed order, profiles and explores that table, builds
point-in-time features, trains and evaluates classifiers on time-based splits,
and scores batches or streams of prediction requests with explanations.

Every job is a function from Spark DataFrames to a DataFrame; nothing is
collected to the driver except bounded model parameters and small summaries.
"""

__all__ = ["schema", "session"]
