"""DataFrame-in, DataFrame-out operators of the bag algebra."""
