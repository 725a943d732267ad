"""DataFrame-in, DataFrame-out operators over the restaurant tables."""
