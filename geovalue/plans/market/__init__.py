"""Market analysis over all sales: price levels, trends, indices and regional models."""
