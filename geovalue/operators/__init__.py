"""General-purpose DataFrame operators missing from Spark, independent of the housing domain."""
