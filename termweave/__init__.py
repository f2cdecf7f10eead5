"""termweave: TF-IDF indexing and keyword search for large text collections on Spark."""
