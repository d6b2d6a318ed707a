"""DataFrame-in, DataFrame-out operators over the curated store and payloads."""
