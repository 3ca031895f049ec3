"""DataFrame-to-DataFrame operators; each is a lazy Spark plan, no action inside."""
