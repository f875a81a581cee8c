"""DataFrame-to-DataFrame operators keyed by station."""
