"""DataFrame-to-DataFrame operators of the procurement risk engine."""
