"""Readers and writers: stored tables, watchlist, line and response streams, the CSV archive, versioned and per-batch output tables."""
