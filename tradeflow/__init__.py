"""Exchange-trade analytics on Spark DataFrames and Structured Streaming.

The same column rules and operators serve stored history (batch) and live
feeds (streaming): raw trade lines and saved per-market history responses are
validated into one typed trade feed, then counted, ranked and summarised.
"""

__all__ = ["session", "schemas"]
