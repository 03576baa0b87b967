"""Models trained on candles or matrices with Spark."""
