"""Text and vector operators that prepare training corpora with Spark."""
