"""Models fitted to price bars. Each returns its output rows and evaluation metrics."""
