"""Structured Streaming jobs: incremental cell loads and running artist totals."""
