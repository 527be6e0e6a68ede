"""Structured Streaming jobs. Results are independent of arrival order, batch size and restarts."""
