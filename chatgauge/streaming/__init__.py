"""Structured Streaming jobs over the chat topics. Results are independent of micro-batch boundaries."""
