"""Streams that update tables as exports arrive. Results are independent of batch boundaries and arrival order."""
