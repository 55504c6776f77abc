"""Continuous versions of the scan and the tag sync, on Structured Streaming."""
