"""Structured Streaming jobs over the record feed and incoming downloads."""
