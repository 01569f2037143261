"""Data I/O: table schemas, raw text inputs, report sinks and scratch storage."""
