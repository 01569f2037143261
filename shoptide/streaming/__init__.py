"""Structured Streaming jobs over the collector's feed of actions.

The collector may deliver duplicate or out-of-order records, days late. A watermark would drop such
records, so the jobs use none: their results do not depend on arrival order or batch boundaries.
State is kept in small rows under evenly distributed keys, never as a set per merchant or user.
"""
