"""Structured Streaming jobs that incrementally update tables and features as clicks arrive.

Late data is always processed, however late, so there are no watermarks and state never expires.
"""
