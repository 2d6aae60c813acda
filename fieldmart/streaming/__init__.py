"""Structured Streaming jobs that incrementally update tables as files arrive in a landing folder.

Field data can arrive weeks late, so no job sets a watermark and late rows are never dropped.
"""
