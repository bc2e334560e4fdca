"""Structured Streaming jobs that keep tables up to date as extracts arrive.

Late-arriving rows are never dropped. Each job produces the same result as its batch counterpart,
regardless of micro-batch boundaries or restarts.
"""
