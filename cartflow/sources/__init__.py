"""Readers and writers: message bus, landing zone and gold store.

Only this package knows about paths, bus servers and output layouts; the
operators work on DataFrames.
"""
