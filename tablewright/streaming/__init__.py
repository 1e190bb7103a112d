"""Incremental and streaming jobs that keep keyed tables current as new rows arrive."""
