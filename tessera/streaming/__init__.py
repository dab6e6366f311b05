"""Incremental runs: check vocabulary files as they arrive."""
