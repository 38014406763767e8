"""Batch jobs that connect operators to stored tables, exports and reports."""
