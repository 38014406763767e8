"""Column expressions: wall-clock time, safe arithmetic, revenue and rank ranges."""
