"""DataFrame transformations that compose with ``DataFrame.transform`` and take no paths."""
