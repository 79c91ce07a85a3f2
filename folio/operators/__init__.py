"""DataFrame-in, DataFrame-out operators of the library service."""
