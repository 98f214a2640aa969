"""DataFrame -> DataFrame operators over fold-level benchmark results."""
