"""operators of quayside."""
