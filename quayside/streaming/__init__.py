"""streaming of quayside."""
