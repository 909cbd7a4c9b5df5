"""sources of quayside."""
