"""functions of quayside."""
