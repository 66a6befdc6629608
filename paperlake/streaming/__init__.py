"""streaming of paperlake."""
