"""sources of paperlake."""
