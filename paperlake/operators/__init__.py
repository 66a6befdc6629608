"""operators of paperlake."""
