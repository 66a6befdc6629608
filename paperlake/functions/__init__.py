"""functions of paperlake."""
