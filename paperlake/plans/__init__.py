"""plans of paperlake."""
