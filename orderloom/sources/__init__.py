"""Locations, schemas and line parsers for the input datasets."""

# The status of a line that passes validation.
LOADED = "loaded"
