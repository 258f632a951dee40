"""Estimates from small, mergeable sketches, for checks that do not need exact results."""
