"""Scalable query patterns: size checks, skew-safe joins, ranking and lineage truncation."""
