"""Execution planning utilities: size estimation, skew handling, ordering and lineage."""
