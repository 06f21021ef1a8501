"""Distributed execution utilities: size limits, joins, ordering, checkpoints and matrix blocks."""
