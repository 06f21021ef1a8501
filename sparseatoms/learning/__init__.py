"""Rank-1 dictionary learning: the alternating fit algorithm and its supported matrix layouts."""
