"""Test utilities: brute-force reference implementations, sample tables and assertions."""
