"""End-to-end batch jobs, from reading input to writing output."""
