"""Text preprocessing for LLM training: extraction, filtering, deduplication, formatting and mixing.

Also provides divergence audits of corpus sources, and embedding search and compression.
Nothing else in the library depends on this package.
"""
