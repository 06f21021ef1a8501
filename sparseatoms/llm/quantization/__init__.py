"""Compress embeddings to a few bytes each using product quantization."""

from sparseatoms.llm.quantization.compress import (
    CodeSettings,
    Compressed,
    compress_vectors,
    encode_vectors,
)

__all__ = ["CodeSettings", "Compressed", "compress_vectors", "encode_vectors"]
