"""Measure the divergence between the word distributions of corpus sources."""

from sparseatoms.llm.divergence.audit import AuditSettings, audit_sources
from sparseatoms.llm.divergence.index import IndexLimits, term_frequencies

__all__ = ["AuditSettings", "IndexLimits", "audit_sources", "term_frequencies"]
