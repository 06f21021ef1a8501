"""License notice detection using ordered signature rules."""

from sparseatoms.llm.licenses.rules import BASE_PHRASES, RULES, Rule
from sparseatoms.llm.licenses.scan import scan_licenses

__all__ = ["BASE_PHRASES", "RULES", "Rule", "scan_licenses"]
