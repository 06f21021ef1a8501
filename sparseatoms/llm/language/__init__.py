"""Word-level language identification that detects code-switching within a text."""

from sparseatoms.llm.language.identify import (
    UNDETERMINED,
    fit_language_model,
    identify_languages,
    keep_identified,
)

__all__ = [
    "UNDETERMINED",
    "fit_language_model",
    "identify_languages",
    "keep_identified",
]
