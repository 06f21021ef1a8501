"""Extract the main text of web pages with a recurrent network that classifies each text block."""

from sparseatoms.llm.extraction.extract import extract_main_text, standard_labeller
from sparseatoms.llm.extraction.labeller import BlockLabeller

__all__ = ["BlockLabeller", "extract_main_text", "standard_labeller"]
