"""Sparse rank-1 dictionary learning and supporting matrix algebra on Spark DataFrames."""

from sparseatoms.jobs.text_files import factorize_files
from sparseatoms.learning.dictionary import Dictionary, learn_dictionary
from sparseatoms.learning.settings import FitSettings
from sparseatoms.learning.starts import GivenVectors
from sparseatoms.session import build_session

__all__ = [
    "Dictionary",
    "FitSettings",
    "GivenVectors",
    "build_session",
    "factorize_files",
    "learn_dictionary",
]
