"""Near-duplicate document detection using an exact Jaccard similarity join on word shingles."""

from sparseatoms.llm.similarity.join import (
    Links,
    drop_near_duplicates,
    jaccard_components,
    jaccard_links,
)
from sparseatoms.llm.similarity.shingles import Similarity

__all__ = [
    "Links",
    "Similarity",
    "drop_near_duplicates",
    "jaccard_components",
    "jaccard_links",
]
