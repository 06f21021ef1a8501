"""Web archives: WARC files with revisit records, and a two-level index of their captures."""

from sparseatoms.llm.warc.archive import Archive, write_archive
from sparseatoms.llm.warc.keys import url_key

__all__ = ["Archive", "url_key", "write_archive"]
