"""Helpers for inspecting job output files."""

from pathlib import Path


def read_output_text(folder: Path) -> str:
    """Return the concatenated contents of the part files under `folder`, sorted by path."""
    return "".join(
        part.read_bytes().decode() for part in sorted(folder.rglob("part-*"))
    )


def snapshot(folder: Path) -> dict[Path, tuple[int, bytes]]:
    files = (path for path in folder.rglob("*") if path.is_file())
    return {path: (path.stat().st_mtime_ns, path.read_bytes()) for path in files}
