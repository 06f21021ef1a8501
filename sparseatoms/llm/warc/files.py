"""Write multi-member gzip files and read them by byte range in tasks, on any Arrow file system."""

from __future__ import annotations

import hashlib
import uuid
import zlib

from pyarrow import fs

# The zlib `wbits` value that selects the gzip format.
GZIP_WBITS = 16 + zlib.MAX_WBITS


class MemberWriter:
    """Writes a staging file under the `folder` URI and publishes it once complete.

    The file is named by its content hash. A retried task therefore writes either an identical file
    or one with a different name, and cannot change the bytes at a location already reported.
    """

    def __init__(self, folder: str, compression_level: int = 6):
        self._files, self._folder = fs.FileSystem.from_uri(folder)
        self._files.create_dir(self._folder)
        self._staged = f"{self._folder}/_staging-{uuid.uuid4().hex}"
        self._stream = self._files.open_output_stream(
            self._staged, None, buffer_size=1 << 20
        )
        self._level = compression_level
        self._digest = hashlib.sha256()
        self.size = 0

    def add(self, data: bytes) -> tuple[int, int]:
        """Append `data` as a separate gzip member, and return its offset and length."""
        member = zlib.compress(data, self._level, GZIP_WBITS)
        self._stream.write(member)
        self._digest.update(member)
        self.size += len(member)
        return self.size - len(member), len(member)

    def publish(self, suffix: str) -> str:
        self._stream.close()
        name = self._digest.hexdigest()[:32] + suffix
        self._files.move(self._staged, f"{self._folder}/{name}")
        return name


class MemberReader:
    """Reads individual gzip members from files in a directory, keeping the last file open."""

    def __init__(self, folder: str):
        self._files, self._folder = fs.FileSystem.from_uri(folder)
        self._name, self._file = None, None

    def read(self, name: str, offset: int, length: int) -> bytes:
        if name != self._name:
            self.close()
            self._name, self._file = name, self._files.open_input_file(
                f"{self._folder}/{name}"
            )
        return zlib.decompress(self._file.read_at(length, offset), GZIP_WBITS)

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
        self._name, self._file = None, None
