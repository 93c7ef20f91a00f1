"""Reader and writer for the Zstandard seekable format: independent frames, then a seek table.

The seek table is a skippable frame, so any Zstandard tool can still decompress the whole file.
"""

from __future__ import annotations

import struct
from itertools import accumulate
from typing import BinaryIO

import xxhash
import zstandard

# Defined by the format spec: the magic numbers of the seek table's frame and footer, and the
# footer flag indicating that entries have checksums.
TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80

_TABLE_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<III"
_FOOTER_FORMAT = "<IBI"


class SeekableWriter:
    """Appends frames to a stream; ``finish`` writes the seek table."""

    def __init__(self, stream: BinaryIO, level: int) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries: list[bytes] = []
        self.size = 0

    def add_frame(self, content: bytes) -> int:
        """Write ``content`` as an independently compressed frame and return the frame index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append(
            struct.pack(_ENTRY_FORMAT, len(frame), len(content), _checksum(content))
        )
        self.size += len(frame)
        return len(self._entries) - 1

    def finish(self) -> None:
        footer = struct.pack(
            _FOOTER_FORMAT, len(self._entries), HAS_CHECKSUMS, FOOTER_MAGIC
        )
        seek_table = b"".join([*self._entries, footer])
        self._stream.write(
            struct.pack(_TABLE_HEADER_FORMAT, TABLE_MAGIC, len(seek_table)) + seek_table
        )


class SeekableReader:
    """Reads individual frames of a checksummed file; raises ``ValueError`` if it is corrupt."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        file_size = stream.seek(0, 2)
        footer_offset = file_size - struct.calcsize(_FOOTER_FORMAT)
        self.frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, self._read(footer_offset, file_size)
        )
        if (flags, magic) != (HAS_CHECKSUMS, FOOTER_MAGIC):
            raise ValueError("the file does not end with a seek table")
        seek_table = self._read(
            footer_offset - self.frames * struct.calcsize(_ENTRY_FORMAT), footer_offset
        )
        self._entries = list(struct.iter_unpack(_ENTRY_FORMAT, seek_table))
        self._starts = list(
            accumulate((size for size, _, _ in self._entries), initial=0)
        )

    def frame(self, index: int) -> bytes:
        """Return the decompressed content of one frame without reading any other."""
        _, size, checksum = self._entries[index]
        compressed = self._read(self._starts[index], self._starts[index + 1])
        try:
            content = self._decompressor.decompress(compressed, max_output_size=size)
        except zstandard.ZstdError as error:
            raise ValueError(f"frame {index} is damaged: {error}") from error
        if _checksum(content) != checksum:
            raise ValueError(f"frame {index} is damaged: its checksum differs")
        return content

    def _read(self, start: int, stop: int) -> bytes:
        if start < 0:
            raise ValueError("the file is too short for its seek table")
        self._stream.seek(start)
        return self._stream.read(stop - start)


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
