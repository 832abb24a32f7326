"""The Zstandard seekable format: independent frames, followed by a skippable frame that holds the seek table.

Any Zstandard decoder can read the file sequentially; the seek table adds random access to individual frames.
"""

from __future__ import annotations

import struct
from itertools import accumulate
from typing import BinaryIO

import xxhash
import zstandard

# Magic numbers and struct layouts defined by the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_HEADER_FORMAT = "<II"  # magic, payload size
_ENTRY_FORMAT = "<III"  # compressed size, decompressed size, checksum
_FOOTER_FORMAT = "<IBI"  # number of frames, flags, magic


class FrameWriter:
    def __init__(self, file: BinaryIO, level: int = 3):
        self._file = file
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries = []

    def add(self, content: bytes) -> int:
        """Write one frame and return its index."""
        frame = self._compressor.compress(content)
        self._file.write(frame)
        self._entries.append(
            struct.pack(_ENTRY_FORMAT, len(frame), len(content), _checksum(content))
        )
        return len(self._entries) - 1

    def finish(self) -> None:
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER_FORMAT, len(self._entries), _CHECKSUM_FLAG, _SEEKABLE_MAGIC
        )
        self._file.write(
            struct.pack(_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class FrameReader:
    def __init__(self, file: BinaryIO):
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        entry_size = struct.calcsize(_ENTRY_FORMAT)
        file.seek(-footer_size, 2)
        n_frames, flags, magic = struct.unpack(_FOOTER_FORMAT, file.read(footer_size))
        if (flags, magic) != (_CHECKSUM_FLAG, _SEEKABLE_MAGIC):
            raise ValueError("The file does not end in a seek table with checksums.")
        file.seek(-footer_size - n_frames * entry_size, 2)
        self._entries = [
            *struct.iter_unpack(_ENTRY_FORMAT, file.read(n_frames * entry_size))
        ]
        self._offsets = [
            0,
            *accumulate(compressed_size for compressed_size, _, _ in self._entries),
        ]
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def read(self, frame_index: int) -> bytes:
        compressed_size, decompressed_size, checksum = self._entries[frame_index]
        self._file.seek(self._offsets[frame_index])
        content = self._decompressor.decompress(
            self._file.read(compressed_size), decompressed_size
        )
        if _checksum(content) != checksum:
            raise ValueError(f"Frame {frame_index} does not match its checksum.")
        return content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
