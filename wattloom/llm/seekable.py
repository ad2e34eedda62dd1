"""The Zstandard seekable format: independent frames followed by a skippable frame with a seek table of their sizes.

Any Zstandard tool can decompress the whole file. The seek table also allows random access to individual frames.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import pyarrow as pa
import zstandard

# Magic numbers and little-endian struct formats for the seek table's header, entries and footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER, _ENTRY, _FOOTER = "<II", "<II", "<IBI"


class FrameWriter:
    """Packs whole records into frames of about ``frame_bytes`` before compression."""

    def __init__(self, file: BinaryIO, frame_bytes: int, level: int):
        self._file, self._frame_bytes = file, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._pending = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append ``record`` and return its frame index and its offset within the uncompressed frame."""
        if len(self._pending) + len(record) > self._frame_bytes:
            self._end_frame()
        location = len(self._entries), len(self._pending)
        self._pending += record
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._end_frame()
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._file.write(
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        if self._pending:
            frame = self._compressor.compress(self._pending)
            self._file.write(frame)
            self._entries.append(struct.pack(_ENTRY, len(frame), len(self._pending)))
            self._pending.clear()


class FrameReader:
    """Reads individual frames from a file finalized by :class:`FrameWriter`."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_bytes = struct.calcsize(_FOOTER)
        n_frames, flags, magic = struct.unpack(
            _FOOTER, file.read_at(footer_bytes, file.size() - footer_bytes)
        )
        if (flags, magic) != (0, _SEEKABLE_MAGIC):
            raise ValueError("the file doesn't end in a seek table")
        table_bytes = n_frames * struct.calcsize(_ENTRY)
        seek_table = file.read_at(table_bytes, file.size() - footer_bytes - table_bytes)
        self._offsets = [
            0,
            *accumulate(
                compressed_size
                for compressed_size, _ in struct.iter_unpack(_ENTRY, seek_table)
            ),
        ]

    def frame(self, index: int) -> bytes:
        """Decompress the frame at ``index`` and verify its checksum."""
        start, end = self._offsets[index : index + 2]
        return self._decompressor.decompress(self._file.read_at(end - start, start))
