"""Zstandard seekable format: independent frames followed by a seek table of sizes and checksums.

The table is stored in a skippable frame, so any zstandard tool can still decompress the whole file.
"""

from struct import calcsize, pack, unpack

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

# Magic numbers and struct layouts defined by the format specification.
SKIPPABLE_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
SKIPPABLE_HEADER_FORMAT = "<II"
ENTRY_FORMAT = "<III"
FOOTER_FORMAT = "<IBI"


class CorruptFileError(ValueError):
    """Raised when a file's seek table or one of its frames is corrupt."""


def checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    """Appends compressed frames to a stream."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        self._entries = bytearray()

    def add(self, frame: bytes, content_size: int, content_checksum: int) -> None:
        self._stream.write(frame)
        self._entries += pack(ENTRY_FORMAT, len(frame), content_size, content_checksum)

    def finish(self, metadata: bytes) -> None:
        """Finalize the file by writing `metadata` in a skippable frame, then the seek table."""
        self.add(
            pack(SKIPPABLE_HEADER_FORMAT, SKIPPABLE_MAGIC, len(metadata)) + metadata,
            0,
            checksum(b""),
        )
        n_frames = len(self._entries) // calcsize(ENTRY_FORMAT)
        table = bytes(self._entries) + pack(
            FOOTER_FORMAT, n_frames, CHECKSUM_FLAG, FOOTER_MAGIC
        )
        self._stream.write(
            pack(SKIPPABLE_HEADER_FORMAT, SEEK_TABLE_MAGIC, len(table)) + table
        )


class FrameReader:
    """Reads individual frames from a file written by `FrameWriter`."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = file.size() - calcsize(FOOTER_FORMAT)
        if table_end < 0:
            raise CorruptFileError("The file is too short to hold a seek table.")
        footer = file.read_at(calcsize(FOOTER_FORMAT), table_end)
        n_frames, flags, magic = unpack(FOOTER_FORMAT, footer)
        table_size = n_frames * calcsize(ENTRY_FORMAT)
        if (magic, flags) != (
            FOOTER_MAGIC,
            CHECKSUM_FLAG,
        ) or not 0 < table_size <= table_end:
            raise CorruptFileError("The file does not end in a seek table.")
        table = np.frombuffer(file.read_at(table_size, table_end - table_size), "<u4")
        frame_sizes, content_sizes, self._checksums = (
            table.astype(np.int64).reshape(-1, 3).T
        )
        self._offsets = [0, *np.cumsum(frame_sizes).tolist()]
        self.content_sizes = content_sizes[:-1]
        self.note = self._stored(n_frames - 1)[calcsize(SKIPPABLE_HEADER_FORMAT) :]

    def _stored(self, frame_index: int) -> bytes:
        start, end = self._offsets[frame_index : frame_index + 2]
        return self._file.read_at(end - start, start)

    def content(self, frame_index: int) -> bytes:
        """Decompress one frame and verify its checksum."""
        try:
            content = self._decompressor.decompress(self._stored(frame_index))
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"Frame {frame_index} is damaged: {error}"
            ) from error
        if checksum(content) != self._checksums[frame_index]:
            raise CorruptFileError(
                f"Frame {frame_index} is damaged: its checksum differs."
            )
        return content
