"""The text of a saved file, however it was compressed or encoded. Tasks call this once per file.

A file's form is told by its first bytes, not by its name. No UTF-8 text starts with any of those.
"""

import codecs
import sys
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle

# This code travels with its tasks, so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The signatures of compressed streams.
_COMPRESSION_BY_MAGIC_BYTES = {b"\x1f\x8b": "gzip", b"\x28\xb5\x2f\xfd": "zstd"}
_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class TextDecoder:
    """Reads UTF-8, marked UTF-16 and else the encoding `fallback`; plain, gzip or Zstandard."""

    max_bytes: int
    fallback: str | None = None

    def __post_init__(self):
        if self.fallback:
            codecs.lookup(self.fallback)

    def __call__(self, content: bytes) -> tuple[bytes | None, str | None]:
        """The text as UTF-8, or else a fault: bad_compression, bad_encoding, too_large or empty."""
        try:
            content = self._unpacked(content)
        except (pa.ArrowInvalid, OSError):
            return None, "bad_compression"
        if len(content) <= self.max_bytes:
            content = self._as_utf8(content)
        if content is None:
            return None, "bad_encoding"
        if len(content) > self.max_bytes:
            return None, "too_large"
        return (content, None) if content else (None, "empty")

    def _unpacked(self, content: bytes) -> bytes:
        """Unpacking stops just past `max_bytes`, so that a small file cannot exhaust the memory."""
        for signature, compression in _COMPRESSION_BY_MAGIC_BYTES.items():
            if content.startswith(signature):
                stream = pa.CompressedInputStream(pa.BufferReader(content), compression)
                unpacked = bytearray()
                while len(unpacked) <= self.max_bytes and (
                    chunk := stream.read(_CHUNK_BYTES)
                ):
                    unpacked += chunk
                return unpacked
        return content

    def _as_utf8(self, content: bytes) -> bytes | None:
        is_wide = content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE))
        for encoding in (
            ["utf-16"] if is_wide else filter(None, ["utf-8", self.fallback])
        ):
            try:
                text = content.decode(encoding)
            except UnicodeError:
                continue
            return content if encoding == "utf-8" else text.encode()
        return None
