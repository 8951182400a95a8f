"""Binary file format for a shard of token ids. All numbers are little-endian.

=============  ===============================================================================
token ids      all documents' token ids, concatenated as 16-bit or 32-bit integers from byte 0
boundaries     Elias-Fano: each document's start token offset, then the final end offset
document ids   Elias-Fano: each ``doc_id`` minus the first; documents with a null id come last
footer         the three section sizes, the first ``doc_id``, the token id width, magic bytes
=============  ===============================================================================

A trainer can memory-map the token ids directly. Each boundary takes about 13 bits instead of 64.
"""

from __future__ import annotations

import struct
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from wanderscore.llm.elias_fano import EliasFano, encode

_FOOTER_FORMAT = "<QQQqB4s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_MAGIC = b"EFT1"

# Caps the number of boundaries a writer buffers in memory, even for very short documents.
_MAX_DOCUMENTS = 2**20


def write_shard(
    file: pa.NativeFile,
    documents: Iterable[tuple[int | None, np.ndarray]],
    max_tokens: int,
) -> tuple[int, int]:
    """Write documents, presorted by ascending id, until the input ends or the shard is full.

    Requires at least one document and never splits one. Returns the document and token counts.
    """
    boundaries, doc_ids = array("q", [0]), array("q")
    for doc_id, token_ids in documents:
        file.write(token_ids.tobytes())
        boundaries.append(boundaries[-1] + len(token_ids))
        if doc_id is not None:
            doc_ids.append(doc_id)
        if boundaries[-1] >= max_tokens or len(boundaries) > _MAX_DOCUMENTS:
            break

    first_id = doc_ids[0] if doc_ids else 0
    index_sections = [
        encode(boundaries),
        encode([doc_id - first_id for doc_id in doc_ids]),
    ]
    section_sizes = [boundaries[-1] * token_ids.itemsize, *map(len, index_sections)]
    file.write(
        b"".join(
            [
                *index_sections,
                struct.pack(
                    _FOOTER_FORMAT, *section_sizes, first_id, token_ids.itemsize, _MAGIC
                ),
            ]
        )
    )
    return len(boundaries) - 1, boundaries[-1]


class ShardReader:
    """Random-access reader that looks up documents in an open shard by index."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer = file.read_at(_FOOTER_BYTES, max(file.size() - _FOOTER_BYTES, 0))
        if len(footer) < _FOOTER_BYTES or not footer.endswith(_MAGIC):
            raise ValueError("this is not a complete shard of token ids")
        *section_sizes, self._first_id, width, _ = struct.unpack(_FOOTER_FORMAT, footer)
        token_bytes, boundary_bytes, doc_id_bytes = section_sizes
        self._id_type = np.dtype(f"<u{width}")
        self._boundaries = EliasFano(file.read_at(boundary_bytes, token_bytes))
        self._doc_ids = EliasFano(
            file.read_at(doc_id_bytes, token_bytes + boundary_bytes)
        )

    def __len__(self) -> int:
        return len(self._boundaries) - 1

    def offsets(self, start: int, end: int) -> np.ndarray:
        """Return the start offsets of documents in ``[start, end)``, plus the final end offset."""
        return self._boundaries.select(np.arange(start, end + 1)).astype(np.int64)

    def doc_ids(self, start: int, end: int) -> list[int | None]:
        """Return the ids of the documents in the index range ``[start, end)``."""
        deltas = self._doc_ids.select(
            np.arange(start, min(end, len(self._doc_ids)))
        ).tolist()
        return [self._first_id + delta for delta in deltas] + [None] * (
            end - start - len(deltas)
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        """Read the token ids in the offset range ``[start, end)``."""
        width = self._id_type.itemsize
        packed = self._file.read_at((end - start) * width, start * width)
        return np.frombuffer(packed, self._id_type)
