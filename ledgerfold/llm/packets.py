"""Serialize non-negative integer columns to compressed bytes, far smaller than Spark rows."""

from collections.abc import Sequence

import numpy as np
import zstandard


def pack_columns(columns: Sequence[np.ndarray]) -> bytes:
    """Compress columns as separate byte planes, since low and high bytes compress differently."""
    widths = [
        (int(column.max(initial=0)).bit_length() + 7) // 8 or 1 for column in columns
    ]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        sum(widths) * len(columns[0])
    )
    chunks = [bytes([len(widths), *widths])]
    for column, width in zip(columns, widths, strict=True):
        for byte in range(width):
            chunks.append(compressor.compress((column >> 8 * byte).astype(np.uint8)))
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, compressor.flush()])


def unpacked(packet: bytes) -> np.ndarray:
    """Deserialize the columns written by ``pack_columns``."""
    widths = packet[1 : 1 + packet[0]]
    payload = packet[1 + packet[0] :]
    planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(
        sum(widths), -1
    )
    columns = np.zeros((len(widths), planes.shape[1]), np.int64)
    positions = [
        (col_idx, byte) for col_idx, width in enumerate(widths) for byte in range(width)
    ]
    for plane, (col_idx, byte) in zip(planes, positions, strict=True):
        columns[col_idx] |= plane.astype(np.int64) << 8 * byte
    return columns
