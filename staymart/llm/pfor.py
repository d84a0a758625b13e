"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers.

Values are split into blocks of `BLOCK`. Each block subtracts its minimum and bit-packs the differences at the width
required by a given percentile of them. Values that need more bits are exceptions: their positions and remaining high
bits follow the packed bits. A directory stores each block's offset, so any range can be decoded independently.

    directory   per block: start (4 bytes), minimum (4), width (1), exceptions (1), bytes per exception (1)
    blocks      per block: BLOCK * width bits, then per exception its position (1 byte) and its high bits

All numbers are little-endian, and bits are packed least significant first.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

BLOCK = 128
DIRECTORY_ENTRY = np.dtype(
    [
        ("start", "<u4"),
        ("minimum", "<u4"),
        ("width", "u1"),
        ("exceptions", "u1"),
        ("exception_bytes", "u1"),
    ]
)


def pack(values: np.ndarray, percentile: float = 90) -> bytes:
    """Encode `values` as a directory followed by blocks. The last block is padded with its own minimum."""
    if not len(values):
        return b""
    padding = np.full(
        -len(values) % BLOCK, values[(len(values) - 1) // BLOCK * BLOCK :].min()
    )
    blocks = np.concatenate([values, padding]).astype("<u4").reshape(-1, BLOCK)
    directory = np.zeros(len(blocks), DIRECTORY_ENTRY)
    sorted_blocks = np.sort(blocks, axis=1)
    directory["minimum"] = sorted_blocks[:, 0]
    directory["width"] = _bit_length(
        sorted_blocks[:, int(np.ceil(percentile / 100 * (BLOCK - 1)))]
        - sorted_blocks[:, 0]
    )
    blocks -= sorted_blocks[:, :1]
    high_bits = blocks >> directory["width"][:, None]
    directory["exceptions"] = np.count_nonzero(high_bits, axis=1)
    directory["exception_bytes"] = 1 + (_bit_length(high_bits.max(axis=1)) + 7) // 8
    block_sizes = (
        _packed_bytes(directory)
        + directory["exceptions"].astype(np.int64) * directory["exception_bytes"]
    )
    directory["start"] = directory.nbytes + np.cumsum(block_sizes) - block_sizes

    buffer = np.concatenate(
        [directory.view(np.uint8), np.zeros(block_sizes.sum(), np.uint8)]
    )
    for width, indices in _by_width(directory):
        windows = sliding_window_view(buffer, width * BLOCK // 8, writeable=True)
        windows[directory["start"][indices]] = _low_bits(blocks[indices], width)
    block_ids, record_offsets = _exception_starts(directory)
    positions = np.flatnonzero(high_bits) % BLOCK
    records = high_bits[block_ids, positions].astype(np.int64) << 8 | positions
    for byte_idx, indices in _by_record_byte(directory, block_ids):
        buffer[record_offsets[indices] + byte_idx] = (
            records[indices] >> 8 * byte_idx & 0xFF
        )
    return buffer.tobytes()


def unpack(packed: bytes | memoryview, start: int, stop: int) -> np.ndarray:
    """Decode the values at positions `[start, stop)`, reading only the blocks that contain them."""
    buffer = np.frombuffer(packed, np.uint8)
    start_block = start // BLOCK
    stop_block = -(-stop // BLOCK)
    directory = buffer[
        start_block * DIRECTORY_ENTRY.itemsize : stop_block * DIRECTORY_ENTRY.itemsize
    ].view(DIRECTORY_ENTRY)
    blocks = np.zeros((len(directory), BLOCK), np.uint32)
    for width, indices in _by_width(directory):
        # Each value is read as an 8-byte word starting at its first byte, so pad the rows to stay in bounds.
        rows = np.pad(
            sliding_window_view(buffer, width * BLOCK // 8)[
                directory["start"][indices]
            ],
            ((0, 0), (0, 8)),
        )
        words = sliding_window_view(rows, 8, axis=1).view("<i8")[..., 0]
        byte_idx, bit_offset = np.divmod(np.arange(BLOCK) * width, 8)
        blocks[indices] = words[:, byte_idx] >> bit_offset & (1 << width) - 1
    block_ids, record_offsets = _exception_starts(directory)
    records = np.zeros(len(block_ids), np.int64)
    for byte_idx, indices in _by_record_byte(directory, block_ids):
        records[indices] |= (
            buffer[record_offsets[indices] + byte_idx].astype(np.int64) << 8 * byte_idx
        )
    blocks[block_ids, records & 0xFF] |= (
        records >> 8 << directory["width"][block_ids]
    ).astype(np.uint32)
    blocks += directory["minimum"][:, None]
    return blocks.ravel()[start - start_block * BLOCK : stop - start_block * BLOCK]


def _low_bits(blocks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack the lowest `width` bits of each value, returning one row of bytes per block."""
    word_idx, bit_offset = np.divmod(np.arange(BLOCK, dtype=np.uint64) * width, 32)
    words = np.add.reduceat(
        (blocks & (1 << width) - 1) << bit_offset,
        np.unique(word_idx, return_index=True)[1],
        axis=1,
    )
    words[:, 1:] |= words[:, :-1] >> 32
    return words.astype("<u4").view(np.uint8)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _packed_bytes(directory: np.ndarray) -> np.ndarray:
    return directory["width"].astype(np.int64) * (BLOCK // 8)


def _by_width(directory: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each non-zero bit width with the indices of the blocks that use it."""
    for width in np.unique(directory["width"]).tolist():
        if width:
            yield width, np.flatnonzero(directory["width"] == width)


def _exception_starts(directory: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and byte offset of each exception record."""
    counts = directory["exceptions"].astype(np.int64)
    block_ids = np.repeat(np.arange(len(directory)), counts)
    local_indices = np.arange(len(block_ids)) - (np.cumsum(counts) - counts)[block_ids]
    base_offsets = directory["start"] + _packed_bytes(directory)
    return (
        block_ids,
        base_offsets[block_ids]
        + local_indices * directory["exception_bytes"][block_ids],
    )


def _by_record_byte(
    directory: np.ndarray, block_ids: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each byte index with the indices of the exception records long enough to contain it."""
    record_sizes = directory["exception_bytes"][block_ids]
    for byte_idx in range(record_sizes.max(initial=0)):
        yield byte_idx, np.flatnonzero(record_sizes > byte_idx)
