"""Serialization for shuffling billions of tiny records, batched into one binary packet per task and bucket.

A packet is laid out in byte planes: the first byte of every record, then the second byte, and so on. This lets
Spark's shuffle compression remove redundancy across records, such as the high bytes of ids and of sorted hashes.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from liftboard.llm.arrays import binary_array, sizes_to_offsets, buffers, find_runs

SCHEMA = "bucket long, packet binary"
# Records are transposed to and from byte planes in chunks that fit in the CPU cache.
_RECORDS_PER_CHUNK = 8192


def _byte_layout(sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the position of each record's first byte and the stride between its bytes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(offsets[:-1] * (width - 1), sizes) + np.arange(
        offsets[-1]
    ), np.repeat(sizes, sizes)


def pack(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Serialize each run of consecutive records with the same bucket into one packet row."""
    starts, sizes = find_runs(buckets)
    width = records.dtype.itemsize
    data = np.empty(records.nbytes, np.uint8)
    positions, strides = _byte_layout(sizes, width)
    for plane in records.view(np.uint8).reshape(-1, width).T:
        data[positions] = plane
        positions += strides
    return pa.record_batch(
        {
            "bucket": buckets[starts],
            "packet": binary_array(data, sizes_to_offsets(sizes) * width),
        }
    )


def unpack(packets: pa.ChunkedArray, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize packets from :func:`pack`, returning all records and the record count per packet."""
    data, offsets = buffers(packets.combine_chunks())
    sizes = np.diff(offsets) // dtype.itemsize
    positions, strides = _byte_layout(sizes, dtype.itemsize)
    records = np.empty(len(positions), dtype)
    for plane in records.view(np.uint8).reshape(-1, dtype.itemsize).T:
        plane[:] = data[positions]
        positions += strides
    return records, sizes


def pack_sparse(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Like :func:`pack`, for wide records of small values. Omits all-zero byte planes, noted in a header bitmap."""
    starts, sizes = find_runs(buckets)
    set_bits = make_records(
        records.dtype,
        **{name: [np.bitwise_or.reduce(records[name])] for name in records.dtype.names}
    )
    plane_mask = set_bits.view(np.uint8) > 0
    plane_mask[plane_mask.argmax()] = True
    matrix = records.view(np.uint8).reshape(-1, len(plane_mask))
    planes = np.empty((plane_mask.sum(), len(records)), np.uint8)
    for start in range(0, len(records), _RECORDS_PER_CHUNK):
        planes[:, start : start + _RECORDS_PER_CHUNK] = matrix[
            start : start + _RECORDS_PER_CHUNK
        ].T[plane_mask]
    headers = pa.repeat(np.packbits(plane_mask).tobytes(), len(starts))
    offsets = sizes_to_offsets(sizes)
    packets = pc.binary_join_element_wise(
        headers, *(binary_array(plane, offsets) for plane in planes), b""
    )
    return pa.record_batch({"bucket": buckets[starts], "packet": packets})


def unpack_sparse(
    packets: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize packets from :func:`pack_sparse`, returning all records and the record count per packet."""
    data, offsets = buffers(packets.combine_chunks())
    width = dtype.itemsize
    header_size = -(-dtype.itemsize // 8)
    plane_masks = np.unpackbits(
        data[offsets[:-1, None] + np.arange(header_size)], axis=1, count=width
    ).view(bool)
    sizes = (np.diff(offsets) - header_size) // plane_masks.sum(axis=1)
    parts = binary_array(
        data,
        sizes_to_offsets(
            np.insert(plane_masks * sizes[:, None], 0, header_size, axis=1).ravel()
        ),
    )
    plane_indices = np.flatnonzero(plane_masks.any(axis=0))
    planes = np.zeros((len(plane_indices), sizes.sum()), np.uint8)
    records = np.zeros(sizes.sum(), dtype)
    for plane, index in zip(planes, plane_indices):
        present = (
            slice(None)
            if plane_masks[:, index].all()
            else np.repeat(plane_masks[:, index], sizes)
        )
        plane[present] = buffers(
            parts.take(np.arange(index + 1, len(parts), width + 1))
        )[0]
    matrix = records.view(np.uint8).reshape(-1, width)
    for start in range(0, len(records), _RECORDS_PER_CHUNK):
        matrix[start : start + _RECORDS_PER_CHUNK].T[plane_indices] = planes[
            :, start : start + _RECORDS_PER_CHUNK
        ]
    return records, sizes


def joined(parts: list[np.ndarray]) -> np.ndarray:
    """Concatenate structured arrays as raw bytes, avoiding NumPy's field-by-field copy."""
    return np.concatenate([part.view(np.uint8) for part in parts]).view(parts[0].dtype)


def make_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from the given fields, zero-filling the rest."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records
