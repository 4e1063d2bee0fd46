"""Byte-aligned variable-length encoding of 32-bit integers, with lengths stored in separate control bytes.

Uses the layout from Lemire, Kurz and Rupp ("Stream VByte", 2017). Each integer takes one to four little-endian data
bytes. Each control byte stores `length - 1` for four integers, with the first in the lowest two bits.
"""

from __future__ import annotations

import numpy as np

_SHIFTS = np.array([0, 2, 4, 6])
_LENGTHS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1
# For each control byte, a mask of the stored bytes among the 16 bytes of its four integers.
_DATA_BYTE_MASKS = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode integers as `(control bytes, data bytes)`. The input is zero-padded to a multiple of four values."""
    padded = np.pad(values.astype("<u4", copy=False), (0, -len(values) % 4))
    length_codes = (
        (padded >= 2**8).astype(np.uint8) + (padded >= 2**16) + (padded >= 2**24)
    )
    control = (
        length_codes[0::4]
        | length_codes[1::4] << 2
        | length_codes[2::4] << 4
        | length_codes[3::4] << 6
    )
    return (
        control.tobytes(),
        padded.view(np.uint8)[_data_byte_indices(control)].tobytes(),
    )


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode the first `count` integers."""
    values = np.zeros(4 * len(control), "<u4")
    values.view(np.uint8)[_data_byte_indices(np.frombuffer(control, np.uint8))] = (
        np.frombuffer(data, np.uint8)
    )
    return values[:count]


def _data_byte_indices(control: np.ndarray) -> np.ndarray:
    """Return the indices of the data bytes within the full-width 32-bit buffer."""
    return np.flatnonzero(_DATA_BYTE_MASKS.take(control, axis=0))
