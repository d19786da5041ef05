"""Stream VByte codec: one to four bytes per uint32, with lengths in separate control bytes.

Uses the layout from Lemire et al., "Stream VByte: Faster Byte-Oriented Integer Compression"
(2018). A control byte describes four values, the first in its lowest two bits. Data bytes are
little-endian.
"""

import numpy as np

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
_LENGTHS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1

# Maps each control byte to a mask of the stored bytes among the 16 bytes of its four values.
_STORED_BYTE_MASKS = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def control_size(count: int) -> int:
    return (count + 3) // 4


def _stored_byte_mask(control: np.ndarray, count: int) -> np.ndarray:
    return _STORED_BYTE_MASKS.take(control, axis=0).reshape(-1)[: 4 * count]


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as control bytes and data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    length_codes = np.zeros(4 * control_size(len(values)), np.uint8)
    for bits in (8, 16, 24):
        length_codes[: len(values)] += values >= 1 << bits
    control = (
        length_codes[0::4]
        | length_codes[1::4] << 2
        | length_codes[2::4] << 4
        | length_codes[3::4] << 6
    )
    return control, values.view(np.uint8)[_stored_byte_mask(control, len(values))]


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode `count` values, using the control bytes to look up each data byte's position."""
    values = np.zeros(4 * count, np.uint8)
    values[_stored_byte_mask(control, count)] = data
    return values.view("<u4")
