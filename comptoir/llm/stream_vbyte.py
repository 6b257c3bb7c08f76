"""Stream VByte (Lemire, Kurz and Rupp, 2018): encode 32-bit integers in one to four bytes each.

Lengths are stored separately from the data, at two bits per integer and four integers per control
byte. A lookup table maps each control byte to a mask of the stored bytes among the sixteen in its
group, so both encoding and decoding are vectorized.
"""

import numpy as np

_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
_STORED_BYTES = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def control_size(count: int) -> int:
    """Return the number of control bytes needed for ``count`` integers."""
    return (count + 3) // 4


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode integers as control and data bytes, zero-padding the last group to four values."""
    padded = np.zeros(4 * control_size(len(values)), "<u4")
    padded[: len(values)] = values
    codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = codes[::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    return control, padded.view(np.uint8).compress(
        _STORED_BYTES.take(control, axis=0).ravel()
    )


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the first ``count`` integers. Raise ``ValueError`` on a data length mismatch."""
    byte_positions = np.flatnonzero(_STORED_BYTES.take(control, axis=0))
    if len(byte_positions) != len(data):
        raise ValueError("the data bytes do not match the control bytes")
    padded = np.zeros(16 * len(control), np.uint8)
    padded[byte_positions] = data
    return padded.view("<u4")[:count]
