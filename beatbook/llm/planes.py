"""Byte-plane and bit-plane compression for unsigned integers.

A plane contains the same byte or bit position of every value. The high-order planes of token ids and counts are nearly
constant, so they compress much better separately than interleaved with the noisy low-order planes.
"""

from collections.abc import Sequence

import numpy as np
import zstandard


def to_planes(values: np.ndarray) -> bytes:
    """Serialize ``values`` as a plane count followed by the byte planes, leaving compression to the shuffle."""
    n_planes = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([n_planes]) + values.astype("<u8").view(np.uint8).reshape(-1, 8)[
        :, :n_planes
    ].tobytes("F")


def from_planes(planes: bytes) -> np.ndarray:
    """Deserialize the output of :func:`to_planes` into unsigned 64-bit values."""
    n_planes = planes[0]
    values = np.zeros(((len(planes) - 1) // n_planes, 8), np.uint8)
    values[:, :n_planes] = (
        np.frombuffer(planes, np.uint8, offset=1).reshape(n_planes, -1).T
    )
    return values.view("<u8").ravel()


class PlaneCodec:
    """Converts an array to and from zstandard frames, one per plane of ``bits`` (1 or 8), least significant first."""

    def __init__(self, bits: int = 8, level: int = 1):
        if bits not in (1, 8):
            raise ValueError(f"a plane has 1 or 8 bits, not {bits}")
        self._bits = bits
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._decompressor = zstandard.ZstdDecompressor()

    def pack(self, values: np.ndarray) -> list[bytes]:
        """Compress ``values`` into at least one frame, omitting planes above the highest set bit."""
        bit_width = max(1, int(values.max(initial=0)).bit_length())
        planes = (
            (values >> shift).astype(np.uint8)
            for shift in range(0, bit_width, self._bits)
        )
        if self._bits == 1:
            planes = (np.packbits(plane & 1, bitorder="little") for plane in planes)
        return [self._compressor.compress(plane.data) for plane in planes]

    def unpack(self, frames: Sequence[bytes], dtype: type = np.uint64) -> np.ndarray:
        """Decompress ``frames``, raising if one is corrupt. Bit planes zero-pad the result to a multiple of 8."""
        planes = [
            np.frombuffer(self._decompressor.decompress(frame), np.uint8)
            for frame in frames
        ]
        if self._bits == 1:
            planes = [np.unpackbits(plane, bitorder="little") for plane in planes]
        values = planes[-1].astype(dtype)
        for plane in reversed(planes[:-1]):
            values <<= self._bits
            values |= plane
        return values
