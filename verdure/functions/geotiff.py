"""Single-band GeoTIFF rasters of whole numbers: description, samples by byte range, encoding.

Read are north-up rasters in a projected CRS, in strips or tiles, plain or DEFLATE, with or
without horizontal differencing. Anything else is refused with a reason.
"""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Callable

import numpy as np

# Field types of a TIFF directory: their letter in ``struct``.
_TYPES = {1: "B", 2: "s", 3: "H", 4: "I", 12: "d"}
# Tags that a reader needs.
WIDTH, HEIGHT, BITS, COMPRESSION, STRIPS, BANDS, STRIP_ROWS, STRIP_BYTES, PREDICTOR = 256, 257, 258, 259, 273, 277, 278, 279, 317
TILE_WIDTH, TILE_HEIGHT, TILES, TILE_BYTES, FORMAT, SCALE, TIE_POINT, GEO_KEYS, NODATA = 322, 323, 324, 325, 339, 33550, 33922, 34735, 42113
_EPSG_KEY, _DEFLATE = 3072, (8, 32946)


def _tags(read: Callable[[int, int], bytes]) -> tuple[str, dict[int, tuple]]:
    """Byte order and the values of the first directory; only these parts are read."""
    start = read(0, 8)
    order = {b"II": "<", b"MM": ">"}.get(start[:2])
    if len(start) < 8 or order is None or struct.unpack(order + "H", start[2:4])[0] != 42:
        raise ValueError("not a TIFF file")
    at = struct.unpack(order + "I", start[4:])[0]
    (count,) = struct.unpack(order + "H", read(at, 2))
    entries, tags = read(at + 2, 12 * count), {}
    for i in range(count):
        tag, kind, n, value = struct.unpack(order + "HHI4s", entries[12 * i : 12 * i + 12])
        if kind in _TYPES:
            form = f"{order}{n}{_TYPES[kind]}"
            size = struct.calcsize(form)
            tags[tag] = struct.unpack(form, value[:size] if size <= 4 else read(struct.unpack(order + "I", value)[0], size))
    return order, tags


def describe(read: Callable[[int, int], bytes]) -> dict:
    """Grid, CRS and layout of a raster; ``read(offset, size)`` fetches a part of its file."""
    try:
        order, tags = _tags(read)
        one = lambda tag, default=None: tags.get(tag, (default,))[0]
        tiled = TILES in tags
        keys = tags[GEO_KEYS]
        epsg = next((value for key, place, _, value in zip(*[iter(keys[4:])] * 4) if key == _EPSG_KEY and place == 0), None)
        (dx, dy, *_), (i, j, _, x, y, *_) = tags[SCALE], tags[TIE_POINT]
        nodata = tags[NODATA][0].rstrip(b"\0 ").decode("ascii") if NODATA in tags else ""
        found = {
            "epsg": epsg, "x0": x - i * dx, "y0": y + j * dy, "res": dx, "width": one(WIDTH), "height": one(HEIGHT), "nodata": float(nodata) if nodata else None,
            "band_count": one(BANDS, 1), "order": order, "bits": one(BITS), "deflate": one(COMPRESSION, 1) in _DEFLATE, "differenced": one(PREDICTOR, 1) == 2,
            "part_width": one(TILE_WIDTH) if tiled else one(WIDTH), "part_height": one(TILE_HEIGHT) if tiled else min(one(STRIP_ROWS, one(HEIGHT)), one(HEIGHT)),
            "offsets": list(tags[TILES if tiled else STRIPS]), "sizes": list(tags[TILE_BYTES if tiled else STRIP_BYTES]),
        }
    except (KeyError, IndexError, TypeError, struct.error) as missing:
        raise ValueError("incomplete description") from missing
    if epsg is None:
        raise ValueError("no projected CRS")
    if dx != dy:
        raise ValueError("pixels aren't square")
    if found["band_count"] != 1 or found["bits"] not in (8, 16) or one(FORMAT, 1) != 1:
        raise ValueError("not one band of unsigned 8- or 16-bit samples")
    if one(COMPRESSION, 1) not in (1, *_DEFLATE) or one(PREDICTOR, 1) not in (1, 2):
        raise ValueError("unknown compression")
    if len(found["offsets"]) != math.ceil(found["width"] / found["part_width"]) * math.ceil(found["height"] / found["part_height"]):
        raise ValueError("parts are missing")
    return found


def read_rows(raster: dict, read: Callable[[int, int], bytes], first: int, last: int) -> np.ndarray:
    """Samples of the rows from ``first`` up to ``last``; only the parts with these rows are read."""
    width, wide, high = raster["width"], raster["part_width"], raster["part_height"]
    across = math.ceil(width / wide)
    top = first // high
    out = np.zeros(((math.ceil(last / high) - top) * high, across * wide), np.int32)
    kind = np.dtype(f"{raster['order']}u{raster['bits'] // 8}")
    for part in range(top * across, math.ceil(last / high) * across):
        data = read(raster["offsets"][part], raster["sizes"][part])
        cells = np.frombuffer(zlib.decompress(data) if raster["deflate"] else data, kind)
        rows = cells[: len(cells) // wide * wide].reshape(-1, wide)  # the last strip may be shorter
        if raster["differenced"]:
            rows = np.cumsum(rows, axis=1, dtype=kind.newbyteorder("="))
        y, x = (part // across - top) * high, part % across * wide
        if y + len(rows) + top * high < min(last, (part // across + 1) * high):
            raise ValueError("a part is too short")
        out[y : y + len(rows), x : x + wide] = rows
    return out[first - top * high : last - top * high, :width]


def encode(samples: np.ndarray, x0: float, y0: float, res: float, epsg: int, nodata: float | None = None, tile: int | None = None, deflate: bool = True) -> bytes:
    """A GeoTIFF of unsigned 16-bit ``samples`` in tiles of side ``tile``, or in strips of 64 rows."""
    height, width = samples.shape
    if tile:
        padded = np.pad(samples, ((0, -height % tile), (0, -width % tile)))
        parts = [padded[y : y + tile, x : x + tile] for y in range(0, height, tile) for x in range(0, width, tile)]
    else:
        parts = [samples[y : y + 64] for y in range(0, height, 64)]
    parts = [np.ascontiguousarray(p, "<u2") for p in parts]
    if deflate:
        data = [zlib.compress(np.diff(p, axis=1, prepend=p.dtype.type(0)).astype("<u2").tobytes()) for p in parts]
    else:
        data = [p.tobytes() for p in parts]
    sizes = [len(d) for d in data]
    layout = {TILE_WIDTH: ("H", [tile]), TILE_HEIGHT: ("H", [tile]), TILES: ("I", sizes), TILE_BYTES: ("I", sizes)} if tile else {STRIPS: ("I", sizes), STRIP_ROWS: ("I", [64]), STRIP_BYTES: ("I", sizes)}
    tags = layout | {
        WIDTH: ("I", [width]), HEIGHT: ("I", [height]), BITS: ("H", [16]), COMPRESSION: ("H", [8 if deflate else 1]), 262: ("H", [1]), BANDS: ("H", [1]), PREDICTOR: ("H", [2 if deflate else 1]),
        FORMAT: ("H", [1]), SCALE: ("d", [res, res, 0]), TIE_POINT: ("d", [0, 0, 0, x0, y0, 0]), GEO_KEYS: ("H", [1, 1, 0, 3, 1024, 0, 1, 1, 1025, 0, 1, 1, _EPSG_KEY, 0, 1, epsg]),
    }
    if nodata is not None:
        tags[NODATA] = ("s", [repr(nodata).encode() + b"\0"])
    codes = {letter: code for code, letter in _TYPES.items()}
    start = 8 + 2 + 12 * len(tags) + 4
    pack = lambda letter, values: values[0] if letter == "s" else struct.pack(f"<{len(values)}{letter}", *values)
    first_part = start + sum(len(v) + len(v) % 2 for v in (pack(*x) for x in tags.values()) if len(v) > 4)
    tags[TILES if tile else STRIPS] = ("I", (first_part + np.cumsum([0, *sizes[:-1]])).tolist())
    entries, more = b"", b""
    for tag, (letter, values) in sorted(tags.items()):
        value = pack(letter, values)
        entries += struct.pack("<HHI", tag, codes[letter], len(value) if letter == "s" else len(values))
        entries += value.ljust(4, b"\0") if len(value) <= 4 else struct.pack("<I", start + len(more))
        more += value + b"\0" * (len(value) % 2) if len(value) > 4 else b""
    return struct.pack("<2sHIH", b"II", 42, 8, len(tags)) + entries + b"\0" * 4 + more + b"".join(data)
