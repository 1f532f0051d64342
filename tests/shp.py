"""Write minimal shapefile layers (.shp, .dbf, .cpg) for tests.

Shapes are ``None`` (null shape), ``(x, y)`` points or polygons given as a
list of rings (closed vertex lists); fields are dBase ``(name, kind,
length, decimals)`` with kinds ``C`` (text) and ``N`` (number).
"""

from __future__ import annotations

import struct


def _ring_area(ring) -> float:
    return sum(x0 * y1 - x1 * y0 for (x0, y0), (x1, y1) in zip(ring, ring[1:])) / 2.0


def orient(parts):
    """Polygon parts with outer rings clockwise and holes counter-clockwise, as the format wants."""
    out = []
    for part in parts:
        rings = []
        for k, ring in enumerate(part):
            area = _ring_area(ring)
            if (k == 0 and area > 0) or (k > 0 and area < 0):
                ring = ring[::-1]
            rings.append(ring)
        out.append(rings)
    return out


def _shape_bytes(shape, shape_type: int) -> bytes:
    if shape is None:
        return struct.pack("<i", 0)
    if shape_type == 1:
        return struct.pack("<i2d", 1, *shape)
    rings = [r for part in shape for r in part]
    pts = [p for r in rings for p in r]
    xs, ys = [p[0] for p in pts], [p[1] for p in pts]
    starts, n = [], 0
    for r in rings:
        starts.append(n)
        n += len(r)
    body = struct.pack("<i4d2i", 5, min(xs), min(ys), max(xs), max(ys), len(rings), len(pts))
    body += struct.pack(f"<{len(starts)}i", *starts)
    body += struct.pack(f"<{2 * len(pts)}d", *[c for p in pts for c in p])
    return body


def _field_bytes(value, kind: str, length: int, decimals: int, encoding: str) -> bytes:
    if value is None:
        return b" " * length
    if kind == "C":
        raw = str(value).encode(encoding)[:length]
        return raw + b" " * (length - len(raw))
    text = (repr(float(value)) if decimals else str(int(value))).encode("ascii")
    assert len(text) <= length, value
    return b" " * (length - len(text)) + text


def write_layer(folder: str, name: str, shape_type: int, fields, records, encoding: str = "utf-8") -> None:
    """Write ``name``.shp/.dbf/.cpg under ``folder``; ``records`` are (shape, [values])."""
    bodies = [_shape_bytes(shape, shape_type) for shape, _ in records]
    content = b"".join(struct.pack(">2i", i + 1, len(b) // 2) + b for i, b in enumerate(bodies))
    header = struct.pack(">7i", 9994, 0, 0, 0, 0, 0, (100 + len(content)) // 2)
    header += struct.pack("<2i8d", 1000, shape_type, 0, 0, 0, 0, 0, 0, 0, 0)
    with open(f"{folder}/{name}.shp", "wb") as f:
        f.write(header + content)
    record_len = 1 + sum(f[2] for f in fields)
    parts = [struct.pack("<B3BIHH20x", 3, 120, 1, 1, len(records), 32 + 32 * len(fields) + 1, record_len)]
    for fname, kind, length, decimals in fields:
        parts.append(fname.encode("ascii").ljust(11, b"\0") + kind.encode("ascii") + b"\0" * 4 + bytes([length, decimals]) + b"\0" * 14)
    parts.append(b"\r")
    for _, values in records:
        parts.append(b" " + b"".join(_field_bytes(v, *f[1:], encoding) for v, f in zip(values, fields)))
    parts.append(b"\x1a")
    with open(f"{folder}/{name}.dbf", "wb") as f:
        f.write(b"".join(parts))
    with open(f"{folder}/{name}.cpg", "w") as f:
        f.write(encoding.upper())
