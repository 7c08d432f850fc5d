"""A tiny protobuf writer for hand-built telemetry messages in tests."""

from __future__ import annotations

import struct


def varint(v: int) -> bytes:
    v &= (1 << 64) - 1
    out = bytearray()
    while True:
        b = v & 0x7F
        v >>= 7
        if v:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def tag(num: int, wt: int) -> bytes:
    return varint((num << 3) | wt)


def ld(num: int, payload: bytes) -> bytes:
    return tag(num, 2) + varint(len(payload)) + payload


def zz(v: int, bits: int) -> int:
    return (v << 1) ^ (v >> (bits - 1))


def field(name: str = "", *, s: str | None = None, u64: int | None = None, u32: int | None = None,
          s64: int | None = None, b: bool | None = None, d: float | None = None, raw: bytes | None = None,
          children=()) -> bytes:
    out = ld(2, name.encode()) if name else b""
    if s is not None:
        out += ld(5, s.encode())
    if u64 is not None:
        out += tag(8, 0) + varint(u64)
    if u32 is not None:
        out += tag(7, 0) + varint(u32)
    if s64 is not None:
        out += tag(10, 0) + varint(zz(s64, 64))
    if b is not None:
        out += tag(6, 0) + varint(int(b))
    if d is not None:
        out += tag(11, 1) + struct.pack("<d", d)
    if raw is not None:
        out += ld(4, raw)
    for c in children:
        out += ld(15, c)
    return out


def message(node: str | None, path: str, ts_ms: int, fields=(), sub: str | None = "101",
            num_sub: int | None = None) -> bytes:
    out = b""
    if node is not None:
        out += ld(1, node.encode())
    if sub is not None:
        out += ld(3, sub.encode())
    if num_sub is not None:
        out += tag(4, 0) + varint(num_sub)
    out += ld(6, path.encode()) + tag(8, 0) + varint(7) + tag(10, 0) + varint(ts_ms)
    for f in fields:
        out += ld(11, f)
    return out
