"""Binary and address codecs as column expressions.

Device events travel as 8 bytes: a little-endian signed int32 source address, then a
little-endian int32 event type ordinal. Decoding reverses each 4-byte half, reads it as
hex and restores the sign; encoding does the reverse, all inside Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event types by ordinal, 0 to 6.
EVENT_TYPES = ["a", "b", "c", "d", "e", "f", "g"]


def le_int32(binary: Column, offset: int) -> Column:
    """Signed little-endian int32 at 1-based byte ``offset`` of a binary value."""
    word = F.substring(binary, offset, 4)
    be_hex = F.concat(
        F.hex(F.substring(word, 4, 1)),
        F.hex(F.substring(word, 3, 1)),
        F.hex(F.substring(word, 2, 1)),
        F.hex(F.substring(word, 1, 1)),
    )
    unsigned = F.conv(be_hex, 16, 10).cast("long")
    return F.when(unsigned >= F.lit(2**31), unsigned - F.lit(2**32)).otherwise(unsigned).cast("int")


def le_int32_bytes(value: Column) -> Column:
    """Four little-endian two's-complement bytes of an int32."""
    unsigned = F.when(value < 0, value.cast("long") + F.lit(2**32)).otherwise(value.cast("long"))
    be_hex = F.lpad(F.hex(unsigned), 8, "0")
    le_hex = F.concat(
        F.substring(be_hex, 7, 2), F.substring(be_hex, 5, 2), F.substring(be_hex, 3, 2), F.substring(be_hex, 1, 2)
    )
    return F.unhex(le_hex)


def event_type_letter(ordinal: Column) -> Column:
    return F.element_at(F.array(*[F.lit(t) for t in EVENT_TYPES]), ordinal + 1)


def event_type_ordinal(letter: Column) -> Column:
    return F.array_position(F.array(*[F.lit(t) for t in EVENT_TYPES]), letter).cast("int") - 1


def ipv4_text(address: Column) -> Column:
    """Dotted text of an int32 address: its four bytes, most significant first."""
    u = F.when(address < 0, address.cast("long") + F.lit(2**32)).otherwise(address.cast("long"))
    return F.concat_ws(
        ".",
        *[F.shiftrightunsigned(u, shift).bitwiseAND(F.lit(255)).cast("string") for shift in (24, 16, 8, 0)],
    )
