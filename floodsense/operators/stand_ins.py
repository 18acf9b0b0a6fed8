"""Stand-ins that hide clients but keep floods and networks recognisable."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodsense.functions import logline as L
from floodsense.operators.parse import with_computed_once

_HEX_DIGITS = "0123456789abcdef"


def _keyed_hash(text: Column, secret: str) -> Column:
    """256 bits in hex that nobody can work out from the text without the secret."""
    inner, outer = (hashlib.sha256(f"{use}:{secret}".encode()).hexdigest() for use in ("inner", "outer"))
    return F.sha2(F.concat(F.lit(outer), F.sha2(F.concat(F.lit(inner), text), 256)), 256)


def _turned(part: Column, bits: Column) -> Column:
    """One part of an address with each bit turned or not, as decided by the bits before it.

    The 255 ways in which the part can begin are numbered like a binary tree, and each
    has its own bit in the 256 of ``bits``.
    """
    turns = F.lit(0)
    for depth in range(8):
        begins = F.shiftright(part, 8 - depth) + (1 << depth)
        digit = F.instr(F.lit(_HEX_DIGITS), F.substring(bits, F.shiftright(begins, 2) + 1, F.lit(1))) - 1
        turn = F.call_function("shiftright", digit, begins.bitwiseAND(3)).bitwiseAND(1)
        turns = turns + turn * (1 << (7 - depth))
    return part.bitwiseXOR(turns)


def with_stand_ins(requests: DataFrame, secret: str, client: str = "ip", name: str = "client") -> DataFrame:
    """requests with ``name``, a stand-in for ``client``; equal clients have equal ones, others different ones.

    An IPv4 address without leading zeros becomes another one, and two addresses share
    exactly as many leading bits as their stand-ins do.  Any other text becomes ``client-``
    and a hash; null stays null.  The secret alone decides the stand-ins.
    """
    ip = F.col(client)
    parts = F.transform(F.split(ip, r"\."), lambda part: part.try_cast("int"))
    address = L.is_dotted_quad(ip) & ~ip.rlike(r"(^|\.)0[0-9]")
    before = [F.substring_index(ip, ".", n) if n else F.lit("") for n in range(4)]
    hashed = with_computed_once(requests, {
        "__parts": F.when(address, parts),
        "__bits": F.when(address, F.array(*[_keyed_hash(F.concat(F.lit("network "), b), secret) for b in before])),
        "__text": F.when(~address, F.concat(F.lit("client-"), _keyed_hash(F.concat(F.lit("text "), ip), secret))),
    })
    turned = F.concat_ws(".", *[_turned(F.get("__parts", F.lit(i)), F.get("__bits", F.lit(i))).cast("string") for i in range(4)])
    return hashed.withColumn(name, F.when(F.col("__parts").isNotNull(), turned).otherwise(F.col("__text"))).drop("__parts", "__bits", "__text")
