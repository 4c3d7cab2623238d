"""Avro values for flat records.

Spark's ``to_avro`` / ``from_avro`` are used when the Avro data source is on
the classpath.  Without it, the same single-datum binary encoding (no
container header) is produced by an Arrow-batched pandas UDF for flat
records of int, long, float, double, boolean and string fields, none
nullable, as the change-feed record requires.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_AVRO_TYPES = {T.IntegerType: "int", T.LongType: "long", T.FloatType: "float",
               T.DoubleType: "double", T.BooleanType: "boolean", T.StringType: "string"}


def avro_schema(schema: T.StructType, name: str = "record") -> str:
    """Avro record schema (JSON text) of a flat StructType, fields not null."""
    fields = []
    for f in schema.fields:
        avro_type = _AVRO_TYPES.get(type(f.dataType))
        if avro_type is None:
            raise TypeError(f"field {f.name}: {f.dataType} is not a flat Avro type")
        fields.append({"name": f.name, "type": avro_type})
    return json.dumps({"type": "record", "name": name, "fields": fields})


_native: dict[int, bool] = {}


def native_avro_available(spark: SparkSession) -> bool:
    """Whether Spark's Avro functions can run in this session (probed once)."""
    key = id(spark.sparkContext)
    if key not in _native:
        try:
            from pyspark.sql.avro.functions import to_avro
            spark.range(1).select(to_avro(F.struct(F.lit(1).alias("a")))).collect()
            _native[key] = True
        except Exception:
            _native[key] = False
    return _native[key]


# --- the binary encoding ------------------------------------------------------------

def _codec(kinds: list[str]):
    """Row encoder and decoder for one record layout.

    Built inside a function so the pandas UDFs carry them by value: Python
    workers need nothing but the standard library.
    """
    import struct

    def varint(n: int) -> bytes:
        z = ((n << 1) ^ (n >> 63)) & ((1 << 64) - 1)
        out = bytearray()
        while z >= 0x80:
            out.append((z & 0x7F) | 0x80)
            z >>= 7
        out.append(z)
        return bytes(out)

    def encode_value(kind: str, v) -> bytes:
        if kind in ("int", "long"):
            return varint(int(v))
        if kind == "string":
            b = str(v).encode("utf-8")
            return varint(len(b)) + b
        if kind == "float":
            return struct.pack("<f", float(v))
        if kind == "double":
            return struct.pack("<d", float(v))
        return b"\x01" if v else b"\x00"

    def read_varint(buf: bytes, pos: int) -> tuple[int, int]:
        shift = result = 0
        while True:
            if pos >= len(buf) or shift > 63:
                raise ValueError("truncated varint")
            b = buf[pos]
            pos += 1
            result |= (b & 0x7F) << shift
            if b < 0x80:
                return (result >> 1) ^ -(result & 1), pos
            shift += 7

    def decode_value(kind: str, buf: bytes, pos: int):
        if kind in ("int", "long"):
            v, pos = read_varint(buf, pos)
            if kind == "int" and not -(1 << 31) <= v < (1 << 31):
                raise ValueError("int out of range")
            return v, pos
        if kind == "string":
            n, pos = read_varint(buf, pos)
            if n < 0 or pos + n > len(buf):
                raise ValueError("truncated string")
            return buf[pos:pos + n].decode("utf-8"), pos + n
        if kind in ("float", "double"):
            size = 4 if kind == "float" else 8
            if pos + size > len(buf):
                raise ValueError("truncated number")
            fmt = "<f" if kind == "float" else "<d"
            return struct.unpack(fmt, buf[pos:pos + size])[0], pos + size
        if pos >= len(buf) or buf[pos] > 1:
            raise ValueError("bad boolean")
        return bool(buf[pos]), pos + 1

    def encode_row(row) -> bytes:
        return b"".join(encode_value(k, v) for k, v in zip(kinds, row))

    def decode_row(buf):
        """The record's values, or None when ``buf`` is not exactly one."""
        if buf is None:
            return None
        buf, pos, rec = bytes(buf), 0, []
        try:
            for k in kinds:
                v, pos = decode_value(k, buf, pos)
                rec.append(v)
        except (ValueError, UnicodeDecodeError, struct.error):
            return None
        return rec if pos == len(buf) else None

    return encode_row, decode_row


def _kinds(schema: T.StructType) -> list[str]:
    return [_AVRO_TYPES[type(f.dataType)] for f in schema.fields]


def to_avro_value(record: Column, schema: T.StructType) -> Column:
    """Avro binary of a struct column whose fields follow ``schema``."""
    spark = SparkSession.getActiveSession()
    if spark is not None and native_avro_available(spark):
        from pyspark.sql.avro.functions import to_avro
        return to_avro(record, avro_schema(schema))
    encode_row, _ = _codec(_kinds(schema))
    names = [f.name for f in schema.fields]

    @F.pandas_udf(T.BinaryType())
    def encode(batch: pd.DataFrame) -> pd.Series:
        columns = [batch[n].tolist() for n in names]
        return pd.Series([encode_row(row) for row in zip(*columns)], dtype=object)

    return encode(record)


def from_avro_value(value: Column, schema: T.StructType) -> Column:
    """Struct of ``schema`` from Avro binary; NULL when a value does not
    decode exactly (truncated, trailing bytes, bad text)."""
    spark = SparkSession.getActiveSession()
    if spark is not None and native_avro_available(spark):
        from pyspark.sql.avro.functions import from_avro
        return from_avro(value, avro_schema(schema), {"mode": "PERMISSIVE"})
    kinds = _kinds(schema)
    _, decode_row = _codec(kinds)
    names = [f.name for f in schema.fields]
    integral = [n for n, k in zip(names, kinds) if k in ("int", "long")]
    out_schema = T.StructType(list(schema.fields) + [T.StructField("_ok", T.BooleanType())])

    @F.pandas_udf(out_schema)
    def decode(values: pd.Series) -> pd.DataFrame:
        rows = []
        for buf in values.tolist():
            rec = decode_row(buf)
            rows.append([None] * len(names) + [False] if rec is None else rec + [True])
        frame = pd.DataFrame(rows, columns=names + ["_ok"])
        for n in integral:
            frame[n] = frame[n].astype("Int64")
        return frame

    decoded = decode(value)
    return F.when(decoded.getField("_ok"),
                  F.struct(*[decoded.getField(n).alias(n) for n in names]))


def encode_avro_messages(df: DataFrame, key: Column, schema: T.StructType) -> DataFrame:
    """Rows -> ``key binary, value binary`` with Avro values of ``schema``."""
    record = F.struct(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])
    return df.select(key.cast("string").cast("binary").alias("key"),
                     to_avro_value(record, schema).alias("value"))


def decode_avro_messages(df: DataFrame, schema: T.StructType, value: str = "value",
                         keep: tuple[str, ...] = ()) -> DataFrame:
    """Avro values -> typed columns plus ``_decoded`` (False for rejects)."""
    rec = from_avro_value(F.col(value), schema)
    return df.select(*keep, rec.alias("_rec")).select(
        *keep, *[F.col("_rec").getField(f.name).alias(f.name) for f in schema.fields],
        F.col("_rec").isNotNull().alias("_decoded"))
