"""Message codecs: keyed JSON messages, schema-id framing, attribute
envelopes and JSON contract validation.

All work on batch and streaming DataFrames alike and use built-in
expressions only; malformed input becomes NULL fields or a rejected flag,
never a failed task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaystone.functions.numeric import text_to_int
from quaystone.functions.time import TEXT_TIME, parse_time


def _col(c: Column | str) -> Column:
    return F.col(f"`{c}`") if isinstance(c, str) else c


# --- keyed JSON messages ---------------------------------------------------------

def encode_json_messages(df: DataFrame, key: str | None, fields: Sequence[str] | None = None,
                         topic: str | None = None) -> DataFrame:
    """Rows -> ``key binary, value binary`` (plus ``topic``).

    The value is a JSON object of the non-NULL fields; the key is the UTF-8
    text of ``key`` (NULL when it is NULL, or no key at all).
    """
    fields = list(fields or df.columns)
    value = F.to_json(F.struct(*[_col(f) for f in fields])).cast("binary")
    key_col = _col(key).cast("string").cast("binary") if key else F.lit(None).cast("binary")
    cols = [key_col.alias("key"), value.alias("value")]
    if topic is not None:
        cols.insert(0, F.lit(topic).alias("topic"))
    return df.select(*cols)


def json_fields(value: Column, schema: T.StructType) -> Column:
    """Bytes or text -> struct of ``schema``, permissive.

    Unknown properties are ignored; a missing, NULL or mistyped property is
    NULL on its own.  Input that is not exactly one JSON document gives NULL
    (see ``_closed_array``).
    """
    text = value.cast("string")
    element = T.StructType([*schema.fields, T.StructField(_SEAL, T.StringType())])
    sealed = F.concat(F.lit(f'{{"{_SEAL}":"'), _seal(text), F.lit('"}'))
    parsed = F.from_json(_closed_array(text, sealed), T.ArrayType(element), {
        "mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    whole = (F.size(parsed) == 2) & (F.get(parsed, F.lit(1))[_SEAL] == _seal(text))
    return F.when(whole, F.struct(*[F.get(parsed, F.lit(0))[f.name].alias(f.name) for f in schema.fields]))


# The property that marks the element after a document.
_SEAL = "_end_of_document"


def _seal(text: Column) -> Column:
    """A value that a text cannot contain: a hash of the text itself."""
    return F.sha2(text, 256)


def _closed_array(text: Column, seal: Column) -> Column:
    """An array of the document ``text`` and a seal.

    A parser stops at the end of the first document and passes over what follows.
    Within this array, text after the document either breaks it, adds elements or
    closes it before the seal."""
    return F.concat(F.lit("["), text, F.lit(","), seal, F.lit("]"))


def is_json_object(text: Column) -> Column:
    """Whether the text is one JSON object and nothing else but white space."""
    documents = F.try_parse_json(_closed_array(text, F.concat(F.lit('"'), _seal(text), F.lit('"'))))
    return F.coalesce(
        F.schema_of_variant(F.try_variant_get(documents, "$[0]", "variant")).startswith("OBJECT")
        & (F.try_variant_get(documents, "$[1]", "string") == _seal(text))
        & F.try_variant_get(documents, "$[2]", "variant").isNull(), F.lit(False))


def decode_json_messages(df: DataFrame, schema: T.StructType, value: str = "value",
                         keep: Sequence[str] = ()) -> DataFrame:
    """Parse each message value against ``schema`` into top-level columns,
    keeping the ``keep`` columns in front."""
    parsed = json_fields(_col(value), schema).alias("_m")
    return df.select(*[_col(k) for k in keep], parsed).select(
        *keep, *[F.col("_m").getField(f.name).alias(f.name) for f in schema.fields])


# --- schema-id framing -------------------------------------------------------------

def is_framed(value: Column | str) -> Column:
    """A framed value has at least 5 bytes and starts with a zero byte."""
    v = _col(value)
    return (F.octet_length(v) >= 5) & (F.hex(F.substring(v, 1, 1)) == F.lit("00"))


def frame_schema_id(value: Column | str) -> Column:
    """The 4-byte big-endian schema id of a framed value, else NULL."""
    v = _col(value)
    return F.when(is_framed(v), F.conv(F.hex(F.substring(v, 2, 4)), 16, 10).cast("bigint"))


def frame_payload(value: Column | str) -> Column:
    """A framed value without its 5-byte header; other values unchanged."""
    v = _col(value)
    return F.when(is_framed(v), F.substring(v, 6, 2147483647)).otherwise(v)


def add_schema_header(payload: Column | str, schema_id: Column | int) -> Column:
    """Zero byte + 4-byte big-endian schema id + payload."""
    sid = schema_id if isinstance(schema_id, Column) else F.lit(schema_id)
    header = F.unhex(F.concat(F.lit("00"), F.lpad(F.hex(sid.cast("bigint")), 8, "0")))
    return F.concat(header, _col(payload))


def strip_schema_header(df: DataFrame, value: str = "value",
                        keep: Sequence[str] = ()) -> DataFrame:
    """Split framed values into ``schema_id`` and ``payload``; unframed
    values pass as the payload with a NULL schema id."""
    return df.select(*[_col(k) for k in keep], frame_schema_id(value).alias("schema_id"),
                     frame_payload(value).alias("payload"))


# --- attribute envelopes ---------------------------------------------------------------

def render_payload(fields: Mapping[str, Column]) -> Column:
    """All fields as ``{name -> value, ...}`` text bytes (not JSON), a NULL
    value printed as ``null``: the text form of a map, built by plain
    concatenation."""
    pairs = [F.concat(F.lit(f"{name} -> "), F.coalesce(c.cast("string"), F.lit("null")))
             for name, c in fields.items()]
    return F.concat(F.lit("{"), F.concat_ws(", ", *pairs), F.lit("}")).cast("binary")


def encode_envelope(key: Column, event_time: Column, fields: Mapping[str, Column]) -> list[Column]:
    """Envelope columns ``key, data, event_timestamp, attributes``.

    ``fields`` maps attribute names to their text; each attribute is a
    one-element array of the text's UTF-8 bytes (an array holding NULL for a
    NULL value).  Every value is text first, so the map has one type under
    ANSI mode.
    """
    attrs = []
    for name, c in fields.items():
        attrs += [F.lit(name), F.array(c.cast("string").cast("binary"))]
    return [key.cast("string").cast("binary").alias("key"),
            render_payload(fields).alias("data"),
            event_time.alias("event_timestamp"),
            F.create_map(*attrs).alias("attributes")]


def attribute_text(name: str, attributes: str = "attributes") -> Column:
    """First value of attribute ``name`` as UTF-8 text; NULL when the
    attribute is missing, empty or holds NULL."""
    return F.get(F.try_element_at(_col(attributes), F.lit(name)), 0).cast("string")


def decode_envelope(df: DataFrame, fields: Sequence[tuple[str, str, str]],
                    attributes: str = "attributes") -> DataFrame:
    """Envelope -> typed columns.

    ``fields`` lists ``(column, attribute, kind)`` with kind ``string``,
    ``int`` (number text truncated toward zero), ``float`` or ``timestamp``
    (``yyyy-MM-dd HH:mm:ss``).  Bad text is NULL; nothing is filtered.
    """
    cols = []
    for column, attribute, kind in fields:
        text = attribute_text(attribute, attributes)
        if kind == "int":
            val = text_to_int(text)
        elif kind == "float":
            val = F.trim(text).try_cast("float")
        elif kind == "timestamp":
            val = parse_time(text, TEXT_TIME)
        else:
            val = text
        cols.append(val.alias(column))
    return df.select(*cols)


# --- JSON contract validation -----------------------------------------------------------

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _type_ok(type_name: Column, kind: str) -> Column:
    ok = (type_name == "STRING") if kind == "string" else type_name.rlike(_NUMBER_TYPES)
    return F.coalesce(ok, F.lit(False))


def _reason(is_object: Column, keys: Column, types: Mapping[str, Column],
            contract: Mapping[str, str]) -> Column:
    allowed = F.array(*[F.lit(k) for k in contract])
    unknown = F.array_except(keys, allowed)
    bad = [F.when(F.array_contains(keys, F.lit(prop)) & ~_type_ok(types[prop], kind), F.lit(prop))
           for prop, kind in contract.items()]
    wrong = F.array_compact(F.array(*bad))
    return (F.when(~is_object | keys.isNull(), F.lit("not a JSON object"))
            .when(F.size(unknown) > 0,
                  F.concat(F.lit("unknown properties: "), F.array_join(F.array_sort(unknown), ",")))
            .when(F.size(wrong) > 0, F.concat(F.lit("wrong type: "), F.array_join(wrong, ","))))


def contract_violation(text: Column, contract: Mapping[str, str]) -> Column:
    """Reason text a JSON document breaks ``contract``, NULL when it meets it.

    ``contract`` maps each allowed property to ``string`` or ``number``; no
    property is required.  A document that is not a JSON object, has an
    unknown property, or has a property of another type (NULL included) is
    rejected.  For many rows prefer ``with_contract_check``, which parses
    each document once.
    """
    parsed = F.try_parse_json(text)
    is_object = is_json_object(text)
    types = {p: F.schema_of_variant(F.try_variant_get(parsed, f"$['{p}']", "variant"))
             for p in contract}
    return _reason(is_object, F.json_object_keys(text), types, contract)


def with_contract_check(df: DataFrame, text: Column, contracts: Mapping[str, Mapping[str, str]],
                        selector: Column | None = None, out: str = "reason") -> DataFrame:
    """Add ``out``: why each row's JSON document breaks its contract, NULL
    when it meets it (rules as in ``contract_violation``).

    ``contracts`` names one contract per kind of document and ``selector``
    gives each row's kind (with one contract it may be omitted; rows of no
    known kind are rejected).  Each document is parsed once: the parse, the
    key list and the property types are separate projections, so no branch
    of the reason re-parses the text.
    """
    props = sorted({p for c in contracts.values() for p in c})
    staged = df.withColumn("_jv", F.try_parse_json(text)).withColumn(
        "_jk", F.json_object_keys(text))
    typed = staged.select(
        "*", is_json_object(text).alias("_jo"),
        *[F.schema_of_variant(F.try_variant_get("_jv", f"$['{p}']", "variant")).alias(f"_jt_{i}")
          for i, p in enumerate(props)])
    types = {p: F.col(f"_jt_{i}") for i, p in enumerate(props)}
    reasons = {name: _reason(F.col("_jo"), F.col("_jk"), types, c) for name, c in contracts.items()}
    if selector is None and len(contracts) == 1:
        reason = next(iter(reasons.values()))
    else:
        reason = None
        for name, r in reasons.items():
            reason = F.when(selector == name, r) if reason is None else reason.when(selector == name, r)
        reason = reason.otherwise(F.lit("no contract"))
    return typed.withColumn(out, reason).drop("_jv", "_jk", "_jo",
                                              *[f"_jt_{i}" for i in range(len(props))])
