"""Secrets in documents: known forms, and strings that only one owner uses.

Fixed patterns find assignments to password-like names, cloud access keys and
long hexadecimal strings.  Other long strings of mixed letters and digits may be
secrets too.  Any of them may be live, or an example value that everyone copies.
How widely a string is owned tells these apart: its hash is counted over the
distinct owners and repositories of the whole corpus.  Strings of the fixed forms
are always reported, with the number of their owners; others only if few own them.
Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaystone.llm.tables import materialize, read_table

# Kinds in the order in which spans at one position are listed.
ASSIGN, ACCESS, HEX, OWNED = "assign", "access", "hex", "owned"

ASSIGN_PATTERN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                  r"""([A-Za-z0-9+/_.=-]+)""")
# Requiring the least length in the pattern finds the same spans as dropping
# shorter matches later, because each match takes a whole run of its characters.
ACCESS_PATTERN = r"AKIA[A-Z0-9]{16,}"
HEX_PATTERN = r"[0-9a-f]{24,}"
MIN_VALUE_CHARS = 6

# Strings that may be secrets of an unknown form: a long run with a digit, a
# small and a capital letter.
OWNED_PATTERN = (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[A-Z0-9+/_-]*[a-z])"
                 r"(?=[a-z0-9+/_-]*[A-Z])[A-Za-z0-9+/_-]{20,}")
# A string held by more owners than this is a copied example.
MAX_OWNERS = 2

MASK = "[secret]"
# Texts with secrets whose spans are sent to every task; more are joined by shuffling.
MAX_BROADCAST_TEXTS = 200_000


# Matches handled together.  Adding one match copies what its block has so far, so
# blocks keep the work in proportion to the matches.
BLOCK = 100

SPANS = "array<struct<start:int,end:int,kind:string,value:string>>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _blocks(items: Column) -> Column:
    """``items`` cut into arrays of ``BLOCK``."""
    return _once(items, lambda all_: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / BLOCK).cast("int")),
        lambda block: F.slice(all_, block * BLOCK + 1, BLOCK)))


def spans(text: Column, pattern: str, kind: str, group: int | None = None) -> Column:
    """All matches of ``pattern`` in order, without overlap, as structs of
    ``start``, ``end`` (code points, end exclusive), ``kind`` and ``value``.

    The text between matches and the matches themselves alternate, so each
    start is the summed length of what comes before it.
    """
    between = F.transform(F.split(text, pattern, -1), F.char_length)
    whole = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.char_length)
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group or 0))
    # The last text has no match after it.
    steps = F.filter(F.arrays_zip(between.alias("gap"), whole.alias("hit"), value.alias("value")),
                     lambda s: s["hit"].isNotNull())

    def add(state: Column, item: Column) -> Column:
        start = state["at"] + item["gap"]
        end = start + item["hit"]
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(F.struct(
            start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"),
            item["value"].alias("value")))).alias("found"))

    def add_block(state: Column, block: Column) -> Column:
        begun = F.struct(state["at"].alias("at"), F.array().cast(SPANS).alias("found"))
        return _once(F.aggregate(block, begun, add), lambda done: F.struct(
            done["at"].alias("at"), F.concat(state["found"], F.array(done["found"])).alias("found")))

    none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("found"))
    return F.when(text.rlike(pattern), F.aggregate(
        _blocks(steps), none, add_block, lambda s: F.flatten(s["found"]))).otherwise(F.array().cast(SPANS))


def known_spans(text: Column) -> Column:
    """Spans of the fixed patterns."""
    return F.concat(
        F.filter(spans(text, ASSIGN_PATTERN, ASSIGN, 2),
                 lambda s: F.char_length(s["value"]) >= MIN_VALUE_CHARS),
        spans(text, ACCESS_PATTERN, ACCESS), spans(text, HEX_PATTERN, HEX))


def in_order(found: Column) -> Column:
    """Spans by start, then kind as listed, as ``kind:start:end``."""
    rank = lambda s: F.array_position(F.array(*map(F.lit, (ASSIGN, ACCESS, HEX, OWNED))), s["kind"])
    ordered = F.array_sort(F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), rank(s).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def text_key(text: Column) -> Column:
    return F.concat_ws("-", F.hex(F.xxhash64(text)), F.octet_length(text).cast("string"))


def _apart(found: DataFrame) -> DataFrame:
    """Rows ``(row, holder, s)``, one per span, without spans of unknown form that
    overlap one of a fixed form.

    Per text, the known span that reaches farthest among those that start no later,
    and the next one to start, decide; so spans are sorted, not compared in pairs.
    """
    each = found.select("row", "holder", F.explode("all").alias("s")).withColumn("known", F.col("s.kind") != OWNED)
    up = Window.partitionBy("row").orderBy("s.start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    down = (Window.partitionBy("row").orderBy(F.col("s.start").desc())
            .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (each.withColumn("reach", F.max(F.when(F.col("known"), F.col("s.end"))).over(up))
            .withColumn("next", F.min(F.when(F.col("known"), F.col("s.start"))).over(down))
            .where("known OR (coalesce(reach <= s.start, true) AND coalesce(next >= s.end, true))")
            .select("row", "holder", "s"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 owner_col: str = "source", repository_col: str | None = None,
                 max_owners: int = MAX_OWNERS) -> DataFrame:
    """``(doc_id, text_key, known, owned)`` for every document: its spans of the
    fixed patterns, and its strings of unknown form held by at most
    ``max_owners`` distinct owners and repositories.  Each span says in ``owners``
    how many hold its value.  Equal texts have the same ``text_key``.

    Without ``repository_col`` owners are counted alone.  A NULL text has no
    spans; a NULL owner counts as one owner.  Documents with a NULL or repeated
    id are fine.  Other columns of ``docs`` are ignored.
    """
    holder = F.struct(F.coalesce(F.col(owner_col).cast("string"), F.lit("")),
                      F.coalesce(F.col(repository_col).cast("string"), F.lit(""))
                      if repository_col else F.lit(""))
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = materialize(docs.select(
        F.col(id_col).alias("doc_id"), text_key(text).alias("text_key"), F.xxhash64(holder).alias("holder"),
        F.concat(known_spans(text), spans(text, OWNED_PATTERN, OWNED)).alias("all"))
        .withColumn("row", F.monotonically_increasing_id()))
    each = _apart(found).withColumn("string", F.xxhash64("s.value"))
    # Each holder counts once before the counts meet.
    owners = (each.select("string", "holder").distinct().groupBy("string")
              .agg(F.count(F.lit(1)).alias("owners")))
    span = F.struct("s.start", "s.end", "s.kind", "s.value", "owners")
    secrets = (each.join(owners, "string").where((F.col("s.kind") != OWNED) | (F.col("owners") <= max_owners))
               .groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("secrets")))
    none = F.array().cast(secrets.schema["secrets"].dataType)
    return (found.select("row", "doc_id", "text_key").join(secrets, "row", "left")
            .withColumn("secrets", F.coalesce("secrets", none))
            .select("doc_id", "text_key", F.filter("secrets", lambda s: s["kind"] != OWNED).alias("known"),
                    F.filter("secrets", lambda s: s["kind"] == OWNED).alias("owned")))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in the ``documents`` table, with ``source`` as the owner.

    ``live`` lists the spans whose value at most ``MAX_OWNERS`` owners hold; the
    others are widely copied examples."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    every = F.concat("known", "owned")
    return found.select("doc_id", count(ASSIGN).alias("n_assign"), count(ACCESS).alias("n_access"),
                        count(HEX).alias("n_hex"), F.sha2(in_order(F.col("known")), 256).alias("base_sha256"),
                        in_order(every).alias("spans"),
                        in_order(F.filter(every, lambda s: s["owners"] <= MAX_OWNERS)).alias("live"))


def masked(text: Column, found: Column, mask: str = MASK) -> Column:
    """``text`` with every span of ``found`` replaced by ``mask``; spans that
    overlap are replaced as one.

    Each block of spans works on its own part of the text, from the end of the
    spans before it to the start of its last one."""
    ordered = F.array_sort(F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))

    def cut_block(state: Column, block: Column) -> Column:
        def cut(part: Column) -> Column:
            def one(done: Column, span: Column) -> Column:
                before = F.concat(F.substring(part, done["at"] - state["at"] + 1, span["start"] - done["at"]), F.lit(mask))
                return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(
                    done["text"], F.when(span["start"] >= done["at"], before).otherwise("")).alias("text"))
            return F.aggregate(block, F.struct(state["at"].alias("at"), F.lit("").alias("text")), one)
        part = F.substring(text, state["at"] + 1, F.element_at(block, -1)["start"] - state["at"])
        return _once(_once(part, cut), lambda done: F.struct(
            done["at"].alias("at"), F.concat(state["text"], done["text"]).alias("text")))

    return F.aggregate(_blocks(ordered), F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), cut_block,
                       lambda s: F.concat(s["text"], F.substring(text, s["at"] + 1, F.char_length(text))))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with all secrets in ``text`` masked and ``n_chars`` brought up to
    date; documents without secrets are unchanged and none is dropped."""
    found = (find_secrets(docs).where("size(known) + size(owned) > 0")
             .select(F.col("text_key").alias("_secret_text"), F.concat("known", "owned").alias("_secrets"))
             .dropDuplicates(["_secret_text"]))
    found = materialize(found)
    if found.count() <= MAX_BROADCAST_TEXTS:
        found = F.broadcast(found)
    changed = docs.join(found, text_key(F.col("text")) == F.col("_secret_text"), "left").withColumn(
        "text", F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(masked(F.col("text"), F.col("_secrets"))))
    return changed.withColumn("n_chars", F.when(F.col("_secrets").isNull(), F.col("n_chars")).otherwise(
        F.char_length("text").cast("long"))).select(*docs.columns)
