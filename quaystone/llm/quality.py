"""Quality rules for documents: fixed limits, then a learned decision list.

Fixed limits reject texts that are too short or repeat themselves too much.
What they pass is judged by rules learned from labelled documents.  Rules are
grown one at a time: each is a conjunction of thresholds on text statistics
that picks out poor documents, pruned on labels it was not grown on, and each
next rule is learned from what the earlier ones left.  The result is a short
ordered list that people can read and Spark evaluates as a ``CASE`` expression.
"""

from __future__ import annotations

import warnings
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.llm.tables import ROW, materialize, number_rows, read_table, without_ids

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
WINDOW_WORDS = 3
SYMBOLS = b"#*$%&|<>"

# Labelled documents used for fitting, those with the smallest hashed ids.
MAX_LABELLED = 50_000

# Share of labels that may be wrong.
LABEL_NOISE = 0.02

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks"]
_CONTINUATION = bytes(range(0x80, 0xC0))  # every UTF-8 byte that does not begin a character
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_MARKS = b"!?"


def text_counts(text: bytes | None) -> tuple[int, ...]:
    """The counts named in ``COUNTS`` for one UTF-8 text.

    Words are split at ASCII white space.  A duplicate line equals an earlier
    line and has a word; repeated words lie in a three-word window that occurs
    twice or more, its first occurrence included.
    """
    text = text or b""
    words = text.split()
    joined, line, size, repeated = b"".join(words), b" ".join(words), len(words), 0
    ends = np.cumsum([len(w) + 1 for w in words], dtype=np.int64) - 1
    # A very long text has millions of words, so only its windows are held as objects.
    del words
    starts = np.r_[0, ends + 1]
    windows = [line[a:b] for a, b in zip(array("q", starts.tobytes()),
                                         array("q", ends[WINDOW_WORDS - 1:].tobytes()))]
    if len(set(windows)) < len(windows):
        first: dict[bytes, int] = {}
        covered = np.zeros(size, bool)
        for i, window in enumerate(windows):
            if (j := first.setdefault(window, i)) != i:
                covered[i:i + WINDOW_WORDS] = covered[j:j + WINDOW_WORDS] = True
        repeated = int(covered.sum())
    del windows
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (size, len(joined.translate(None, _CONTINUATION)),
            len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated,
            len(joined) - len(joined.translate(None, _UPPER)),
            len(joined) - len(joined.translate(None, _MARKS)))


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    row_col: str | None = None) -> DataFrame:
    """``doc_id`` and the ``COUNTS`` of every whole text; NULL counts as empty.
    Row numbers in ``row_col`` are carried along."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_counts(t.as_py()) for t in batch.column(0)],
                            np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *(pa.array(c) for c in rows.T.copy())], names)

    numbers = [row_col] if row_col else []
    names = ["doc_id", *numbers, *COUNTS]
    rows = docs.select(F.col(text_col).cast("binary").alias("text"),
                       F.col(id_col).cast("long").alias("doc_id"), *numbers)
    return rows.mapInArrow(counted, ", ".join(f"{c} long" for c in names))


def base_failed() -> Column:
    """Whether the fixed limits reject a document, given its statistics."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def shares() -> dict[str, Column]:
    """The statistics that rules may use: counts in proportion to the text."""
    per = lambda count, of: F.coalesce(F.try_divide(F.col(count), F.col(of)), F.lit(0.0))
    return {"word_length": per("word_chars", "n_words"), "symbols": per("n_symbols", "n_words"),
            "repeats": per("n_repeat_words", "n_words"), "dup_lines": per("n_dup_lines", "n_words"),
            "upper": per("n_upper", "word_chars"), "marks": per("n_marks", "n_words")}


@dataclass(frozen=True)
class Test:
    """One threshold on a statistic."""
    name: str
    above: bool
    limit: float

    def holds(self, columns: dict[str, np.ndarray]) -> np.ndarray:
        return columns[self.name] > self.limit if self.above else columns[self.name] <= self.limit

    def condition(self) -> Column:
        value = shares()[self.name]
        return value > self.limit if self.above else value <= self.limit

    def __str__(self) -> str:
        return f"{self.name} {'>' if self.above else '<='} {self.limit:.4g}"


def _matches(rule: list[Test], columns: dict[str, np.ndarray], size: int) -> np.ndarray:
    hit = np.ones(size, bool)
    for test in rule:
        hit &= test.holds(columns)
    return hit


def _by_chance(good: int, matched: int, noise: float) -> bool:
    """Whether ``good`` of ``matched`` poor texts may just be labelled wrongly, if a
    share ``noise`` of all labels is: a smaller number has a chance of less than 95 %."""
    chance = lambda k: exp(lgamma(matched + 1) - lgamma(k + 1) - lgamma(matched - k + 1)
                           + k * log(noise) + (matched - k) * log(1 - noise))
    return sum(map(chance, range(good))) < 0.95


def _grow(columns: dict[str, np.ndarray], poor: np.ndarray, cuts: int) -> list[Test]:
    """Add the test with the best information gain until no good text matches."""
    rule: list[Test] = []
    hit = np.ones(len(poor), bool)
    while (hit & ~poor).any() and len(rule) < 4:
        best, gain = None, 0.0
        before = np.log2(poor[hit].mean()) if poor[hit].any() else 0.0
        for name, values in columns.items():
            for limit in np.unique(np.quantile(values[hit], np.linspace(0, 1, cuts))):
                for above in (True, False):
                    test = Test(name, above, float(limit))
                    found = hit & test.holds(columns)
                    p = int((found & poor).sum())
                    if p and p * (np.log2(p / found.sum()) - before) > gain:
                        best, gain = test, p * (np.log2(p / found.sum()) - before)
        if best is None:
            break
        # Put the threshold halfway between the two sides it separates.
        values, held = columns[best.name][hit], best.holds(columns)[hit]
        low, high = (values[~held], values[held]) if best.above else (values[held], values[~held])
        if len(low) and len(high):
            best = Test(best.name, best.above, float(low.max() + high.min()) / 2)
        rule.append(best)
        hit &= best.holds(columns)
    return rule


def _worth(rule: list[Test], columns: dict[str, np.ndarray], poor: np.ndarray) -> float:
    hit = _matches(rule, columns, len(poor))
    good = int((hit & ~poor).sum())
    return (int((hit & poor).sum()) - good) / max(1, int(hit.sum()))


def learn_rules(columns: dict[str, np.ndarray], poor: np.ndarray, noise: float = LABEL_NOISE,
                max_rules: int = 12, cuts: int = 33, seed: int = 7) -> list[list[Test]]:
    """An ordered list of rules that match poor documents.

    Each rule is grown on two thirds of the remaining rows and cut back on the
    other third.  A rule is left out when it matches more good texts there than a
    share ``noise`` of wrong labels explains; learning then goes on without the rows
    it matches.  It ends when a rule finds nothing new.  Fewer than two classes give
    no rules.
    """
    rules: list[list[Test]] = []
    left = np.random.default_rng(seed).permutation(len(poor))
    for _ in range(2 * max_rules):
        if len(rules) == max_rules or not poor[left].any() or poor[left].all():
            break
        grow, prune = left[: 2 * len(left) // 3], left[2 * len(left) // 3:]
        part = lambda rows: {k: v[rows] for k, v in columns.items()}
        rule = _grow(part(grow), poor[grow], cuts)
        held, truth = part(prune), poor[prune]
        while len(rule) > 1 and _worth(rule[:-1], held, truth) >= _worth(rule, held, truth):
            rule = rule[:-1]
        hit = _matches(rule, held, len(prune))
        if not rule or not hit.any():
            break
        if _by_chance(int((hit & ~truth).sum()), int(hit.sum()), noise):
            rules.append(rule)
        left = left[~_matches(rule, part(left), len(left))]
    return rules


def verdict(rules: list[list[Test]]) -> Column:
    """The rules as one ordered conditional: false where a rule matches."""
    kept = None
    for rule in rules:
        condition = rule[0].condition()
        for test in rule[1:]:
            condition &= test.condition()
        kept = F.when(condition, False) if kept is None else kept.when(condition, False)
    return F.lit(True) if kept is None else kept.otherwise(True)


def fit(statistics: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> list[list[Test]]:
    """Rules learned from at most ``max_labelled`` labelled documents that pass the
    fixed limits, as only these are left to judge; ``labels`` has ``doc_id`` and
    ``quality`` (0 is poor).  Warns when labels tell of poor documents but no rule
    finds them."""
    marked = labels.where("quality IS NOT NULL").select(
        F.col("doc_id").alias("_id"), (F.col("quality") == 0).alias("poor"))
    rows = (statistics.where(~base_failed()).join(marked, F.col("doc_id") == F.col("_id"))
            .orderBy(F.xxhash64("_id"), "_id").limit(max_labelled)
            .select("poor", *[c.alias(n) for n, c in shares().items()]).toPandas())
    poor = rows["poor"].to_numpy(bool)
    rules = learn_rules({n: rows[n].to_numpy(float) for n in shares()}, poor)
    if poor.any() and not rules:
        warnings.warn(f"no quality rule found for {poor.sum()} poor documents; the fixed limits alone decide")
    return rules


def judge(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED,
          row_col: str | None = None) -> DataFrame:
    """Statistics and verdict of every document: ``doc_id``, the ``COUNTS``,
    ``base_failed`` and ``kept``.

    NULL, empty and blank texts have no words and fail.  Without usable labels
    the fixed limits alone decide.  Repeated rows are judged alike; columns of
    ``docs`` other than ``row_col`` are ignored.
    """
    statistics = materialize(text_statistics(docs, row_col=row_col))
    rules = fit(statistics, labels, max_labelled)
    return statistics.select("*", base_failed().alias("base_failed"),
                             (~base_failed() & verdict(rules)).alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdicts on the ``documents`` table, learned from ``labels``."""
    judged = judge(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return judged.select("doc_id", *COUNTS[:5], "base_failed", "kept", *COUNTS[5:])


def drop_poor(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that the rules reject."""
    numbered = number_rows(docs)
    poor = judge(numbered, labels, row_col=ROW).where("NOT kept").select(ROW)
    return without_ids(numbered, poor, ROW).drop(ROW)
