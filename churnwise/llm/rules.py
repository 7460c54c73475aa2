"""Quality rules: text statistics and a learned decision list over them.

Sequential covering learns one rule at a time from labelled statistics: it
grows a conjunction of thresholds that singles out bad documents, prunes it
on rows held back, removes what the rule covers and goes on.  The list is
plain data and turns into one ordered Spark conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.text import free_name, map_slices, strings

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHARES = ("mean_word_length", "symbols_per_word", "dup_line_share", "repeat_share", "upper_share", "digit_share",
          "mark_share", "words_per_line")
STATISTICS = ", ".join([f"{c} long" for c in COUNTS] + [f"{c} double" for c in SHARES])

_BLANK = np.frombuffer(b" \t\n\r\x0b\x0c", np.uint8)
_SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
_MARKS = np.array([c for c in range(33, 127) if not chr(c).isalnum()])


def repeated_words(words: list[bytes], span: int = 3) -> int:
    """Words that lie in a ``span``-word window found twice or more in the text."""
    if len(words) <= span:
        return 0
    names = {w: k for k, w in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(names.__getitem__, words), np.int64, len(words))
    windows, kinds = ids[:len(ids) - span + 1], len(names)
    for step in range(1, span):
        # Renumbered after every step, so the numbers never outgrow 64 bits.
        _, windows = np.unique(windows * kinds + ids[step:len(ids) - span + 1 + step], return_inverse=True)
    twice = np.bincount(windows)[windows] > 1
    covered = np.zeros(len(words), bool)
    for step in range(span):
        covered[step:len(words) - span + 1 + step] |= twice
    return int(covered.sum())


def statistics(text: str) -> tuple:
    """The values of ``COUNTS`` and ``SHARES`` for one text."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    lines = [line for line in data.split(b"\n") if line.strip()]
    n, chars = len(words), int(seen.sum() - seen[0x80:0xC0].sum() - seen[_BLANK].sum())
    symbols, dup, repeats = int(seen[_SYMBOLS].sum()), len(lines) - len(set(lines)), repeated_words(words)
    return (n, chars, symbols, dup, repeats, chars / max(n, 1), symbols / max(n, 1), dup / max(len(lines), 1),
            repeats / max(n, 1), seen[65:91].sum() / max(chars, 1), seen[48:58].sum() / max(chars, 1),
            seen[_MARKS].sum() / max(chars, 1), n / max(len(lines), 1))


def with_statistics(docs: DataFrame, name: str = "quality", text: str = "text") -> DataFrame:
    """Add a struct column ``name`` with the text statistics of every row; null counts as empty.

    All other columns pass through unchanged.
    """
    place = docs.columns.index(text)
    kinds = [pa.int64()] * len(COUNTS) + [pa.float64()] * len(SHARES)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [statistics(t) for t in strings(batch.column(place))]
        found = pa.StructArray.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)],
                                           names=list(COUNTS + SHARES))
        return pa.RecordBatch.from_arrays([*batch.columns, found], names=[*batch.schema.names, name])

    schema = docs.select("*", F.lit(None).cast(f"struct<{STATISTICS.replace(' ', ':').replace(',:', ',')}>")
                         .alias(name)).schema
    return map_slices(docs, run, schema)


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, values: np.ndarray) -> np.ndarray:
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


@dataclass(frozen=True)
class RuleList:
    """Ordered rules, each a conjunction; a row that one of them covers is rejected, all others are kept."""

    rules: tuple[tuple[Condition, ...], ...]

    def reason(self, stats: Column) -> Column:
        """Text of the first rule that covers the row of statistics ``stats``, else null."""
        found = F.lit(None).cast("string")
        for rule in reversed(self.rules):
            test = F.lit(True)
            for c in rule:
                value = stats[c.feature].cast("double")
                test = test & (value > c.threshold if c.above else value <= c.threshold)
            found = F.when(test, " and ".join(map(str, rule))).otherwise(found)
        return found


def _covered(rule: list[Condition], x: np.ndarray, names: tuple[str, ...]) -> np.ndarray:
    hit = np.ones(len(x), bool)
    for c in rule:
        hit &= c.holds(x[:, names.index(c.feature)])
    return hit


def _grow(x: np.ndarray, bad: np.ndarray, names: tuple[str, ...], max_conditions: int) -> list[Condition]:
    """Add the condition of highest information gain until no good row is covered."""
    rule: list[Condition] = []
    inside = np.ones(len(x), bool)
    while len(rule) < max_conditions and (inside & ~bad).any():
        p0, n0 = (inside & bad).sum(), (inside & ~bad).sum()
        best, gain = None, 1e-9
        for k, name in enumerate(names):
            values = np.unique(np.quantile(x[inside, k], np.linspace(0, 1, 65), method="lower"))
            for threshold in (values[:-1] + values[1:]) / 2:
                high = inside & (x[:, k] > threshold)
                p_high, n_high = (high & bad).sum(), (high & ~bad).sum()
                for above, p, n in ((True, p_high, n_high), (False, p0 - p_high, n0 - n_high)):
                    if p and (g := p * (np.log2(p / (p + n)) - np.log2(p0 / (p0 + n0)))) > gain:
                        best, gain = Condition(name, above, float(threshold)), g
        if best is None:
            break
        rule.append(best)
        inside &= best.holds(x[:, names.index(best.feature)])
    return rule


def learn(x: np.ndarray, bad: np.ndarray, names: tuple[str, ...], min_precision: float = 0.97, max_rules: int = 12,
          max_conditions: int = 4, min_covered: int = 5, seed: int = 11) -> RuleList:
    """Learn the decision list by sequential covering.

    A third of the rows judges pruning.  A rule enters the list only if at
    least ``min_precision`` of all rows it covers are bad and it covers
    ``min_covered`` bad ones, so good documents are kept.  No rows, or rows of
    one kind only, give an empty list, which keeps everything.
    """
    rng = np.random.default_rng(seed)
    left, rules = np.ones(len(x), bool), []
    while len(rules) < max_rules and (left & bad).sum() >= min_covered and (left & ~bad).any():
        grow = left & (rng.random(len(x)) < 2 / 3)
        prune = left & ~grow
        if not (grow & bad).any():
            break
        rule = _grow(x[grow], bad[grow], names, max_conditions)

        def worth(size: int) -> float:
            hit = _covered(rule[:size], x, names) & prune
            p, n = (hit & bad).sum(), (hit & ~bad).sum()
            return (p - n) / max(p + n, 1) + 1e-6 * p

        rule = rule[:max(range(1, len(rule) + 1), key=worth, default=0)]
        hit = _covered(rule, x, names) & left
        p = (hit & bad).sum()
        if not rule or p < min_covered or p < min_precision * hit.sum():
            break
        rules.append(tuple(rule))
        left &= ~hit
    return RuleList(tuple(rules))


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, key: str = "doc_id", text: str = "text",
        good: str = "quality", **options) -> RuleList:
    """Learn the rules from ``labels`` (``good``: 1 or 0), at most ``max_labelled`` of them, chosen by a hash of the key.

    Only the statistics of those documents reach the driver.
    """
    chosen = labels.where(F.col(good).isNotNull() & F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.col(good).cast("int").alias("good")) \
        .orderBy(F.xxhash64("key"), "key", "good").limit(max_labelled)
    rows = with_statistics(docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
                           .join(F.broadcast(chosen), "key").select("text", "good"), "stats") \
        .select("good", "stats.*").toArrow()
    names = COUNTS + SHARES
    order = np.lexsort([rows.column(n).to_numpy() for n in ("good", *names)])
    x = np.column_stack([rows.column(n).to_numpy().astype(float) for n in names])[order]
    return learn(x, rows.column("good").to_numpy()[order] == 0, names, **options)


def base_failed(stats: Column) -> Column:
    """Fewer than 50 words, or over half the words inside repeated three-word windows."""
    return (stats["n_words"] < 50) | (100 * stats["n_repeat_words"] > 50 * stats["n_words"])


def judge(docs: DataFrame, rules: RuleList, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: key, counts, ``base_failed``, ``kept`` and the ``reason`` of a learned rule.

    A null text counts as empty and fails the base rule.
    """
    slim = with_statistics(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "stats")
    stats = F.col("stats")
    return slim.select(F.col("key").alias(key), *[stats[c].alias(c) for c in COUNTS],
                       base_failed(stats).alias("base_failed"), rules.reason(stats).alias("reason")) \
        .withColumn("kept", ~F.col("base_failed") & F.col("reason").isNull())


def keep_good(docs: DataFrame, rules: RuleList, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that the base rule and the learned rules accept, columns unchanged."""
    name = free_name(docs, "quality_statistics")
    stats = F.col(name)
    return with_statistics(docs, name, text).where(~base_failed(stats) & rules.reason(stats).isNull()).drop(name)
