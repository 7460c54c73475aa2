"""Spelling variants: words one edit apart, grouped under their most frequent form.

The words form a trie whose edges are kept as a table: the node an edge leaves
(the prefix before its letter), the letter, and the path that follows.  Every
word also sends states (word, position, node, edits) down its own path; the
one edit replaces or inserts the letter at the position, and the state is
terminal if an edge of its node leads on to the rest of the word.  So edges and
states meet on (node, rest), for the nodes of all levels in one shuffle.  At
most one edge per letter of the alphabet meets there, however common a prefix
is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.text import SLICE_ROWS, strings
from churnwise.session import materialise

LETTERS = "A-Za-zÀ-ÿ"
# Distinct words a task counts before it hands its counts on.
WORDS_HELD = 200_000


def count_words(docs: DataFrame, min_length: int = 7, min_count: int = 2, text: str = "text") -> DataFrame:
    """Words (word, n) of at least ``min_length`` letters that occur ``min_count`` times in all texts.

    A word is a maximal run of Latin letters, with only A-Z lower-cased.  Null
    texts have none.  Counts are added up within a task before the shuffle.
    """
    run = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def batch_of(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                          ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: Counter = Counter()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                for value in strings(batch.column(0).slice(at, SLICE_ROWS)):
                    runs.update(run.findall(value))
                    if len(runs) > WORDS_HELD:
                        yield batch_of(lower(runs))
                        runs.clear()
        yield batch_of(lower(runs))

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def lower(runs: Counter) -> Counter:
    """Counts of the runs with only A-Z lower-cased; all their letters are in Latin-1."""
    words: Counter = Counter()
    for run, n in runs.items():
        words[run.encode("latin-1").lower().decode("latin-1")] += n
    return words


def neighbours(words: DataFrame) -> DataFrame:
    """Every pair of ``words`` (word, n) one inserted, deleted or replaced letter apart, once per direction.

    Returns word, n, near and near_n.
    """
    # Of equal letters in a row only the last counts as inserted, so a pair meets once.
    edge = words.select("word", "n", F.explode(F.expr("sequence(1, length(word))")).alias("at")).select(
        F.expr("xxhash64(at, left(word, at - 1), substring(word, at + 1))").alias("meet"), "word", "n",
        F.expr("if(substring(word, at, 1) = substring(word, at + 1, 1), 'repeated', 'edge')").alias("kind"))
    gap = words.select("word", "n", F.explode(F.expr("sequence(1, length(word) + 1)")).alias("at")).select(
        F.expr("xxhash64(at, left(word, at - 1), substring(word, at))").alias("meet"), "word", "n", F.lit("gap").alias("kind"))
    together = edge.unionByName(gap).withColumn("others", F.count(F.lit(1)).over(Window.partitionBy("meet"))).where("others > 1")
    met = together.groupBy("meet").agg(F.collect_list(F.struct("word", "n", "kind")).alias("met"))
    pairs = met.select(F.explode("met").alias("a"), "met").select("a", F.explode("met").alias("b")).where(
        "a.word <> b.word and not (a.kind = 'gap' and b.kind = 'repeated' or a.kind = 'repeated' and b.kind = 'gap')")
    # The exact distance rules out words that met by a collision of hashes.
    return pairs.where("levenshtein(a.word, b.word, 1) = 1").select(
        "a.word", "a.n", F.col("b.word").alias("near"), F.col("b.n").alias("near_n"))


def group_variants(words: DataFrame, factor: int = 10, doublings: int = 4) -> DataFrame:
    """Each of ``words`` (word, n) with its form, the root that forms lead to, and its number of near words.

    A word's form is its most frequent near word (the first in code-point
    order on ties), if that occurs ``factor`` times as often or more.  Every
    step to a form multiplies the count, so chains of forms are short:
    ``doublings`` joins follow up to 2^doublings steps.
    """
    words = materialise(words.select("word", "n"))
    best = neighbours(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                                 F.min(F.struct((-F.col("near_n")).alias("m"), "near")).alias("best"))
    clear = -F.col("best.m") >= factor * F.col("n")
    formed = materialise(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(clear, F.col("best.near")).alias("form"),
        F.when(clear, -F.col("best.m")).alias("form_n")))
    leads = formed.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(doublings):
        onward = leads.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        leads = materialise(leads.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root")))
    return formed.join(leads, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
