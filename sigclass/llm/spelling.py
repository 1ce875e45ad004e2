"""Grouping spelling variants of words by products of their letter counts.

Words one edit apart have nearly the same letters: as vectors of letter counts,
their squared distance is at most two. Such distances come from one matrix product
for a whole block of words against another; only pairs that pass are compared letter
by letter.

Blocks hold words that have equally many letters of each of several classes, and so
equal length. One edit changes these counts by one letter at most, so a block only
meets the few next to it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigclass.llm.tables import broadcast_if_small, written

#: Runs of A-Z, a-z and U+00C0 to U+00FF in UTF-8, with A-Z lower-cased before.
RUN = rb"(?:[a-z]+|(?:\xc3[\x80-\xbf])+)+"
#: Letters that vectors tell apart, and words that a task counts before passing them on.
LETTERS, COUNTED = 32, 300_000
#: Words of a block, and words that visit it, that meet in one task at most, about.
BLOCK, VISITORS = 4_096, 32_768
#: Cells of one matrix product.
CELLS = 1 << 22
#: Classes of letters. More classes make smaller blocks, but a word then visits more of them.
CLASSES = 5


def word_counts(docs: DataFrame, least_length: int, least_count: int) -> DataFrame:
    """word, n: how often each word of the texts occurs, added up within tasks first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find, counts = re.compile(RUN).findall, Counter()

        def rows() -> pd.DataFrame:
            words = [(w.decode(), n) for w, n in counts.items() if len(w) >= least_length]
            counts.clear()
            return pd.DataFrame(words, columns=["word", "n"]).astype({"word": object, "n": "int64"})

        for batch in batches:
            for text in batch.text:
                if text:
                    counts.update(find(text.encode().lower()))
                if len(counts) > COUNTED:
                    yield rows()
        yield rows()

    found = docs.select("text").mapInPandas(count, "word string, n long").where(F.length("word") >= least_length)
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def letter_classes(totals: np.ndarray, classes: int) -> np.ndarray:
    """The class of each letter, such that all classes are about equally frequent."""
    load, found = np.zeros(classes), np.zeros(len(totals), int)
    for letter in np.argsort(-totals, kind="stable"):
        found[letter] = load.argmin()
        load[found[letter]] += totals[letter]
    return found


def letter_counts(words: pd.Series) -> np.ndarray:
    """How often each of ``LETTERS`` kinds of letters occurs in each word; letters whose
    codes end in the same bits count as one kind."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32) % LETTERS
    cells = np.repeat(np.arange(len(words)) * LETTERS, words.str.len().to_numpy(np.int64)) + letters
    return np.bincount(cells, minlength=len(words) * LETTERS).reshape(-1, LETTERS).astype(np.float32)


def _codes(words: pd.Series) -> np.ndarray:
    """The code points of each word, in rows filled up with zeros."""
    found = words.to_numpy(dtype=str)
    return found.view(np.uint32).reshape(len(found), -1).astype(np.int32)


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words in equal rows differ by exactly one inserted, deleted or
    replaced letter: all but one letter of the longer is in their common start and end."""
    width = max(a.shape[1], b.shape[1])
    a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))
    sizes = [(x > 0).sum(axis=1) for x in (a, b)]
    longer, shorter = np.maximum(*sizes), np.minimum(*sizes)
    same = np.arange(width) < shorter[:, None]
    start = np.logical_and.accumulate((a == b) & same, axis=1).sum(axis=1)
    flipped = [np.take_along_axis(x, np.maximum(n[:, None] - 1 - np.arange(width), 0), axis=1) for x, n in zip((a, b), sizes)]
    end = np.logical_and.accumulate((flipped[0] == flipped[1]) & same, axis=1).sum(axis=1)
    return (start < longer) & (start + end >= longer - 1) & (longer - shorter <= 1)


def near_pairs(a: pd.Series, b: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Rows of all words of ``a`` and ``b`` that are one edit apart."""
    left, right = _codes(a), _codes(b)
    x, y = letter_counts(a), letter_counts(b)
    # One product gives |x|^2 - 2xy + |y|^2 for all pairs.
    x = np.column_stack([-2 * x, (x**2).sum(axis=1), np.ones(len(x), np.float32)])
    y = np.column_stack([y, np.ones(len(y), np.float32), (y**2).sum(axis=1)]).T
    step, found = max(1, CELLS // max(1, len(b))), []
    for start in range(0, len(a), step):
        row, column = np.divmod(np.flatnonzero(x[start : start + step] @ y <= 2), max(1, len(b)))
        kept = one_edit(left[row + start], right[column])
        found.append((row[kept] + start, column[kept]))
    return tuple(np.concatenate(part) for part in zip(*found))


def _next_to(block: Column, classes: int) -> Column:
    """The blocks that a word visits: its own, those with one letter more, and those
    with a letter exchanged for one of a later class. Of two blocks next to each
    other, one visits the other."""
    changes = [{}] + [{i: 1} for i in range(classes)] + [{i: 1, j: -1} for i in range(classes) for j in range(i + 1, classes)]
    return F.array(*(F.array(*(F.get(block, F.lit(i)) + change.get(i, 0) for i in range(classes))) for change in changes))


def near_words(words: DataFrame, classes: int = CLASSES) -> DataFrame:
    """word, n_near, near (n and word of the most frequent): for each word that has any,
    the words one edit away. ``words`` has each word once, with its count n."""

    def count_letters(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(LETTERS)
        for batch in batches:
            total += letter_counts(batch.word).sum(axis=0)
        yield pd.DataFrame({"letter": np.arange(LETTERS), "n": total})

    letters = words.select("word").mapInPandas(count_letters, "letter int, n double").groupBy("letter").agg(F.sum("n").alias("n"))
    totals = np.zeros(LETTERS)
    for row in letters.collect():
        totals[row.letter] = row.n
    own = letter_classes(totals, classes)

    @F.pandas_udf("array<int>")
    def block_of(batch: pd.Series) -> pd.Series:
        counts = letter_counts(batch)
        return pd.Series(list(np.stack([counts[:, own == c].sum(axis=1) for c in range(classes)], axis=1).astype(np.int32)), dtype=object)

    placed = written(words.select("word", "n", block_of("word").alias("home")), "spelling")
    sizes = written(placed.groupBy("home").agg(F.count("*").alias("words")), "spelling")
    visits = sizes.select(F.explode(_next_to(F.col("home"), classes)).alias("block"), "words").groupBy("block").agg(F.sum("words").alias("visitors"))
    # Large blocks are cut into parts, and the words that visit them into groups.
    meeting = sizes.join(visits, sizes.home == visits.block).select(
        "block", F.ceil(F.col("words") / BLOCK).cast("int").alias("parts"), F.ceil(F.col("visitors") / VISITORS).cast("int").alias("groups")
    )
    meeting = broadcast_if_small(written(meeting, "spelling"))
    deal = lambda count: F.pmod(F.xxhash64("word"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    homes = placed.withColumn("block", F.col("home")).join(meeting, "block").withColumn("part", deal("parts")).withColumn("group", every("groups"))
    guests = placed.withColumn("block", F.explode(_next_to(F.col("home"), classes))).join(meeting, "block")
    guests = guests.withColumn("group", deal("groups")).withColumn("part", every("parts"))

    def compare(home: pd.DataFrame, guest: pd.DataFrame) -> pd.DataFrame:
        if not len(home) or not len(guest):
            return pd.DataFrame(columns=["word", "n_near", "n", "near"])
        guest = guest.rename(columns={"guest": "word", "count": "n"})
        a, b = near_pairs(home.word, guest.word)
        pairs = lambda x, i, y, j: pd.DataFrame({"word": x.word.to_numpy()[i], "n": y.n.to_numpy()[j], "near": y.word.to_numpy()[j]})
        away = ~guest.own.to_numpy()[b]  # words of this block also visit it themselves
        found = pd.concat([pairs(home, a, guest, b), pairs(guest, b[away], home, a[away])])
        found = found.sort_values(["word", "n", "near"], ascending=[True, False, True])
        first = found.drop_duplicates("word").set_index("word")
        return first.assign(n_near=found.groupby("word").size()).reset_index()[["word", "n_near", "n", "near"]]

    key = ["block", "part", "group"]
    found = (
        homes.select(*key, "word", "n").groupBy(*key)
        .cogroup(guests.select(*key, F.col("word").alias("guest"), F.col("n").alias("count"), (F.col("home") == F.col("block")).alias("own")).groupBy(*key))
        .applyInPandas(compare, "word string, n_near long, n long, near string")
    )
    best = F.min(F.struct((-F.col("n")).alias("n"), "near"))
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return found.select("word", "n_near", F.struct((-F.col("best.n")).alias("n"), F.col("best.near").alias("word")).alias("near"))


def roots(forms: DataFrame) -> DataFrame:
    """word, root: where following ``forms`` (word, form; without circles) ends. Every
    step doubles the distance followed."""
    now = written(forms.select("word", F.col("form").alias("root")), "spelling")
    while True:
        after = now.select(F.col("word").alias("root"), F.col("root").alias("after"))
        now = written(now.join(after, "root", "left").select("word", F.coalesce("after", "root").alias("root"), F.col("after").isNotNull().alias("moved")), "spelling")
        if now.where("moved").isEmpty():
            return now.select("word", "root")
        now = now.drop("moved")


def spelling_variants(docs: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """word, form, root, n, n_near, form_n for every frequent word of the texts.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z lower-cased, of at least
    ``least_length`` letters and ``least_count`` occurrences (n). n_near words differ from
    a word by one inserted, deleted or replaced letter. The most frequent of these (ties:
    the first by code point) is the word's form if it is at least ``ratio`` times as frequent,
    with count form_n; root is where following forms ends, the word itself if it has none.
    NULL texts hold no words; repeated rows count as often as they are there. Columns
    other than text are ignored.
    """
    words = written(word_counts(docs, least_length, least_count), "spelling")
    named = words.join(near_words(words), "word", "left").withColumn("form", F.when(F.col("near.n") >= ratio * F.col("n"), F.col("near")))
    named = written(named.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.col("form.word").alias("form"), F.col("form.n").alias("form_n")), "spelling")
    found = named.join(roots(named.where("form IS NOT NULL")), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
