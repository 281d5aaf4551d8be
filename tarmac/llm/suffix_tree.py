"""Language-model scores from a probabilistic suffix tree over words.

The root of the tree holds how often every word of the training texts occurs. Further
states stand for the one or two words before: a context of which enough is known to say
what follows. A state stays only if what follows it differs clearly from what follows
its shorter suffix, measured by the Kullback-Leibler divergence times the state's count
against the cost of writing its entries down. A word is scored by the longest state that
ends the text before it. Each state leaves a share of its probability to its suffix, the
root leaves one to unknown words, so the probabilities of all words add up to one.

The tree is grown level by level: a sequence of words can only be frequent if its
parts are. Below the root a sequence must make up ``least_share`` of all training tokens,
so a level never has more than 1 / least_share sequences and each worker can hold the
tree. The root is not limited like this; its rare words are joined by a shuffle.

Words are split at ASCII white space, in ASCII lower case. A text ends with one more
token, and starts in the context of that token. Null and empty texts have only the end.
Documents without an id and repeated rows are trained on and scored one by one. Without
training texts every word is unknown. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import stored

END = b""  # the token that ends a text; no word is empty
DISCOUNT = 0.75  # taken off every count of a state, for words not seen there
CHUNK_BYTES = 4 << 20  # of text that a worker splits at once; a longer text is split alone
KEYS_HELD = 4_000_000
COUNTS_HELD = 32 << 20  # bytes of counted words that a worker holds before it passes them on


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in a row, each text followed by its end, and how many of them each text has."""
    plain = pc.ascii_trim_whitespace(pc.ascii_lower(texts.view(pa.string())))
    # Splitting at a last space leaves an empty word behind it: the end.
    ended = pc.if_else(pc.equal(plain, ""), plain, pc.binary_join_element_wise(plain, "", " "))
    split = pc.ascii_split_whitespace(ended)
    return split.flatten().view(pa.binary()), split.value_lengths().to_numpy()


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``CHUNK_BYTES`` of text."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            done = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, done + CHUNK_BYTES, "right")))
            yield batch.slice(start, stop - start)
            start = stop


@dataclass
class Level:
    """Frequent sequences of one length: what comes before the last word (a sequence of the level above), and that word."""

    keys: pd.Index  # before << 32 | word, sorted
    counts: np.ndarray
    suffixes: np.ndarray  # the sequence without its first word, as its position in the level above
    chances: np.ndarray | None = None  # the last word's own share after what comes before; 0 where that is no state
    left: np.ndarray | None = None  # by what comes before: the share left to its suffix; 1 where that is no state


@dataclass
class SuffixTree:
    """The tree's frequent part: words with their counts, and longer sequences by length."""

    names: pa.Array  # the words, sorted
    counts: np.ndarray
    tokens: int
    distinct: int
    levels: list[Level] = field(default_factory=list)

    @property
    def words(self) -> list[bytes]:
        return self.names.to_pylist()

    def ids(self, words: pa.Array | list[bytes]) -> np.ndarray:
        """Position of each word in the tree, or -1."""
        return pc.index_in(words, value_set=self.names).fill_null(-1).to_numpy().astype(np.int64)

    def steps(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each length of context: the context before every token, the known sequence up to it, and that without its first word."""
        end = [pc.index(self.names, pa.scalar(END, pa.binary())).as_py()]  # -1 if it isn't frequent
        ends = (ids == end) & (ids >= 0)
        known, before = ids, np.concatenate([end, ids[:-1]])
        for level in [*self.levels, None]:
            shorter = known
            if level is None:
                known = np.full(len(ids), -1)
            else:
                both = (before >= 0) & (ids >= 0) & (shorter >= 0)
                known = np.full(len(ids), -1)
                known[both] = level.keys.get_indexer(before[both] << 32 | ids[both])
            yield before, known, shorter
            # A longer context doesn't reach into the text before.
            before = np.concatenate([[-1], np.where(ends, -1, known)[:-1]])

    def scored(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 probability of every token at the root and in the tree; for rare words only what the tree's states leave them."""
        rare = ids < 0
        root = np.where(rare, 1.0, (self.counts[ids] + 1) / (self.tokens + self.distinct + 1)) if len(self.counts) else np.ones(len(ids))
        chance = root.copy()
        for level, (before, known, _) in zip(self.levels, self.steps(ids)):
            inside = before >= 0
            own = np.where(known[inside] >= 0, level.chances[known[inside]], 0.0) if len(level.keys) else 0.0
            chance[inside] = own + level.left[before[inside]] * chance[inside]
        return np.log10(root), np.log10(chance)

    def grow(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add the next level from its frequent sequences, and drop states that tell no more than their suffixes."""
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order].astype(float)
        before, word = keys >> 32, keys & 0xFFFFFFFF
        if self.levels:
            above = self.levels[-1]
            totals, suffixes = above.counts, above.keys.get_indexer(above.suffixes[before] << 32 | word)
            expected = self._chance(len(self.levels) - 1, suffixes)
        else:
            totals, suffixes = self.counts.astype(float), word
            expected = (self.counts[word] + 1) / (self.tokens + self.distinct + 1)
        size = len(totals)
        share = counts / totals[before]
        entries = np.bincount(before, minlength=size)
        seen, foreseen = np.bincount(before, share, size), np.bincount(before, expected, size)
        rest, other = np.clip(1 - seen, 0, 1), np.clip(1 - foreseen, 1e-12, 1)
        divergence = np.bincount(before, share * np.log(share / expected), size) + rest * np.log(np.maximum(rest, 1e-300) / other)
        stays = (entries > 0) & (totals * divergence >= entries * 0.5 * math.log(max(self.tokens, 2)))
        chances = np.where(stays[before], (counts - DISCOUNT) / totals[before], 0.0)
        self.levels.append(Level(pd.Index(keys), counts, suffixes, chances, 1 - np.bincount(before, chances, size)))

    def _chance(self, depth: int, at: np.ndarray) -> np.ndarray:
        """Probability of the last word of sequences ``at`` in the level ``depth``, given the words before it."""
        level = self.levels[depth]
        if depth:
            lower = self._chance(depth - 1, level.suffixes[at])
        else:
            lower = (self.counts[level.suffixes[at]] + 1) / (self.tokens + self.distinct + 1)
        return level.chances[at] + level.left[level.keys.to_numpy()[at] >> 32] * lower


def word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs, in parts that are still to be added up."""
    held: list[pa.RecordBatch] = []

    def part() -> pa.RecordBatch:
        summed = pa.Table.from_batches(held).group_by("word", use_threads=False).aggregate([("n", "sum")])
        return pa.RecordBatch.from_arrays([summed[c].combine_chunks() for c in ("word", "n_sum")], ["word", "n"])

    for batch in chunks(batches):
        words, n = pc.value_counts(words_of(batch.column("text"))[0]).flatten()
        held.append(pa.RecordBatch.from_arrays([words, n], ["word", "n"]))
        if sum(h.nbytes for h in held) > COUNTS_HELD:
            yield part()
            held.clear()
    if held:
        yield part()


def sequence_counts(texts: DataFrame, tree: SuffixTree) -> DataFrame:
    """How often each sequence one longer than the tree's occurs, if its parts are in the tree: (key, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def part() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["key", "n"])

        for batch in chunks(batches):
            ids = tree.ids(words_of(batch.column("text"))[0])
            *_, (before, _, shorter) = tree.steps(ids)
            both = (before >= 0) & (ids >= 0) & (shorter >= 0)
            held.append(before[both] << 32 | ids[both])
            if sum(map(len, held)) > KEYS_HELD:
                yield part()
                held.clear()
        if held:
            yield part()

    return texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def learn(texts: DataFrame, context_words: int = 2, least_share: float = 3e-7) -> tuple[SuffixTree, DataFrame]:
    """The tree of all ``texts`` (text: binary), and the counts of all their words: (word, n)."""
    words = stored(texts.mapInArrow(word_counts, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    least = max(2, math.ceil(least_share * tokens))
    frequent = words.where(F.col("n") >= least).toArrow().sort_by("word")
    tree = SuffixTree(frequent["word"].combine_chunks(), frequent["n"].to_numpy(), tokens, distinct)
    for _ in range(context_words):
        known = sequence_counts(texts, tree).where(F.col("n") >= least).toArrow()
        tree.grow(known["key"].to_numpy(), known["n"].to_numpy())
    return tree, words


def rare_words(words: pa.Array, texts: np.ndarray, size: int) -> pa.Array:
    """For each of ``size`` texts, its distinct ones of ``words`` and how often it has them; ``texts`` says whose each word is."""
    coded = words.dictionary_encode()
    own, times = np.unique(texts << 32 | coded.indices.to_numpy(), return_counts=True)
    listed = pa.StructArray.from_arrays([coded.dictionary.take(pa.array(own & 0xFFFFFFFF)), pa.array(times)], ["word", "times"])
    return pa.ListArray.from_arrays(np.searchsorted(own >> 32, np.arange(size + 1)).astype(np.int32), listed)


def frequent_part(rows: DataFrame, tree: SuffixTree) -> DataFrame:
    """Sums over the tokens of each text that need only the tree, and its rare words: adds known, root, chance, n_tokens, rare."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words, sizes = words_of(batch.column("text"))
            ids = tree.ids(words)
            starts = np.cumsum(sizes) - sizes
            root, chance = tree.scored(ids)
            unknown = np.flatnonzero(ids < 0)
            rare = rare_words(words.take(pa.array(unknown)), np.repeat(np.arange(len(sizes)), sizes)[unknown], len(sizes))
            totals = [np.add.reduceat(v, starts) for v in ((ids >= 0).astype(np.int64), root, chance)]
            kept = [batch.column(c) for c in ("row_id", "doc_id", "held_out")]
            yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, totals), pa.array(sizes.astype(np.int64)), rare], out.split())

    out = "row_id doc_id held_out known root chance n_tokens rare"
    id_type = rows.schema["doc_id"].dataType.simpleString()
    sums = "known long, root double, chance double, n_tokens long, rare array<struct<word:binary,times:bigint>>"
    return rows.mapInArrow(score, f"row_id long, doc_id {id_type}, held_out boolean, {sums}")


def score_texts(
    docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", context_words: int = 2, least_share: float = 3e-7
) -> DataFrame:
    """Score every text of ``docs`` by a tree that learns from those not ``held_out``, a condition on the columns of ``docs``.

    (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score): the text's
    tokens, those of them that the training texts have, the number of training tokens, and
    the text's log10 probability by word counts alone and by the tree.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), text.alias("text"))
    tree, words = learn(rows.where(~F.col("held_out")).select("text"), context_words, least_share)
    # Stored, so that the row numbers are the same wherever they are read.
    scored = stored(frequent_part(rows.withColumn("row_id", F.monotonically_increasing_id()), tree), "scored-texts")
    rare = scored.select("row_id", F.explode("rare").alias("own")).select("row_id", "own.word", "own.times")
    counted = rare.join(words, "word", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    root = F.log10((F.col("n") + 1) / F.lit(float(tree.tokens + tree.distinct + 1)))
    more = counted.groupBy("row_id").agg(
        F.sum(F.col("times") * root).alias("more"), F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known")
    )
    return scored.join(more, "row_id", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(tree.tokens).cast("long").alias("train_tokens"),
        (F.col("root") + F.coalesce("more", F.lit(0.0))).alias("base_score"),
        (F.col("chance") + F.coalesce("more", F.lit(0.0))).alias("score"),
    )


def scored_documents(documents: DataFrame) -> DataFrame:
    """Score all documents; a seventh of them, picked by a checksum of their id, is held out from training."""
    return score_texts(documents, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
