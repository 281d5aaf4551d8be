"""Token counts: pieces are counted once per distinct word and summed per document.

The vocabulary's pieces hold spaces only at their start, never a line break, and no
other character right after a letter. So a text's tokens are those of its words, each
with the spaces before it, and of the signs between them. The corpus'
distinct words go through the tokenizer once. Their counts are joined to the words
of every document in two parts: a frequent word meets its count where the document
is read, a rare one is shuffled to it. Token ids are never kept.

A word is frequent if it makes up more than one in ``FREQUENT`` of all words. So
there are fewer than ``FREQUENT`` such words however large the corpus is, and no
rare word is common enough to burden a task.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import stored, text_rows
from tarmac.llm.tokens import PieceCounter, ready, tokenizer_bytes

MODEL = "piece_bpe_32k.model"
FREQUENT = 2_000_000
LONG = 100  # characters from which a word is never sent to all workers


def words_of(text: Column) -> Column:
    """Words of ``text``, each with the spaces or the line break before it, and the signs behind words.

    The tokenizer reads a text as if a space stood before it, and the mark that it
    writes for spaces as a space.
    """
    spaced = F.concat(F.lit(" "), F.translate(text, "▁", " "))
    return F.when(text != "", F.split(spaced, r"(?<=\p{L})(?=\P{L})|(?<! )(?= )|(?=\n)", -1))


def piece_counter(model: str = MODEL, folder: str | None = None) -> Callable[[Column], Column]:
    """A column function that gives the number of pieces of each word."""
    content = tokenizer_bytes(model, folder)

    @F.pandas_udf("long")
    def pieces(words: pd.Series) -> pd.Series:
        return pd.Series(ready(PieceCounter, content).count(words.tolist()), dtype="int64")

    return pieces


def count_tokens(documents: DataFrame, limit: int = 4096, folder: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens.

    One row per row of ``documents``, repeated ones included; null and empty texts
    have no tokens and an empty table gives an empty result.
    """
    rows = text_rows(documents, "doc_id", "text")
    distinct = rows.select(F.explode(words_of(F.col("text"))).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = stored(distinct.select("word", "n", piece_counter(folder=folder)("word").alias("pieces")), "word-pieces")
    total = vocabulary.agg(F.sum("n")).first()[0] or 0
    frequent = (F.col("n") * FREQUENT > total) & (F.length("word") < LONG)

    # The id comes first: in one step with the words, each of them would get its own.
    rows = rows.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text")
    # A null word closes every document, also an empty one, and carries what describes it.
    closed = F.concat(F.coalesce(words_of(F.col("text")), F.array().cast("array<string>")), F.array(F.lit(None).cast("string")))
    words = rows.select("row_id", "doc_id", "n_bytes", F.explode(closed).alias("word"))
    met = words.join(F.broadcast(vocabulary.where(frequent).select("word", "pieces")), "word", "left")
    # One row per document for its frequent words, under a key that no word has, and one for each of its rare ones.
    is_rare = F.col("pieces").isNull() & F.col("word").isNotNull()
    key = F.when(is_rare, F.col("word")).otherwise(F.concat(F.lit("\n\n"), F.col("row_id")))
    facts = [F.when(~is_rare, F.col(c)).alias(c) for c in ("doc_id", "n_bytes")]
    # The amount counts the pieces of frequent words and the occurrences of a rare one.
    amount = F.when(is_rare, 1).otherwise(F.coalesce("pieces", F.lit(0)))
    met = met.groupBy("row_id", key.alias("word"), *facts).agg(F.sum(amount).alias("amount"))
    late = met.join(vocabulary.where(~frequent).select("word", "pieces"), "word", "left")
    counted = late.groupBy("row_id").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("n_bytes").alias("n_bytes"),
        F.sum(F.col("amount") * F.coalesce("pieces", F.lit(1))).alias("n_tokens"),
    )
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
