"""Benchmark decontamination: find passages of test items in documents.

Items and texts are reduced to the same words: ASCII lower case, split at ASCII
characters that are neither letters nor digits. One Aho-Corasick automaton holds every
window of 13 consecutive item words (a shorter item is one window) and reads each text
once, whatever the windows' lengths. Matches are mapped back to the characters of the
original.

The automaton reads numbers, two for each word: its nodes look through their branches
one by one, and with one number a word the first node would have as many as there are words.

Null texts and texts without words match nothing; items without words are ignored,
as are items without an id. Repeated item rows count as one item.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain, repeat

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import held, stored, text_rows

WINDOW = 13
# ASCII letters (as lower case) and digits stay, as do all bytes of other characters; the rest are gaps.
FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# A larger test set is searched in blocks of about this many words, one automaton at a
# time. An automaton takes about 1,500 bytes a word (measured with random words).
BLOCK_WORDS = 100_000
HITS = "struct<n_words:bigint,hits:array<struct<first_word:bigint,end_word:bigint,start:bigint,end:bigint,item_id:string>>>"


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(FOLD).split()


@dataclass(frozen=True)
class Windows:
    """An automaton of all windows, and the pair of numbers that stands for each of their words."""

    numbers: dict[bytes, tuple[int, int]]
    automaton: object  # gives (words, items) where a window ends

    def matches(self, words: list[bytes]) -> list[tuple[int, int, tuple[str, ...]]]:
        """(end word, first word, items) of every window in ``words``."""
        if not self.numbers:
            return []
        read = tuple(chain.from_iterable(map(self.numbers.get, words, repeat(UNKNOWN))))
        return [(at // 2 + 1, at // 2 + 1 - n, items) for at, (n, items) in self.automaton.iter(read)]


UNKNOWN = (0, 0)


def windows_of(items: list[tuple[str, str]], size: int = WINDOW) -> Windows:
    """The automaton of the items' windows."""
    import ahocorasick

    texts = [(item_id, words_of(text)) for item_id, text in items]
    distinct = sorted({w for _, words in texts for w in words})
    side = math.isqrt(len(distinct)) + 1
    # The first number of a pair is above all second ones, so that no match starts in the middle of a word.
    numbers = {w: (k // side + side + 1, k % side + 1) for k, w in enumerate(distinct)}
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    shared: dict[tuple[int, tuple[str, ...]], tuple[int, tuple[str, ...]]] = {}  # windows of the same items hold one object
    for item_id, words in texts:
        n = min(size, len(words))
        for at in range(len(words) - n + 1) if n else ():
            window = tuple(chain.from_iterable(numbers[w] for w in words[at : at + n]))
            _, others = automaton.get(window, (n, ()))
            if item_id not in others:
                value = (n, tuple(sorted((*others, item_id))))
                automaton.add_word(window, shared.setdefault(value, value))
    automaton.make_automaton()
    return Windows(numbers, automaton)


def search(text: str, windows: Windows) -> tuple[int, list[tuple[int, int, int, int, str]]]:
    """Words of ``text`` and its hits (first_word, end_word, start, end, item_id); touching hits of an item are one."""
    words = words_of(text)
    matches = windows.matches(words)
    runs: dict[str, list[list[int]]] = {}
    for end, first, items in sorted(matches):
        for item in items:
            own = runs.setdefault(item, [])
            if own and first <= own[-1][1]:
                own[-1][0], own[-1][1] = min(own[-1][0], first), end
            else:
                own.append([first, end])
    if not runs:
        return len(words), []
    places = [m.span() for m in WORD.finditer(text)]
    return len(words), sorted((a, b, places[a][0], places[b - 1][1], item) for item, own in runs.items() for a, b in own)


def hit_finder(items: list[tuple[str, str]]) -> Callable[[Column], Column]:
    """A column function that searches texts for ``items``: (n_words, hits)."""
    key = uuid.uuid4().hex

    @F.pandas_udf(HITS)
    def find(texts: pd.Series) -> pd.DataFrame:
        windows = held(key, lambda: windows_of(items))
        found = [search(t or "", windows) for t in texts]
        fields = ("first_word", "end_word", "start", "end", "item_id")
        hits = [[dict(zip(fields, hit)) for hit in own] for _, own in found]
        return pd.DataFrame({"n_words": [n for n, _ in found], "hits": hits})

    return find


def item_blocks(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> list[DataFrame]:
    """The benchmark's (item, words) rows in blocks of about ``BLOCK_WORDS`` words, usually one; no item's text is split."""
    rows = benchmark.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).alias("words")).dropna().distinct()
    total = rows.agg(F.sum(F.regexp_count("words", F.lit(WORD.pattern)))).first()[0] or 0
    blocks = total // BLOCK_WORDS + 1
    part = F.pmod(F.xxhash64("item", "words"), F.lit(blocks))
    return [rows.where(part == k) for k in range(blocks)]


def block_finder(block: DataFrame) -> Callable[[Column], Column]:
    return hit_finder([tuple(r) for r in block.collect()])


def _passages(rows: DataFrame, blocks: list[DataFrame]) -> DataFrame:
    """Passages of all blocks in ``rows`` (row_id, doc_id, text); only one block is in memory at a time."""
    found = [
        stored(rows.select("row_id", "doc_id", block_finder(block)("text").alias("found")).select("row_id", "doc_id", "found.*"), "passages")
        for block in blocks
    ]
    if len(found) == 1:
        return found[0]
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    merged = F.array_sort(F.flatten(F.collect_list("hits")))
    return every.groupBy("row_id", "doc_id").agg(F.first("n_words").alias("n_words"), merged.alias("hits"))


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Benchmark passages in every document: (row_id, doc_id, n_words, hits).

    ``hits`` has, per item and passage, its first and end word, its start and end
    character in the original text, and the item's id. One row per row of ``docs``.
    """
    rows = text_rows(docs, id_col, text_col).withColumn("row_id", F.monotonically_increasing_id())
    blocks = item_blocks(benchmark)
    return _passages(rows if len(blocks) == 1 else stored(rows, "passage-rows"), blocks)


def hit_words(hits: Column) -> Column:
    """Number of words inside any of the sorted ``hits``, each counted once."""

    def step(state: Column, hit: Column) -> Column:
        more = F.greatest(hit["end_word"] - F.greatest(hit["first_word"], state["at"]), F.lit(0))
        return F.struct(F.greatest(state["at"], hit["end_word"]).alias("at"), (state["n"] + more).alias("n"))

    zero = F.lit(0).cast("long")
    return F.aggregate(hits, F.struct(zero.alias("at"), zero.alias("n")), step)["n"]


def judged(found: DataFrame, least_share: float = 0.05) -> DataFrame:
    """Add n_hit and contaminated: some words were hit, and they are at least ``least_share`` of the text."""
    rows = found.withColumn("n_hit", hit_words(F.col("hits")))
    return rows.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * round(1 / least_share) >= F.col("n_words")))


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    items = F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["item_id"])))
    rows = judged(find_passages(documents, benchmark)).withColumn("items", items)
    return rows.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def clean_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without the contaminated ones; all columns stay.

    With a benchmark of one block, documents are judged where they are read.
    """
    blocks = item_blocks(benchmark)
    if len(blocks) == 1:
        found = documents.select(F.struct("*").alias("row"), block_finder(blocks[0])("text").alias("found"))
        kept = judged(found.select("row", "found.*")).where(~F.col("contaminated"))
    else:
        rows = stored(documents.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("row")), "passage-rows")
        texts = rows.select("row_id", F.col("row.doc_id").alias("doc_id"), F.col("row.text").alias("text"))
        bad = judged(_passages(texts, blocks)).where("contaminated").select("row_id")
        kept = rows.join(bad, "row_id", "left_anti")
    return kept.select(*[F.col(f"row.`{c}`").alias(c) for c in documents.columns])
