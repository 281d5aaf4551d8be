"""SimHash near-duplicates, found through the anchors of a covering code.

A fingerprint has 64 bits, one per majority vote of its shingles' hashes. Of two
fingerprints that differ in three bits at most, one 32-bit half differs in one at
most. In each half the anchors are the code words of the perfect Hamming code of
length 31, with the last bit as it is: every half has an anchor within one bit
(the covering radius). A fingerprint lives at that anchor and is copied to every
anchor within two bits (radius plus threshold), where it must meet each partner.

Equal fingerprints are one node throughout. A crowded anchor is compared in blocks,
and each block passes on a spanning forest of its links, not the links themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import stored, text_rows

SEED = 42
BLOCK = 20_000
PAIRS_AT_ONCE = 2_000_000


def fingerprint_of(text: str, shingle_words: int = 3) -> int:
    """SimHash of the word shingles of ``text``, lower-cased in ASCII; 0 without words."""
    import xxhash

    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(run, SEED) for run in runs), dtype=">u8")
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 4096):
        votes += np.unpackbits(hashes[at : at + 4096].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def fingerprinter(shingle_words: int = 3) -> Callable[[Column], Column]:
    """A column function that gives the fingerprint as a signed 64-bit integer; null texts have no words."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_of(t or "", shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return fingerprints


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Hamming syndrome of the lower 31 bits: the position (1 to 31) of the one bit to flip, or 0 for a code word."""
    out = np.zeros(len(words), dtype=np.int64)
    for bit in range(31):
        out ^= np.where(words >> bit & 1, bit + 1, 0)
    return out


# For each syndrome, the bits to flip for every code word within two bits: the one
# position itself, or two positions whose numbers combine to the syndrome.
_FLIPS = np.zeros((32, 16), dtype=np.int64)
for _s in range(1, 32):
    _two = [(i, i ^ _s) for i in range(1, 32) if i < i ^ _s and i ^ _s]
    _FLIPS[_s] = [1 << _s - 1, *((1 << i - 1) | (1 << j - 1) for i, j in _two)]


def anchors(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchor keys of each fingerprint: its own in both halves (n, 2), and all within two bits (n, 34)."""
    own, near = [], []
    for half in (0, 1):
        part = (fingerprints.view(np.uint64) >> np.uint64(32 * half) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        syndrome = _syndromes(part)
        nearest = part ^ _FLIPS[syndrome, 0]
        own.append(nearest | half << 32)
        # With the last bit flipped, one more flip is left: the nearest code word again.
        near.append(np.concatenate([part[:, None] ^ _FLIPS[syndrome], (nearest ^ 1 << 31)[:, None]], axis=1) | half << 32)
    return np.stack(own, axis=1), np.concatenate(near, axis=1)


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same nodes as a[i]-b[i], at most one per node: (node, smallest node of its component)."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, root[x], low)
        np.minimum.at(new, root[y], low)
        while not np.array_equal(jumped := new[new], new):
            new = jumped
        if np.array_equal(new, root):
            break
        root = new
    far = root != np.arange(len(nodes))
    return nodes[far], nodes[root[far]]


def _linked(group: dict[str, np.ndarray], most_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Forests of the links in a run of anchors, sorted by anchor; compares each home with all rows of its anchor."""
    anchor, home, prints, node = group["anchor"], group["home"], group["fingerprint"].view(np.uint64), group["node"]
    at = np.flatnonzero(home)
    lo, hi = np.searchsorted(anchor, anchor[at], "left"), np.searchsorted(anchor, anchor[at], "right")
    sizes = np.cumsum(hi - lo)
    start = 0
    while start < len(at):
        stop = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + PAIRS_AT_ONCE, "right")))
        n = hi[start:stop] - lo[start:stop]
        left = np.repeat(at[start:stop], n)
        right = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(lo[start:stop], n)
        close = (np.bitwise_count(prints[left] ^ prints[right]) <= most_bits) & (node[left] != node[right])
        if close.any():
            yield forest(node[left[close]], node[right[close]])
        start = stop


def close_links(prints: DataFrame, most_bits: int = 3) -> DataFrame:
    """Links (a, b) that connect all ``prints`` (node, fingerprint) within ``most_bits`` bits of each other."""
    if not 0 <= most_bits <= 3:
        raise ValueError("the anchors cover distances of 0 to 3 bits")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 10_000):
                part = batch.slice(at, 10_000)
                node, fingerprint = (part.column(c).to_numpy(zero_copy_only=False) for c in ("node", "fingerprint"))
                own, near = anchors(fingerprint)
                keys = np.concatenate([own, near], axis=1)
                width = keys.shape[1]
                columns = [keys.ravel(), np.tile(np.arange(width) < 2, len(node)), np.repeat(fingerprint, width), np.repeat(node, width)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "home", "fingerprint", "node"])

    rows = stored(prints.select("node", "fingerprint").mapInArrow(spread, "anchor long, home boolean, fingerprint long, node long"), "simhash-anchors")
    # Every home of a crowded anchor goes to all of its blocks, every copy to one.
    crowded = rows.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BLOCK)
    crowded = crowded.select("anchor", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    dealt = rows.join(crowded, "anchor", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    block = F.when(F.col("home"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    )
    dealt = dealt.select(F.explode(block).alias("block"), "anchor", "home", "fingerprint", "node")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict[str, np.ndarray]] = []

        def results(group: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
            for a, b in _linked(group, most_bits):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            held.append({c: batch.column(c).to_numpy(zero_copy_only=False) for c in batch.schema.names})
            rows = {c: np.concatenate([h[c] for h in held]) for c in held[0]}
            last = (rows["anchor"] == rows["anchor"][-1]) & (rows["block"] == rows["block"][-1])
            cut = len(last) - int(last.sum())
            held = [{c: v[cut:] for c, v in rows.items()}]
            if cut:
                # Blocks of an anchor become anchors of their own.
                group = {c: v[:cut] for c, v in rows.items()}
                yield from results(group | {"anchor": group["anchor"] | group["block"].astype(np.int64) << 34})
        if held:
            yield from results(held[0])

    together = dealt.repartition("block", "anchor").sortWithinPartitions("block", "anchor")
    return together.mapInArrow(compare, "a long, b long").distinct()


def components(links: DataFrame, rounds: int = 40) -> DataFrame:
    """(node, root) of every linked node, its root being the smallest node it reaches; roots themselves are left out.

    Alternates two joins: every node hands its larger neighbours, then its smaller
    ones, to the smallest it knows, until each node points at its root alone.
    """

    def lowest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("low"))

    def measure(pairs: DataFrame):
        return pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    pairs = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = measure(pairs)
    for _ in range(rounds):
        both = stored(pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
        low = lowest(both).select("a", F.least("a", "low").alias("low"))
        up = both.where(F.col("b") > F.col("a")).join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        up = stored(up.distinct(), "links")
        low = lowest(up)
        down = up.join(low, "a").where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = stored(down.unionByName(low.select("a", F.col("low").alias("b"))).distinct(), "links")
        after = measure(pairs)
        if after == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = after
    raise RuntimeError(f"components did not settle in {rounds} rounds")


def _grouped(rows: DataFrame, shingle_words: int, most_bits: int) -> DataFrame:
    """Add ``fingerprint`` and ``root``, the smallest fingerprint of its component, in place of ``text``."""
    prints = rows.withColumn("fingerprint", fingerprinter(shingle_words)("text")).drop("text")
    prints = stored(prints, "simhash-prints")
    nodes = prints.select("fingerprint", F.col("fingerprint").alias("node")).distinct()
    roots = components(close_links(stored(nodes, "simhash-nodes"), most_bits)).withColumnRenamed("node", "fingerprint")
    return prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, most_bits: int = 3
) -> DataFrame:
    """Fingerprint and component of every document: (doc_id, fingerprint, component_id).

    ``component_id`` is the smallest doc_id reachable over links of at most
    ``most_bits`` differing bits; it is null where no document reached has an id.
    Texts without words, null ones among them, share fingerprint 0 and are linked like
    any other. Repeated rows stay; an empty table gives an empty result.
    """
    found = stored(_grouped(text_rows(docs, id_col, text_col), shingle_words, most_bits), "simhash-groups")
    labels = found.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return found.join(labels, "root").select("doc_id", "fingerprint", "component_id")


def simhash_groups(documents: DataFrame) -> DataFrame:
    """Near-duplicate groups of all documents, with fingerprints as 16 hexadecimal digits."""
    found = near_duplicates(documents)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(documents: DataFrame, shingle_words: int = 3, most_bits: int = 3) -> DataFrame:
    """``documents`` with one row of each near-duplicate group; all columns stay.

    The row with the smallest doc_id stays, one without an id only if no other has one.
    Rows are told apart by themselves: with one id on two texts, neither is lost.
    """
    rows = documents.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("row"))
    rows = stored(rows, "simhash-rows")  # so that the row numbers stay the same
    texts = rows.select("row_id", F.col("row.doc_id").alias("doc_id"), F.coalesce("row.text", F.lit("")).alias("text"))
    first = F.min_by("row_id", F.struct(F.col("doc_id").isNull(), "doc_id", "row_id"))
    kept = _grouped(texts, shingle_words, most_bits).groupBy("root").agg(first.alias("row_id")).select("row_id")
    return rows.join(kept, "row_id", "left_semi").select(*[F.col(f"row.`{c}`").alias(c) for c in documents.columns])
