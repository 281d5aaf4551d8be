"""Line de-duplication: remove passages that an earlier document already has.

Texts are read as lines. A line ends at a line break, or in running text after a
full stop or comma and a space, so a passage breaks into the same lines wherever it
stands. Every window of three consecutive lines is hashed; windows that occur
again, in order of doc_id and position, mark their lines as covered, and touching
marks are merged. Every covered stretch is removed, unless the caller sets a least
length in words to keep short common phrases.

Built-in expressions only. The first occurrence always stays. Null texts stay null;
texts of fewer than three lines have no window and stay as they are. Documents
without an id stay whole and don't count as earlier ones. Rows under one id don't
count as occurrences of each other. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import joined_by_frequency, stored

LINE_END = r"(?<=\n|[.,] )(?!\z)"
WINDOW = 3


def lines_of(text: Column) -> Column:
    """The lines of ``text``, each with the white space that ends it; joined they are the text."""
    return F.split(text, LINE_END, -1)


def window_hashes(hashes: Column) -> Column:
    """Hash of every three consecutive line hashes, by position of the first; null for the last two positions."""
    second, third = F.slice(hashes, 2, F.size(hashes)), F.slice(hashes, 3, F.size(hashes))
    both = F.zip_with(hashes, second, lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))
    return F.when(F.size(hashes) >= WINDOW, F.zip_with(both, third, lambda ab, c: F.when(c.isNotNull(), F.xxhash64(ab, c))))


def repeated_stretches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Covered lines of every document that repeats something: (doc_id, text_hash, runs).

    ``runs`` lists (first, end) line positions of the merged stretches.
    """
    text = F.col(text_col)
    lines = F.transform(lines_of(text), lambda line: F.xxhash64(F.rtrim(line, F.lit(" \n"))))
    hashed = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc_id"), F.hash(text).alias("text_hash"), lines.alias("lines"))
    hashed = stored(hashed.select("doc_id", "text_hash", window_hashes(F.col("lines")).alias("hashes")), "line-windows")
    windows = hashed.select("doc_id", "text_hash", F.posexplode("hashes").alias("pos", "hash")).where("hash is not null")
    known = windows.groupBy("hash").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first_doc")).where("n > 1")
    again = joined_by_frequency(windows, stored(known, "line-repeats"), "hash", "n")
    # In the document that has a window first, only its later positions repeat it.
    first = F.when(F.col("doc_id") == F.col("first_doc"), F.struct("hash", "pos"))
    later = F.when(F.col("doc_id") > F.col("first_doc"), F.col("pos"))
    places = again.groupBy("doc_id", "text_hash").agg(
        F.collect_set(later).alias("later"), F.array_sort(F.collect_set(first)).alias("own")
    )
    seen = F.filter("own", lambda w, k: (k > 0) & (F.get("own", k - 1)["hash"] == w["hash"]))
    places = places.select("doc_id", "text_hash", F.array_sort(F.concat("later", F.transform(seen, lambda w: w["pos"]))).alias("places"))
    # A stretch starts where no window before touches it, and ends where none after does.
    starts = F.filter("places", lambda pos, k: (k == 0) | (pos > F.get("places", k - 1) + WINDOW))
    lasts = F.filter("places", lambda pos, k: F.coalesce(F.get("places", k + 1) > pos + WINDOW, F.lit(True)))
    runs = F.zip_with(starts, lasts, lambda first, last: F.struct(first.alias("first"), (last + WINDOW).alias("end")))
    return places.where(F.size("places") > 0).select("doc_id", "text_hash", runs.alias("runs"))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 0) -> DataFrame:
    """(row, text, n_removed): each row of ``docs`` as a struct, its text without repeated passages, and the lines cut.

    Repeated stretches of fewer than ``least_words`` words stay; by default all go.
    """
    runs = repeated_stretches(docs, id_col, text_col).withColumnRenamed("doc_id", "id")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.hash(F.col(text_col)).alias("text_hash"))
    text = F.col(f"row.{text_col}")
    # Only texts with repeated lines are split again.
    joined = rows.join(runs, ["id", "text_hash"], "left").withColumn("lines", F.when(F.col("runs").isNotNull(), lines_of(text)))

    def between(first: Column, end: Column) -> Column:
        return F.array_join(F.slice("lines", first + 1, end - first), "")

    def words(run: Column) -> Column:
        passage = between(run["first"], run["end"])
        return F.length(passage) - F.length(F.translate(passage, " \n", "")) + 1

    if least_words:
        joined = joined.withColumn("runs", F.filter("runs", lambda r: words(r) >= least_words))
    ends = F.concat(F.array(F.lit(0)), F.transform("runs", lambda r: r["end"]))
    starts = F.concat(F.transform("runs", lambda r: r["first"]), F.array(F.size("lines")))
    kept = F.array_join(F.zip_with(ends, starts, between), "")
    removed = F.aggregate("runs", F.lit(0), lambda n, r: n + r["end"] - r["first"])
    changed = F.coalesce(F.size("runs") > 0, F.lit(False))
    return joined.select(
        "row",
        F.when(changed, kept).otherwise(text).alias("text"),
        F.when(changed, removed).otherwise(0).cast("long").alias("n_removed"),
    )


def deduplicated_lines(documents: DataFrame) -> DataFrame:
    """Every document's text without passages that an earlier document has: (doc_id, text, n_removed)."""
    return without_repeats(documents.select("doc_id", "text")).select("row.doc_id", "text", "n_removed")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with shortened texts and their new ``n_chars``; all rows and columns stay."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    columns = [new[c].alias(c) if c in new else F.col(f"row.`{c}`").alias(c) for c in documents.columns]
    return without_repeats(documents).select(*columns)
