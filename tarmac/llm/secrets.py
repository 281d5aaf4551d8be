"""Secret scan: credentials in texts, told apart from examples by who else holds them.

Candidates are located by pattern in every whole text. Their values are hashed
and counted over the whole corpus by distinct repository and owner: a value that
many owners hold is a copied example, a value that one owner holds looks live.
Long mixed tokens without a keyword are reported and judged in the same way.

Built-in expressions only. Null texts count as empty; null repositories and
owners count as one repository and owner named "". Repeated rows are reported
once each and count once towards the frequencies of their repository.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.common import joined_by_frequency, stored, text_rows

# Kind, pattern, group that holds the secret value, and its least length.
PATTERNS = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
# Tokens without a keyword: long, with upper and lower case letters and digits.
OPAQUE = ("opaque", r"[A-Za-z0-9+/_-]{32,}", 0, 32)
RULES = {**PATTERNS, OPAQUE[0]: OPAQUE[1:]}


def matches(text: Column, pattern: str, group: int, least: int, rank: int) -> Column:
    """All matches of ``pattern`` in ``text``, left to right without overlap.

    Each has its number ``at``, the code points between it and the match before
    (``gap``), its own (``size``), and the hash of its value, null if that is too short.
    """
    parts = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
        F.split(text, pattern, -1).alias("between"),
    )

    def match(part: Column, at: Column) -> Column:
        value, fits = part["value"], F.length(part["value"]) >= least
        if rank == len(PATTERNS):
            fits = fits & value.rlike("[A-Z]") & value.rlike("[a-z]") & value.rlike("[0-9]")
        return F.struct(
            F.lit(rank).alias("rank"),
            at.alias("at"),
            F.length(part["between"]).alias("gap"),
            F.coalesce(F.length(part["whole"]), F.lit(0)).alias("size"),
            F.when(fits, F.sha2(value, 256)).alias("value_hash"),
        )

    none = F.array().cast("array<struct<rank:int,at:int,gap:int,size:int,value_hash:string>>")
    return F.when(text.rlike(pattern), F.transform(parts, match)).otherwise(none)


def candidates(docs: DataFrame, id_col: str, text_col: str, repo_col: str, owner_col: str) -> DataFrame:
    """One row per document: (row_id, doc_id, repo, owner, matches)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.monotonically_increasing_id().alias("row_id"),
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(repo_col).cast("string"), F.lit("")).alias("repo"),
        F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
        F.concat(*[matches(text, *rule, rank) for rank, rule in enumerate(RULES.values())]).alias("matches"),
    )


def located(found: DataFrame) -> DataFrame:
    """One row per candidate span: (row_id, repo, owner, value_hash, start, rank, end).

    A match ends where the gaps and matches up to it add up to. Tokens without a
    keyword that overlap another span are left out.
    """
    each = found.select("row_id", "repo", "owner", F.explode("matches").alias("m")).select("row_id", "repo", "owner", "m.*")
    upto = Window.partitionBy("row_id", "rank").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap") + F.col("size")).over(upto)
    spans = each.withColumn("end", end).withColumn("start", F.col("end") - F.col("size")).where("value_hash is not null")
    keyword = F.col("rank") < len(PATTERNS)
    earlier = Window.partitionBy("row_id").orderBy("start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    later = Window.partitionBy("row_id").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    spans = spans.withColumns({"reach": F.max(F.when(keyword, F.col("end"))).over(earlier), "next": F.min(F.when(keyword, F.col("start"))).over(later)})
    overlaps = F.coalesce(F.col("reach") > F.col("start"), F.lit(False)) | F.coalesce(F.col("next") < F.col("end"), F.lit(False))
    return spans.where(keyword | ~overlaps).select("row_id", "repo", "owner", "value_hash", "start", "rank", "end")


def ownership(spans: DataFrame) -> DataFrame:
    """(value_hash, n_repos, n_owners, n_spans) over all spans; each level is pre-aggregated before it is shuffled."""
    repos = spans.groupBy("value_hash", "owner", "repo").agg(F.count(F.lit(1)).alias("n"))
    owners = repos.groupBy("value_hash", "owner").agg(F.count(F.lit(1)).alias("repos"), F.sum("n").alias("n"))
    return owners.groupBy("value_hash").agg(F.sum("repos").alias("n_repos"), F.count(F.lit(1)).alias("n_owners"), F.sum("n").alias("n_spans"))


def find_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    repo_col: str = "repo",
    owner_col: str = "owner",
    example_owners: int = 3,
) -> DataFrame:
    """Secrets of every document, with the verdict of their corpus-wide ownership.

    Returns one row per row of ``docs``: doc_id and ``secrets``, an array of
    (start, rank, kind, end, value_hash, n_repos, n_owners, example) in text
    order; offsets are code points, ends exclusive. ``example`` is true from
    ``example_owners`` distinct owners on. An empty table gives an empty result.
    """
    found = stored(candidates(docs, id_col, text_col, repo_col, owner_col), "secret-candidates")
    spans = stored(located(found), "secret-spans")
    judged = joined_by_frequency(spans, stored(ownership(spans), "secret-owners"), "value_hash", "n_spans")
    kind = F.element_at(F.array(*map(F.lit, RULES)), F.col("rank") + 1)
    judged = judged.withColumns({"kind": kind, "example": F.col("n_owners") >= example_owners})
    fields = ["start", "rank", "kind", "end", "value_hash", "n_repos", "n_owners", "example"]
    per_row = judged.groupBy("row_id").agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("secrets"))
    none = F.array().cast(per_row.schema["secrets"].dataType)
    return found.select("row_id", "doc_id").join(per_row, "row_id", "left").select("doc_id", F.coalesce("secrets", none).alias("secrets"))


def redacted(text: Column, secrets: Column) -> Column:
    """``text`` with every non-example span in ``secrets`` replaced by ``[secret]``; overlapping spans become one."""
    live = F.filter(secrets, lambda s: ~s["example"])

    def step(state: Column, s: Column) -> Column:
        gap = F.when(
            s["start"] >= state["at"],
            F.concat(F.substring(text, state["at"] + 1, (s["start"] - state["at"]).cast("int")), F.lit("[secret]")),
        ).otherwise("")
        return F.struct(F.greatest(state["at"], s["end"].cast("int")).alias("at"), F.concat(state["out"], gap).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(live, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))


def secret_scan(documents: DataFrame) -> DataFrame:
    """Secrets per document of ``documents``, with digests of the keyword and key spans.

    A source is an owner and each of its languages a repository. ``n_example``
    and ``n_live`` count the spans by the verdict of their ownership.
    """
    repos = text_rows(documents, "doc_id", "text", "source", "lang").withColumn("repo", F.concat_ws("/", "source", "lang"))
    found = find_secrets(repos, owner_col="source")
    name = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    base = F.filter("secrets", lambda s: s["rank"] < len(PATTERNS))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(F.array_join(F.transform(base, name), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("secrets", name), ",").alias("spans"),
        F.size(F.filter("secrets", lambda s: s["example"])).cast("long").alias("n_example"),
        F.size(F.filter("secrets", lambda s: ~s["example"])).cast("long").alias("n_live"),
    )
