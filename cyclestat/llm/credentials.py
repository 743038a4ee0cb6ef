"""Secret scans that link the parts of a credential.

Assignments of secrets, access identifiers and long hexadecimal runs are
secrets by themselves. A user name, an address or a random-looking string
alone is not; it is reported when the part that completes it stands nearby.
Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclestat.session import ensure_checkpoint_dir

#: Parts of one credential stand within this many characters.
SCOPE_CHARS = 400

_VALUE = "[A-Za-z0-9+/_.=-]"
#: Kinds of secrets that stand alone: pattern, and the fewest characters of the match or of its value.
STRONG = {
    "assign": (rf"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?({_VALUE}+)""", 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]{24,}", 0, 24),
}
#: Kinds that need a complement.
WEAK = {
    "identifier": (r"""\b(?i:user(?:_?name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]+)""", 1, 3),
    "endpoint": (r"""\b[a-z]{2,12}://[A-Za-z0-9.-]+\.[A-Za-z0-9:/._-]+""", 0, 8),
    "random": (r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*+[0-9])(?=[a-z0-9+/]*+[A-Z])[A-Za-z0-9+/]{32,}+={0,2}+(?![A-Za-z0-9+/=])", 0, 32),
}
#: What each kind contributes to a credential, and what a weak kind needs nearby.
ROLES = {"assign": "secret", "hex": "secret", "random": "secret", "access": "name", "identifier": "name",
         "endpoint": "place"}
NEEDS = {"identifier": ["secret"], "endpoint": ["secret"], "random": ["name", "place"]}


def _worth_matching(text: Column, kind: str) -> Column:
    """Cheap tests that no text with a useful match of the kind fails, so that most texts skip its pattern."""
    sets = text.contains(":") | text.contains("=")
    names = text.contains("AKIA") | text.contains("://") | (sets & text.rlike(WEAK["identifier"][0]))
    return {"assign": sets, "access": text.contains("AKIA"), "identifier": sets, "endpoint": text.contains("://"),
            "random": names}.get(kind, F.lit(True))


def _pieces(text: Column, kind: str, pattern: str, group: int) -> Column:
    """For every match of a pattern: the characters since the last match, its own, and its value's."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    one = lambda gap, match, value: F.struct(
        F.lit(kind).alias("kind"), F.length(gap).alias("gap"), F.length(match).alias("size"),
        F.length(value).alias("value_size"))
    cut = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"), values.alias("value"))
    return F.when(_worth_matching(text, kind) & text.rlike(pattern), F.transform(
        F.filter(cut, lambda x: x["match"].isNotNull()), lambda x: one(x["gap"], x["match"], x["value"])))


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE_CHARS) -> DataFrame:
    """Find secrets and linked weak candidates: one row per span (id, ``kind``, ``start``, ``end``, ``strong``).

    Positions are code points, the end exclusive. Matches of a kind are the
    leftmost that do not overlap. A weak candidate is reported when a part it
    needs starts within ``scope`` characters and no strong span overlaps it.
    Null and empty texts have no spans, rows without an id are left out, and
    repeated rows count once.
    """
    kinds = {**STRONG, **WEAK}
    text = F.col("text")
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where("id is not null")
    # One array per kind, so that every text is read once.
    found = found.select("id", F.explode(F.filter(F.array(
        *(_pieces(text, kind, pattern, group) for kind, (pattern, group, _) in kinds.items())),
        lambda pieces: pieces.isNotNull())).alias("pieces"))
    found = found.select("id", F.posexplode("pieces").alias("place", "piece")).select("id", "place", "piece.*")
    found = found.dropDuplicates(["id", "kind", "place"]).checkpoint()  # few rows, used more than once below
    reached = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("id", "kind").orderBy("place"))
    least = F.create_map(*(F.lit(x) for kind, (_, _, size) in kinds.items() for x in (kind, size)))
    spans = found.withColumn("end", reached).where(F.col("value_size") >= least[F.col("kind")]).select(
        "id", "kind", (F.col("end") - F.col("size")).alias("start"), "end",
        F.col("kind").isin(list(STRONG)).alias("strong"))

    # A strong span that begins at or before a weak one, or inside it, overlaps it.
    order = Window.partitionBy("id").orderBy("start")
    spans = spans.withColumns({
        "covered": F.max(F.when(F.col("strong"), F.col("end"))).over(order.rangeBetween(Window.unboundedPreceding, 0)),
        "next": F.min(F.when(F.col("strong"), F.col("start"))).over(order.rangeBetween(0, Window.unboundedFollowing))})
    free = ~F.coalesce(F.col("covered") > F.col("start"), F.lit(False)) \
        & ~F.coalesce(F.col("next") < F.col("end"), F.lit(False))
    spans = spans.where(F.col("strong") | free).drop("covered", "next")

    # The interval join: parts meet by scope-wide cells of the text, of which only the outermost starts matter.
    role = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    cell = F.floor(F.col("start") / scope)
    parts = spans.groupBy("id", cell.alias("cell"), role[F.col("kind")].alias("role")).agg(
        F.min("start").alias("low"), F.max("start").alias("high"))
    need = F.create_map(*(x for kind, roles in NEEDS.items() for x in (F.lit(kind), F.array(*map(F.lit, roles)))))
    asked = spans.where(~F.col("strong")).select("id", "kind", "start", "end", F.explode(need[F.col("kind")]).alias("role"), cell.alias("own"))
    asked = asked.withColumn("cell", F.explode(F.array(F.col("own") - 1, F.col("own"), F.col("own") + 1)))
    near = (F.col("cell") == F.col("own")) | ((F.col("cell") < F.col("own")) & (F.col("high") >= F.col("start") - scope)) \
        | ((F.col("cell") > F.col("own")) & (F.col("low") <= F.col("start") + scope))
    linked = asked.join(parts, ["id", "cell", "role"]).where(near).select("id", "kind", "start", "end").distinct()
    return spans.where("strong").unionByName(linked.withColumn("strong", F.lit(False))).withColumnRenamed("id", id_col)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: how many of each strong kind, and where all spans are."""
    ensure_checkpoint_dir(spark)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    rank = F.create_map(*(F.lit(x) for i, kind in enumerate([*STRONG, *WEAK]) for x in (kind, i)))
    entry = F.struct("start", rank[F.col("kind")].alias("rank"), "strong",
                     F.concat_ws(":", "kind", "start", "end").alias("span"))
    count = lambda kind: F.count_if(F.col("kind") == kind)
    found = secret_spans(docs).groupBy("doc_id").agg(
        *(count(kind).alias(f"n_{kind}") for kind in STRONG), F.array_sort(F.collect_list(entry)).alias("all"))
    joined = lambda spans: F.concat_ws(",", F.transform(spans, lambda x: x["span"]))
    none = F.array().cast(found.schema["all"].dataType)
    every = F.coalesce("all", none)
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", *(F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}") for kind in STRONG),
        F.sha2(joined(F.filter(every, lambda x: x["strong"])), 256).alias("base_sha256"), joined(every).alias("spans"))
