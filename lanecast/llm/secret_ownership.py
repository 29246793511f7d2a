"""Secret scan that tells copied examples from live-looking credentials by who holds them.

A key pasted from a manual turns up under many owners; a real one stays with its owner. The scan
locates credential patterns in whole texts, counts the distinct repositories and owners of every
value over the whole corpus, and classes each finding by these counts. Values are compared by their
hashes, so no stored table holds a credential in clear text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from lanecast.session import materialize
from lanecast.sources.tables import read_table

#: Kinds in report order: pattern, and the group that holds the credential itself.
PATTERNS = {
    "assign": (r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2),
    "access": (r"AKIA[A-Z0-9]{14,}", 0),
    "hex": (r"[0-9a-f]{16,}", 0),
    "owned": (r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{24,}", 0),
}
ASSIGNED_LENGTH = 12
#: A value held by more owners or repositories than this is an example that people copy.
MAX_OWNERS = 2
MAX_REPOSITORIES = 4
#: Where letters meet digits, or lower case is followed by upper case: frequent in random strings, rare in words.
CHANGE = "(?<=[a-z])(?=[A-Z])|(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])"
#: A random string has at least one such place for this many characters; names and addresses made of words have fewer.
CHARACTERS_PER_CHANGE = 5


def _candidate(kind: str, value: Column) -> Column:
    """What is kept of a matched value: hash and length, whether it counts, and whether it looks random.

    A plain word after ``secret:`` counts as found but is no live credential.
    """
    random = F.lit(True)
    wanted = F.lit(True)
    if kind == "assign":
        wanted = F.length(value) >= ASSIGNED_LENGTH
        random = value.rlike("[0-9]|[a-z][A-Z]")
    elif kind == "owned":
        wanted = (value.rlike("[0-9]") & value.rlike("[a-z]") & value.rlike("[A-Z]")
                  & (CHARACTERS_PER_CHANGE * F.regexp_count(value, F.lit(CHANGE)) >= F.length(value)))
    return F.struct(F.sha2(value, 256).alias("hash"), F.length(value).alias("size"),
                    wanted.alias("wanted"), random.alias("random"))


def _matches(kind: str) -> Column:
    """Lengths of the matched strings, their credentials and the lengths of the text between them."""
    pattern, group = PATTERNS[kind]
    text = F.col("text")
    return F.when(text.rlike(pattern), F.struct(
        F.lit(kind).alias("kind"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("lengths"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), lambda v: _candidate(kind, v)).alias("values"),
        F.transform(F.split(text, pattern, -1), F.length).alias("gaps")))


def find_secrets(docs: DataFrame, repository: Column, owner: Column,
                 max_owners: int = MAX_OWNERS, max_repositories: int = MAX_REPOSITORIES) -> DataFrame:
    """Credential findings per row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id`` and ``findings``, an array of (start, rank, end, kind, hash, size, live) by
    start and kind. Offsets are code points, the end exclusive. The credential itself is the last
    ``size`` characters of the span, and ``hash`` its SHA-256. ``live`` is true while at most
    ``max_owners`` owners and ``max_repositories`` repositories hold the value and it is no plain word.
    Long random strings without a telling name (kind ``owned``) are reported only if live.

    Null and empty texts have no findings. Repeated rows give a result row each, and count as one
    holder. A null repository or owner is one holder of its own.
    """
    scanned = materialize(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        F.coalesce(repository.cast("string"), F.lit("")).alias("repository"),
        F.coalesce(owner.cast("string"), F.lit("")).alias("owner"),
        F.array_compact(F.array(*[_matches(kind) for kind in PATTERNS])).alias("found")), "secret-scan")
    each = (scanned.select("row", "repository", "owner", F.explode("found").alias("m"))
            .select("row", "repository", "owner", "m.kind",
                    F.posexplode(F.arrays_zip("m.lengths", "m.values", "m.gaps")).alias("i", "z"))
            .where(F.col("z.lengths").isNotNull()))
    before = Window.partitionBy("row", "kind").orderBy("i")
    rank = F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind"))
    spans = (each.withColumn("end", F.sum(F.col("z.lengths") + F.col("z.gaps")).over(before))
             .select("row", "repository", "owner", "kind", rank.alias("rank"), "z.values.*",
                     (F.col("end") - F.col("z.lengths")).alias("start"), "end")
             .where("wanted"))
    holders = (spans.select("hash", "repository", "owner").distinct().groupBy("hash")
               .agg(F.count_distinct("owner").alias("owners"),
                    F.count_distinct("owner", "repository").alias("repositories"))
               .select("hash", ((F.col("owners") <= max_owners)
                                & (F.col("repositories") <= max_repositories)).alias("few")))
    findings = (spans.join(holders, "hash").withColumn("live", F.col("few") & F.col("random"))
                .where((F.col("kind") != "owned") | F.col("live"))
                .groupBy("row").agg(F.array_sort(F.collect_list(
                    F.struct("start", "rank", "end", "kind", "hash", "size", "live"))).alias("findings")))
    return (scanned.select("row", "doc_id").join(findings, "row", "left")
            .select("doc_id", F.coalesce("findings", F.array().cast(findings.schema["findings"].dataType))
                    .alias("findings")))


def _span_list(findings: Column) -> Column:
    return F.concat_ws(",", F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])))


def source_of(docs: DataFrame) -> dict[str, Column]:
    """Who holds a document: its source owns it, one repository per source and language."""
    return {"owner": docs["source"], "repository": F.concat_ws("/", docs["source"], docs["lang"])}


def run_secret_ownership(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in every text of ``documents``, with live-looking and copied ones counted."""
    docs = read_table(spark, sf_dir, "documents")
    found = find_secrets(docs, **source_of(docs))

    def count(field: str, value: str | bool) -> Column:
        return F.size(F.filter("findings", lambda f: f[field] == value)).cast("long")

    return found.select(
        "doc_id", *[count("kind", kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(_span_list(F.filter("findings", lambda f: f["kind"] != "owned")), 256).alias("base_sha256"),
        _span_list(F.col("findings")).alias("spans"),
        count("kind", "owned").alias("n_owned"), count("live", True).alias("n_live"), count("live", False).alias("n_copied"))
