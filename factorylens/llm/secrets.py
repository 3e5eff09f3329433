"""Secret scans: find candidates by pattern, then tell copied examples from live ones by who holds them.

A credential printed in a manual turns up in many sources, or in many texts of
one source; a live one stays with few.  Candidates are hashed and counted by
distinct owners and distinct texts over the whole corpus.  Everything here is DataFrame functions; values leave the texts as
hashes only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorylens.session import materialize

# Kind: pattern, the group that holds the value, the shortest value.
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
_SPANS = "array<struct<start: int, rank: int, end: int, kind: string, hash: long, length: int, mixed: boolean>>"
# Matches whose places are gathered at once.
_PIECE = 256
# Long mixed strings: secrets only while few hold them.
OWNED = (r"[A-Za-z0-9+/_-]{20,}", 0, 20)


def _starts(matches: Column) -> Column:
    """Where each match starts, from ``gap`` (characters before it) and ``size``, by one running sum.

    Places are gathered in pieces, as every step copies the array it adds to.
    """
    def place(so_far: Column, m: Column) -> Column:
        start = so_far["at"] + m["gap"]
        return F.struct((start + m["size"]).alias("at"), F.array_append(so_far["found"], start).alias("found"))

    def piece(so_far: Column, part: Column) -> Column:
        here = F.aggregate(part, F.struct(so_far["at"].alias("at"), F.array().cast("array<int>").alias("found")), place)
        return F.struct(here["at"].alias("at"), F.array_append(so_far["found"], here["found"]).alias("found"))

    parts = F.transform(F.sequence(F.lit(0), F.floor(F.size(matches) / _PIECE).cast("int")), lambda k: F.slice(matches, k * _PIECE + 1, _PIECE))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<int>>").alias("found"))
    return F.flatten(F.aggregate(parts, nothing, piece)["found"])


def spans(text: Column, kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """Array of (start, rank, end, kind, hash) for the matches of ``pattern``, in code points.

    The texts between matches and the matches themselves alternate, so their
    lengths give the places.
    """
    def span(found: Column) -> Column:
        return F.struct(found["start"].alias("start"), F.lit(rank).alias("rank"), (found["start"] + found["size"]).alias("end"),
                        F.lit(kind).alias("kind"), F.xxhash64(found["value"]).alias("hash"),
                        F.char_length(found["value"]).alias("length"), _mixed(found["value"]).alias("mixed"))

    def placed(matches: Column) -> Column:
        return F.filter(F.transform(F.arrays_zip(
            matches["size"].alias("size"), matches["value"].alias("value"), _starts(matches).alias("start")), span), lambda s: s["length"] >= least)

    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    sizes = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.char_length)
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    matches = F.arrays_zip(F.slice(gaps, 1, F.size(sizes)).alias("gap"), sizes.alias("size"), values.alias("value"))
    # The transform binds the matches to a name: a text is cut once, however many it holds.
    found = F.flatten(F.transform(F.array(matches), placed))
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(_SPANS))


def _mixed(value: Column) -> Column:
    """Whether a string mixes digits with both cases."""
    return value.rlike("[0-9]") & value.rlike("[a-z]") & value.rlike("[A-Z]")


def _written(found: Column) -> Column:
    return F.concat_ws(",", F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def scan(docs: DataFrame, owner: str = "source", shared_by: int = 3) -> DataFrame:
    """Find secrets in every text and say which look live.

    Returns one row per row of ``docs``: ``doc_id``; the number of spans of
    each kind in ``KINDS``; ``base_spans`` and ``spans`` as kind:start:end in
    order of start, the latter with long mixed strings that are not widely
    copied; ``n_owned`` and ``n_shared``, candidates that are not and that are.
    Widely copied is what ``shared_by`` owners or different texts hold, or more.  Null texts count as empty, a null owner is one owner,
    other columns are ignored, and an empty table gives no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    base = F.array_sort(F.concat(*[spans(text, kind, i, *rule) for i, (kind, rule) in enumerate(KINDS.items())]))
    long = F.filter(spans(text, "owned", len(KINDS), *OWNED), lambda s: s["mixed"])
    found = materialize(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce(F.col(owner).cast("string"), F.lit("\0")).alias("owner"),
        F.xxhash64(text).alias("content"), base.alias("base"), long.alias("long")), "candidates")
    apart = F.filter("long", lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    each = found.select("row", "owner", "content", F.explode(F.concat("base", apart)).alias("span"))
    # Partial distinct counts come first, so a string that everyone copies reaches no task whole.
    holders = materialize(each.groupBy(F.col("span.hash").alias("hash")).agg(
        F.greatest(F.countDistinct("owner"), F.countDistinct("content")).alias("holders")), "holders")
    few = F.col("holders") < shared_by
    judged = each.join(holders, F.col("span.hash") == F.col("hash")).groupBy("row").agg(
        F.array_sort(F.collect_list(F.when((F.col("span.rank") < len(KINDS)) | few, F.col("span")))).alias("all"),
        F.count_if(few).alias("n_owned"), F.count_if(~few).alias("n_shared"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.join(judged, "row", "left").select(
        "doc_id", *map(count, KINDS), _written(F.col("base")).alias("base_spans"),
        F.coalesce(_written(F.col("all")), F.lit("")).alias("spans"),
        F.coalesce("n_owned", F.lit(0)).alias("n_owned"), F.coalesce("n_shared", F.lit(0)).alias("n_shared"))
