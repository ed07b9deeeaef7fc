"""Secret scans: certain patterns, and weak credential parts that count only together.

Passwords in assignments, access keys and long hexadecimal strings are reported wherever they
stand. A credential often comes in parts, though, none of which proves anything alone: an
identifier, a random-looking token, the address of a service. Within a scope, a stretch of
text whose parts follow each other closely, such a token is reported when an identifier or
an address stands with it, and a client identifier when a secret does. All of it is built-in
expressions, and each text is settled in its own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.spans import groups, let, match_spans, running

# Certain kinds in order of report: expression, the group whose length counts, least length.
ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = {
    "assign": (ASSIGNED, 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    # Runs of 32 or more are the long ones among all runs.
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
# Weak parts: identifiers, tokens that mix letters and digits, and service addresses.
IDENTIFIER = r"""(?i)(?:client|account|tenant|app|user|key)_?(?:id|name)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{4,}"""
TOKEN = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
ADDRESS = r"""https?://[^\s"'<>]+"""
# Parts with at most so many code points between them share a scope.
SCOPE_GAP = 200
REDACTED = "[secret]"

_SPAN = "struct<start:int,rank:int,end:int,kind:string>"


def _none() -> Column:
    return F.array().cast(f"array<{_SPAN}>")


def _spans(text: Column, kind: str, rank: int, pattern: str, group: int = 0, least: int = 1) -> Column:
    kept = F.filter(match_spans(text, F.lit(pattern), group), lambda s: F.length(s["value"]) >= least)
    return F.transform(kept, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def _linked(parts: Column) -> Column:
    """The weak parts that complementary ones support, scope by scope."""
    certain = lambda part: part["rank"] < len(KINDS)
    # How far the parts up to each one reach, and the certain ones among them.
    reach = lambda part, end, covered: F.struct(part.alias("part"), end.alias("end"), covered.alias("covered"))
    alone = F.transform(F.array_sort(parts), lambda part: reach(part, part["end"], F.when(certain(part), part["end"]).otherwise(0)))
    reached = running(alone, lambda earlier, later: reach(later["part"], F.greatest(earlier["end"], later["end"]), F.greatest(earlier["covered"], later["covered"])))
    scopes = groups(reached, lambda previous, this: this["part"]["start"] > previous["end"] + SCOPE_GAP)

    def supported(scope: Column) -> Column:
        # A weak part inside a certain one is that one.
        seen = F.transform(F.filter(scope, lambda r: certain(r["part"]) | (r["part"]["start"] >= r["covered"])), lambda r: r["part"])
        holds = lambda seen, *kinds: F.exists(seen, lambda part: part["kind"].isin(*kinds))
        secret = lambda seen: F.when(holds(seen, "access", "identifier", "address"), F.filter(seen, lambda part: part["kind"] == "token")).otherwise(_none())
        identifier = lambda seen: F.when(holds(seen, "assign", "hex", "token"), F.filter(seen, lambda part: part["kind"] == "identifier")).otherwise(_none())
        return let(seen, lambda seen: F.concat(secret(seen), identifier(seen)))

    return F.flatten(F.transform(scopes, supported))


def _listed(spans: Column) -> Column:
    """kind:start:end of each span, by start and then kind, comma-joined."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def with_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the array columns ``certain`` and ``linked`` of what each text holds.

    A span has start and end in code points, end exclusive, and its kind. A null or empty
    text has none. Columns of these two names are replaced; all others stay.
    """
    text = F.coalesce("text", F.lit(""))
    none = _none()
    spans = {kind: F.when(F.regexp_like(text, F.lit(rule[0])), _spans(text, kind, rank, *rule)).otherwise(none) for rank, (kind, rule) in enumerate(KINDS.items())}
    # Plain searches tell which texts can hold context for weak parts.
    has_context = F.contains(text, F.lit("://")) | F.contains(text, F.lit("AKIA")) | F.regexp_like(text, F.lit(IDENTIFIER))
    weak = F.concat(*(_spans(text, kind, len(KINDS) + i, pattern) for i, (kind, pattern) in enumerate({"identifier": IDENTIFIER, "token": TOKEN, "address": ADDRESS}.items())))
    found = docs.withColumn("certain", F.concat(*spans.values()))
    return found.withColumn("linked", F.when(has_context, _linked(F.concat("certain", weak))).otherwise(none))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """The secrets in each text of ``docs`` (doc_id, text); one row per input row.

    ``n_assign``, ``n_access`` and ``n_hex`` count the certain kinds, ``base_sha256`` is the
    SHA-256 of their list and ``spans`` lists all spans, each as kind:start:end. Other
    columns are ignored; a null text counts as empty.
    """
    found = with_secrets(docs.select("doc_id", "text")).drop("text")
    count = lambda kind: F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(_listed(F.col("certain")), 256).alias("base_sha256"), _listed(F.concat("certain", "linked")).alias("spans"))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mark; all rows and columns stay."""
    text = F.col("text")

    def cut(done: Column, span: Column) -> Column:
        start = F.greatest(span["start"], done["at"])
        piece = F.concat(F.substring(text, done["at"] + 1, start - done["at"]), F.lit(REDACTED))
        # A span that begins inside the one before it only extends what is cut.
        out = F.when(span["start"] < done["at"], done["out"]).otherwise(F.concat(done["out"], piece))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), out.alias("out"))

    rest = lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    # The scan's own columns must not replace the caller's.
    inner = docs.select(F.struct("*").alias("row"), "text")
    found = with_secrets(inner).withColumn("spans", F.array_sort(F.concat("certain", "linked")))
    clean = F.when(F.size("spans") > 0, F.reduce("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut, rest)).otherwise(text)
    return found.select(F.col("row").withField("text", clean).alias("row")).select("row.*")
