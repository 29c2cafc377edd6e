"""Scan contents for secrets once, however often and wherever they occur.

Every version of a file is addressed by the hash of its content, its blob. A
ledger table holds which blob was scanned under which rule version, with the
findings. A scan reads only blobs that the ledger lacks under the current rule
versions, and joins the findings back to every path and version with that
content.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.llm.storage import written


class Rule(NamedTuple):
    """A kind of secret: ``pattern`` finds it; group ``group`` must have ``least`` characters."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1


BASE_KINDS = ("assign", "access", "hex")
#: Patterns have no anchors or lookarounds: a match's text matches wherever it stands.
RULES = (
    Rule("assign", 1, r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("hub_token", 1, r"gh[pousr]_[A-Za-z0-9]{36,}"),
)

_SPANS = "array<struct<start:int,rank:int,end:int,kind:string,version:int>>"


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """Spans of all matches of one rule, in code points.

    The text is split at the matches, so a match starts where the lengths of all
    pieces and matches before it end. Appending copies an array, so spans are added
    up in runs of about the square root of their number, which are then put together.
    """
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    part = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else whole
    lengths = lambda pieces: F.transform(pieces, lambda p: F.length(p))
    found = F.arrays_zip(lengths(F.split(text, rule.pattern, -1)).alias("gap"), lengths(whole).alias("whole"), lengths(part).alias("part"))
    none = F.array().cast(_SPANS)

    def place(state: Column, m: Column) -> Column:
        start = state["end"] + m["gap"]
        # The piece behind the last match has no match of its own.
        end = start + F.coalesce(m["whole"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"))
        spans = F.when(m["part"] >= rule.least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("end"), spans.alias("spans"))

    def in_runs(found: Column) -> Column:
        run = F.ceil(F.sqrt(F.size(found))).cast("int")

        def add_run(state: Column, i: Column) -> Column:
            own = F.aggregate(F.slice(found, i * run + 1, run), F.struct(state["end"].alias("end"), none.alias("spans")), place)
            # As the only element of an array, a value is worked out once for all its uses.
            return F.transform(F.array(own), lambda o: F.struct(o["end"].alias("end"), F.concat(state["runs"], F.array(o["spans"])).alias("runs")))[0]

        start = F.struct(F.lit(0).alias("end"), F.array().cast(f"array<{_SPANS}>").alias("runs"))
        return F.aggregate(F.sequence(F.lit(0), run - 1), start, add_run, lambda state: F.flatten(state["runs"]))

    return F.when(F.size(whole) > 0, F.transform(F.array(found), in_runs)[0]).otherwise(none)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


class SecretLedger:
    """Findings by blob and rule version, kept as a Parquet table under ``path``."""

    SCHEMA = f"blob binary, rules array<string>, spans {_SPANS}"

    def __init__(self, spark: SparkSession, path: str, rules: tuple[Rule, ...] = RULES):
        self.spark, self.path, self.rules = spark, path, rules
        self.names = [f"{rule.kind}@{rule.version}" for rule in rules]
        # An empty part makes the table readable before anything was scanned.
        spark.createDataFrame([], self.SCHEMA).write.mode("append").parquet(path)

    def entries(self) -> DataFrame:
        """Ledger rows: a blob, the rule versions of one scan, and the spans they found."""
        return self.spark.read.schema(self.SCHEMA).parquet(self.path)

    def scan(self, versions: DataFrame, id_col: str = "path", text_col: str = "text") -> DataFrame:
        """Scan what is new in ``versions`` and return ``(id, spans)`` for every row.

        ``spans`` are sorted by start and then by the rules' order (``rank``); they
        count code points, the end being exclusive. A null text counts as empty.
        Rows may repeat or share an id; each gets the findings of its own content.
        An empty table gives no rows and adds nothing to the ledger.
        """
        text = F.coalesce(F.col(text_col), F.lit(""))
        v = versions.select(F.col(id_col).alias("id"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("blob"))
        paths = written(v.select("id", "blob"), "blob-paths")
        self._scan_unseen(v, paths)

        current = F.array(*[F.lit(n) for n in self.names])
        wanted = F.filter("spans", lambda s: F.array_contains(current, F.concat_ws("@", s["kind"], s["version"])))
        found = self.entries().select("blob", wanted.alias("spans")).where(F.size("spans") > 0)
        found = found.groupBy("blob").agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"))
        # Of equal neighbours one stays; distinct arrays of structs would compare all pairs.
        found = found.withColumn("spans", F.filter("spans", lambda s, i: (i == 0) | (s != F.get("spans", i - 1))))
        spans = F.coalesce("spans", F.array().cast(_SPANS))
        return paths.join(found, "blob", "left").select(F.col("id").alias(id_col), spans.alias("spans"))

    def _scan_unseen(self, v: DataFrame, paths: DataFrame) -> None:
        """Add the missing pairs of blob and rule version, reading one copy of each blob."""
        current = F.array(*[F.lit(n) for n in self.names])
        known = self.entries().groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("known"))
        one_each = paths.groupBy("blob").agg(F.min("id").alias("one"))
        missing = F.array_except(current, F.coalesce("known", F.array().cast("array<string>")))
        todo = one_each.join(known, "blob", "left").select(F.col("blob").alias("b"), "one", missing.alias("missing")).where(F.size("missing") > 0)
        fresh = v.join(todo, (F.col("blob") == F.col("b")) & F.col("id").eqNullSafe(F.col("one")))
        nothing = F.array().cast(_SPANS)
        found = [
            F.when(F.array_contains("missing", name), _spans(F.col("text"), rule, rank)).otherwise(nothing)
            for rank, (name, rule) in enumerate(zip(self.names, self.rules))
        ]
        fresh.select("blob", F.col("missing").alias("rules"), F.concat(*found).alias("spans")).write.mode("append").parquet(self.path)
