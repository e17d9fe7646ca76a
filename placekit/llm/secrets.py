"""Finding leaked credentials in every version of every text, scanning no text twice.

A text is known by the digest of its content. A ledger records which digests were scanned for
which version of which rule, with what was found. A scan looks only for pairs of text and rule
version that the ledger lacks, however many paths or versions share a text, and findings are then
joined back to all of them. A changed pattern is a new version of its rule, so everything is
scanned again for that rule alone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placekit.llm.storage import as_bytes, slices, stored
from placekit.sources.versioned import AppendOnlyTable


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern whose ``group`` must have at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    any_case: bool = False

    @property
    def version(self) -> str:
        """The kind with a digest of all that decides what the rule finds."""
        content = repr((self.pattern, self.group, self.least, self.any_case))
        return f"{self.kind}@{hashlib.sha256(content.encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Start and end of every match, counted in characters."""
        found = re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0)).finditer(text)
        return [m.span() for m in found if m.end(self.group) - m.start(self.group) >= self.least]


ASSIGNED = Rule(
    "assign",
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    group=2, least=8, any_case=True,
)
ACCESS_KEY = Rule("access", r"AKIA[A-Z0-9]+", least=16)
HEX_DIGITS = Rule("hex", r"[0-9a-f]{32,}")
#: Key blocks, passwords within URLs and signed web tokens.
PRIVATE_KEY = Rule("private_key", r"-----BEGIN (?:[A-Z]+ ){0,3}PRIVATE KEY-----[A-Za-z0-9+/=\s]*")
URL_PASSWORD = Rule("url_password", r"://[^\s/:@]{1,256}:[^\s/@]{1,256}@")
WEB_TOKEN = Rule("web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}")

RULES = (ASSIGNED, ACCESS_KEY, HEX_DIGITS, PRIVATE_KEY, URL_PASSWORD, WEB_TOKEN)

_FINDING = T.StructType().add("start", "long").add("end", "long").add("rule", "string")
_LEDGER = (
    T.StructType().add("blob", "binary").add("rules", T.ArrayType(T.StringType())).add("findings", T.ArrayType(_FINDING))
)


def _blob(text: str) -> Column:
    return F.unhex(F.sha2(F.coalesce(F.col(text).cast("binary"), F.lit(b"")), 256))


class SecretLedger:
    """What was scanned and found so far, kept as committed batches in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, rules: Sequence[Rule] = RULES):
        self._spark = spark
        self._rules = {rule.version: rule for rule in rules}
        self._log = AppendOnlyTable(spark, folder, _LEDGER)

    def _unseen(self, named: DataFrame) -> DataFrame:
        """(blob, path, rules): what to scan for which rules, at one of the paths that hold it."""
        blobs = named.groupBy("blob").agg(F.min("path").alias("path"))
        known = self._log.read().groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("known"))
        rules = F.array_except(F.array(*map(F.lit, self._rules)), F.coalesce("known", F.array().cast("array<string>")))
        return blobs.join(known, "blob", "left").select("blob", "path", rules.alias("rules")).where(F.size("rules") > 0)

    def scan(self, batch_id: str, versions: DataFrame, path: str = "doc_id", text: str = "text") -> DataFrame:
        """Scan what is new in ``versions`` and return (path, findings) for each of its rows.

        ``findings`` lists (start, rule_no, end, kind) by start, then in the order of the rules. A
        null text is empty, a null path is a path like others, repeated rows are returned as often
        as they come, and an empty table gives an empty result. A batch that is already committed
        is not scanned again.
        """
        # The paths with their digests are stored, as they are needed before and after the scan.
        named = stored(self._spark, versions.select(F.col(path).alias("path"), _blob(text).alias("blob")), "blob-paths")
        if batch_id not in self._log.committed_batches():
            unseen = stored(self._spark, self._unseen(named), "unseen-blobs")
            texts = versions.select(F.col(path).alias("at"), _blob(text).alias("content"), F.col(text).alias("text"))
            found = texts.join(unseen, F.col("content").eqNullSafe(F.col("blob")) & F.col("at").eqNullSafe(F.col("path")))
            # Only where a whole row comes twice is its text scanned twice.
            self._log.append(self._scanned(found.select("blob", "rules", "text")).dropDuplicates(["blob"]), batch_id)
        return self.findings(named).withColumnRenamed("path", path)

    def _scanned(self, texts: DataFrame) -> DataFrame:
        rules = self._rules

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, 2):
                    found = []
                    for wanted, raw in zip(part.column(1).to_pylist(), as_bytes(part.column(2))):
                        whole = raw.decode("utf-8", "replace")
                        found.append([(*span, name) for name in wanted for span in rules[name].spans(whole)])
                    schema = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("rule", pa.string())]))
                    rows = [[{"start": s, "end": e, "rule": r} for s, e, r in spans] for spans in found]
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), part.column(1), pa.array(rows, schema)], _LEDGER.names
                    )

        return texts.mapInArrow(run, _LEDGER)

    def findings(self, named: DataFrame) -> DataFrame:
        """(path, findings) for every row of ``named`` (path, blob), from the ledger alone."""
        order = F.array(*map(F.lit, self._rules))
        found = self._log.read().where(F.size("findings") > 0).groupBy("blob").agg(
            F.flatten(F.collect_list("findings")).alias("found")
        )
        current = F.filter("found", lambda f: F.array_contains(order, f.rule))
        listed = F.transform(current, lambda f: F.struct(
            f.start.alias("start"), F.array_position(order, f.rule).alias("rule_no"), f.end.alias("end"),
            F.substring_index(f.rule, "@", 1).alias("kind"),
        ))
        found = found.select("blob", F.array_sort(listed).alias("findings"))
        none = F.array().cast(found.schema["findings"].dataType)
        return named.join(found, "blob", "left").select("path", F.coalesce("findings", none).alias("findings"))


def span_list(findings: str, kinds: Sequence[str] | None = None) -> Column:
    """Findings as text, ``kind:start:end`` joined by commas; only those of ``kinds`` if given."""
    chosen = F.col(findings)
    if kinds is not None:
        chosen = F.filter(chosen, lambda f: f.kind.isin(*kinds))
    return F.array_join(F.transform(chosen, lambda f: F.concat_ws(":", f.kind, f.start, f.end)), ",")
