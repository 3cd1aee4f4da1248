"""Secrets in texts, judged by who holds them.

Three kinds are always reported, leftmost first and without overlaps per kind:
``assign`` (a value given to a password, secret, token or API key), ``access``
(access key ids) and ``hex`` (long runs of hexadecimal digits). A fourth,
``random``, is a wider net for strings that look generated. A string alone can't
tell a live credential from an example that everyone copies, so the values of all
candidates are counted over the corpus by distinct repositories and owners. A
value that one owner holds is live, in however many repositories. A value of up to
``OWNERS`` owners, or of none that is known, is live in at most ``REPOSITORIES``
repositories. A ``random`` candidate is reported only if its value is live.

Spans count code points, ends excluded. Null texts are empty. A null owner or
repository does not count as one.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medreg.llm.frames import cut

OWNERS, REPOSITORIES = 2, 20
KINDS = ("assign", "access", "hex", "random")
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(?:(?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_BITS = 3.5  # entropy per character from which a run looks generated


def _generated(run: str) -> bool:
    if not (any(c.isdigit() for c in run) and any(c.isalpha() for c in run)):
        return False
    return -sum(n / len(run) * math.log2(n / len(run)) for n in Counter(run).values()) >= _BITS


def candidates(text: str) -> list[tuple[int, int, int, str]]:
    """Start, kind, end and value of every candidate, in order."""
    found, low = [], text.lower()
    if any(name in low for name in _NAMES):
        found += [(m.start(), 0, m.end(), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    runs = list(_RUN.finditer(text))
    for run in runs:  # holds every long run of hexadecimal digits
        found += [(run.start() + m.start(), 2, run.start() + m.end(), m[0]) for m in _HEX.finditer(run[0])]
    taken = [(start, end) for start, _, end, _ in found]
    found += [(run.start(), 3, run.end(), run[0]) for run in runs
              if _generated(run[0]) and not any(a < run.end() and run.start() < b for a, b in taken)]
    return sorted(found)


def _scan(batches):
    for batch in batches:
        found = [[{"start": a, "kind": k, "end": b, "hash": sha256(v.encode()).hexdigest()} for a, k, b, v in candidates(t.as_py() or "")]
                 for t in batch.column("text")]
        kind = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("hash", pa.string())])
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, pa.list_(kind))],
                                         names=["doc_id", "repository", "owner", "found"])


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "doc_id",
                 owner_col: str = "source") -> DataFrame:
    """``doc_id`` and ``secrets`` of every document: start, kind (place in ``KINDS``),
    end, the SHA-256 ``hash`` of the value, and whether the value is live. Values themselves
    never leave the task that reads the text, so none is written to disk."""
    found = cut(docs.select(F.col(id_col).alias("doc_id"), F.col(repository_col).cast("string").alias("repository"),
                            F.col(owner_col).cast("string").alias("owner"), F.col(text_col).alias("text"))
                .mapInArrow(_scan, "doc_id long, repository string, owner string, "
                                   "found array<struct<start:long,kind:int,end:long,hash:string>>")
                .withColumn("number", F.monotonically_increasing_id()))
    single = (found.select("number", "repository", "owner", F.explode("found").alias("secret"))
              .withColumn("hash", F.col("secret.hash")))
    held = (single.groupBy("hash").agg(F.count_distinct("owner").alias("owners"),
                                       F.count_distinct("repository").alias("repositories"))
            .select("hash", F.expr(f"owners = 1 or owners <= {OWNERS} and repositories <= {REPOSITORIES}").alias("live")))
    judged = (single.join(held, "hash").filter(f"live or secret.kind < {KINDS.index('random')}")
              .groupBy("number").agg(F.array_sort(F.collect_list(F.struct("secret.*", "live"))).alias("secrets")))
    empty = F.array().cast(judged.schema["secrets"].dataType)
    return (found.join(judged, "number", "left")
            .select("doc_id", F.coalesce("secrets", empty).alias("secrets")))
