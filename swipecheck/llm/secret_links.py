"""Find credentials in texts, also those that only their parts give away.

Strong patterns count wherever they stand.  Weak parts (login names, short secrets, endpoints) are common in harmless
text and are reported only where complementary parts meet within one scope, found by an interval join of their positions.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipecheck.llm.batches import map_texts

_ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

_VALUE = r"""["']?[ \t]*[:=][ \t]*["']?"""
#: Weak parts of a credential by kind; the value follows the name, which may end a longer one (``DB_PASSWORD``).  An access
#: key names the login, a secret access key the secret.
_PARTS = {
    "login": re.compile(rf"""(?ai:(?<![a-z0-9])(?:user(?:name|_?id)?|login|account|client_?id|(?<!secret_)access_?key(?:_?id)?)){_VALUE}([^\s"',;]{{3,}})"""),
    "secret": re.compile(rf"""(?ai:(?<![a-z0-9])(?:password|passwd|pwd|pass|secret(?:_?access_?key)?|token|(?<!access_)key|api_?key|auth)){_VALUE}([^\s"',;]{{4,}})"""),
    "endpoint": re.compile(r"""(?a:\b(?:https?|jdbc:\w+|ssh|s3|ftp|postgres|mysql|redis|mongodb)://[^\s"'<>]+)"""),
}
#: An address that carries login and secret itself.
_IN_ADDRESS = re.compile(r"""(?a:\b[a-zA-Z][a-zA-Z0-9+.\-]{1,20}://([^\s/:@"'<>]+):([^\s/@"'<>]+)@[^\s"'<>]+)""")
Span = tuple[str, int, int]


def strong_spans(text: str) -> list[Span]:
    """Secrets that need no context: assignments of 12 or more characters, access key ids and long hex runs.

    Spans are (kind, start, end) in code points with the end exclusive, by start, then in the order of kinds above.
    """
    spans = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    return sorted(spans + [("hex", *m.span()) for m in _HEX.finditer(text)], key=lambda span: span[1])


def _meets(span: Span, others: list[Span], scope: int) -> bool:
    """Whether one of ``others`` (by start) begins within ``scope`` characters of ``span``."""
    at = bisect_left(others, span[1] - scope, key=lambda other: other[1])
    return at < len(others) and others[at][1] <= span[2] + scope


def linked_spans(text: str, strong: list[Span], scope: int = 300) -> list[Span]:
    """Weak parts that complete each other: a login and a secret in one scope, and endpoints in scope of both.

    Strong spans also serve as partners: access key ids as logins, the others as secrets.  An address such as
    ``ftp://login:secret@host`` holds all three parts.
    """
    if "=" not in text and ":" not in text:
        return []
    found = {kind: [(kind, *m.span()) for m in pattern.finditer(text)] for kind, pattern in _PARTS.items()}
    covered = {start for kind, start, _ in strong if kind == "assign"}
    weak_secrets = [span for span in found["secret"] if span[1] not in covered]
    by_start = lambda spans: sorted(spans, key=lambda span: span[1])
    logins = by_start(found["login"] + [span for span in strong if span[0] == "access"])
    secrets = by_start(weak_secrets + [span for span in strong if span[0] != "access"])
    linked = [span for span in found["login"] if _meets(span, secrets, scope)]
    linked += [span for span in weak_secrets if _meets(span, logins, scope)]
    linked += [span for span in found["endpoint"] if _meets(span, logins, scope) and _meets(span, secrets, scope)]
    if "://" in text:
        for m in _IN_ADDRESS.finditer(text):
            linked += [("endpoint", *m.span()), ("login", *m.span(1)), ("secret", *m.span(2))]
    return list(dict.fromkeys(linked))


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_secrets(docs: DataFrame, scope: int = 300) -> DataFrame:
    """Secrets in every row of ``docs`` (``doc_id``, ``text``; a null text counts as empty).

    Returns ``doc_id``, the number of strong spans per kind (``n_assign``, ``n_access``, ``n_hex``), ``base_sha256`` over
    the strong spans written as ``kind:start:end``, and ``spans``, all spans written the same way.
    """
    kinds = ("assign", "access", "hex")

    def run(batch: pa.RecordBatch) -> dict:
        counts, digests, spans = {kind: [] for kind in kinds}, [], []
        for value in batch.column("text"):
            text = value.as_py() or ""
            strong = strong_spans(text)
            for kind in kinds:
                counts[kind].append(sum(span[0] == kind for span in strong))
            digests.append(sha256(_joined(strong).encode()).hexdigest())
            spans.append(_joined(sorted(strong + linked_spans(text, strong, scope), key=lambda span: span[1])))
        return {
            "doc_id": batch.column("doc_id"),
            **{f"n_{kind}": pa.array(counts[kind], pa.int64()) for kind in kinds},
            "base_sha256": pa.array(digests, pa.string()),
            "spans": pa.array(spans, pa.string()),
        }

    schema = "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    return map_texts(docs.select(F.col("doc_id").cast("bigint"), "text"), run, schema)
