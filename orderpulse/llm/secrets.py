"""Credentials in text: known shapes plus strings that a tokenizer finds hard.

Three patterns find assignments to a password-like name, access keys and long
hexadecimal strings. A token-efficiency test adds what has no known shape:
ordinary words, names and paths take one token for several characters, while a
random string takes one token for one or two. Words around a random string
would hide it, so the parts of paths and names are tested too. Digests, UUIDs and
plain numbers are also hard to tokenize but are no secrets, so they are left out.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.tables import corpus_table, tokenizer_file

KINDS = ("assign", "access", "hex", "random")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
# Lower-case pieces of which every assignment has at least one.
ASSIGN_HINTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

MIN_VALUE = 6
MIN_ACCESS = 20

# Candidates of the token-efficiency test.
MIN_OPAQUE = 20
OPAQUE = re.compile(rf"[A-Za-z0-9+/_=-]{{{MIN_OPAQUE},}}")
# Parts of a candidate that are tested on their own, in turn: values, steps of a path, words of a name.
PARTS = tuple(map(re.compile, (r"[^=]+", r"[^=/]+", r"[^=/_-]+")))
UUID = re.compile(r"[0-9a-fA-F]{8}-(?:[0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}")
HEXADECIMAL = re.compile(r"[0-9a-fA-F]+")
# Lengths in hexadecimal digits of MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512.
DIGEST_LENGTHS = frozenset({32, 40, 56, 64, 96, 128})
# Characters per token below which a string counts as random.
MAX_CHARS_PER_TOKEN = 2.2

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Span = tuple[int, int, int]  # start, index in KINDS, end (code points, end exclusive)


@lru_cache(maxsize=2)
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("secrets", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def known_spans(text: str) -> list[Span]:
    """Spans of the three patterns, leftmost and non-overlapping within each kind."""
    spans: list[Span] = []
    lowered = text.lower()
    if any(hint in lowered for hint in ASSIGN_HINTS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def _is_opaque(value: str) -> bool:
    """Could be a secret: letters and digits, yet neither a digest nor a UUID."""
    if not any(map(str.isdigit, value)) or not any(map(str.isalpha, value)):
        return False
    if UUID.fullmatch(value):
        return False
    return not (len(value) in DIGEST_LENGTHS and HEXADECIMAL.fullmatch(value))


def random_spans(text: str, taken: list[Span], encoding: tiktoken.Encoding, max_ratio: float) -> list[Span]:
    """Spans of hard-to-tokenize strings, or else of such parts of them, that touch none of the ``taken`` spans."""

    def is_random(start: int, end: int) -> bool:
        value = text[start:end]
        if not _is_opaque(value) or any(s < end and start < e for s, _, e in taken):
            return False
        return len(value) < max_ratio * len(encoding.encode_ordinary(value))

    def search(start: int, end: int, parts: tuple[re.Pattern, ...], tested: bool = False) -> Iterator[Span]:
        if not tested and is_random(start, end):
            yield start, 3, end
        elif parts:
            for p in parts[0].finditer(text, start, end):
                if p.end() - p.start() >= MIN_OPAQUE:
                    yield from search(*p.span(), parts[1:], p.span() == (start, end))

    return [span for m in OPAQUE.finditer(text) for span in search(*m.span(), PARTS)]


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    vocabulary: str | None = None,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
) -> DataFrame:
    """One row per input row: ``key``, the count of each kind and the spans found.

    ``known_spans`` lists the pattern matches and ``spans`` all of them, each as
    ``kind:start:end`` by start, in code points. A null or empty text has no
    spans. Repeated rows are scanned and returned each; other columns are not
    read.
    """
    path = vocabulary or tokenizer_file("byte_bpe_50k.tiktoken")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(path)
        for batch in batches:
            counts: list[list[int]] = [[] for _ in KINDS]
            known, every = [], []
            for value in batch.column(1).to_pylist():
                base = known_spans(value) if value else []
                extra = random_spans(value, base, encoding, max_chars_per_token) if value else []
                kinds = [kind for _, kind, _ in base]
                for kind, column in enumerate(counts[:3]):
                    column.append(kinds.count(kind))
                counts[3].append(len(extra))
                known.append(_listed(base))
                every.append(_listed(sorted(base + extra)) if extra else known[-1])
            columns = [batch.column(0), *(pa.array(c, pa.int64()) for c in counts), pa.array(known), pa.array(every)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = [key, *(f"n_{kind}" for kind in KINDS), "known_spans", "spans"]
    picked = docs.select(key, docs[text].cast("string"))
    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, " + ", ".join(
        [f"n_{kind} bigint" for kind in KINDS] + ["known_spans string", "spans string"]
    )
    return picked.mapInArrow(scan, schema)


def redact_secrets(
    docs: DataFrame,
    text: str = "text",
    mark: str = "[secret]",
    vocabulary: str | None = None,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; all rows and columns stay.

    Overlapping spans become one mark. Null and empty texts stay as they are.
    """
    path = vocabulary or tokenizer_file("byte_bpe_50k.tiktoken")
    at = docs.columns.index(text)

    def clean(value: str | None, encoding: tiktoken.Encoding) -> str | None:
        if not value:
            return value
        base = known_spans(value)
        spans = sorted(base + random_spans(value, base, encoding, max_chars_per_token))
        pieces, done = [], 0
        for start, _, end in spans:
            if start >= done:
                pieces += [value[done:start], mark]
            done = max(done, end)
        return "".join([*pieces, value[done:]]) if spans else value

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(path)
        for batch in batches:
            column = batch.column(at)
            cleaned = pa.array([clean(value, encoding) for value in column.to_pylist()], column.type)
            yield pa.RecordBatch.from_arrays(
                [cleaned if i == at else c for i, c in enumerate(batch.columns)], schema=batch.schema
            )

    return docs.mapInArrow(redact, docs.schema)


def secret_report(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document, with a digest of the spans the patterns found."""
    found = find_secrets(corpus_table(spark, base, "documents"))
    digest = F.sha2("known_spans", 256).alias("base_sha256")
    return found.select("doc_id", "n_assign", "n_access", "n_hex", digest, "spans", "n_random")
