"""Detect and redact secrets using regex patterns and a token-efficiency test.

Three patterns match assignments to names such as ``password``, cloud access key ids, and long
hexadecimal strings. The token-efficiency test catches secrets of unknown format: a BPE vocabulary
has long tokens for human-written text, so a string with few characters per token is probably
random. Digests, UUIDs and identifiers are excluded from that test first; the exclusions never
suppress a pattern match.

Offsets are zero-based code point indices, with exclusive ends. Spans of different kinds may
overlap. Null and empty texts produce no spans.
"""

import base64
import os
import re
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.corpus import map_texts

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

# The vocabulary's pre-tokenisation regex, applied before BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Maps each kind to its pattern and the minimum length of the ``secret`` capture group.
_PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"(?P<secret>[A-Za-z0-9+/_.=-]+)",
            re.IGNORECASE | re.ASCII,
        ),
        12,
    ),
    "access": (re.compile(r"(?P<secret>AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile(r"(?P<secret>[0-9a-f]{16,})"), 16),
}
PATTERN_KINDS = tuple(_PATTERNS)
RANDOM_KIND = "random"

_CANDIDATE_PATTERN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")

# MD5 and SHA hex digests, algorithm-prefixed digests, UUIDs, and numbers.
_KNOWN_FORMAT_PATTERN = re.compile(
    r"(0x)?([0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})"
    r"|(md5|sha\d+)-.*"
    r"|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"
    r"|[0-9+/_-]+",
    re.IGNORECASE,
)
_IDENTIFIER_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
_MAX_WORD_LENGTH = 30

# Random strings average fewer than two letters per token, while even rare words average more.
_MIN_LETTERS_PER_TOKEN = 2.2
_ALPHANUMERIC_RUN_PATTERN = re.compile(r"[A-Za-z0-9]{16,}")


class Span(NamedTuple):
    """The kind and offsets of a detected secret."""

    kind: str
    start: int
    end: int


class SecretScanner:
    """Secret scanner backed by a tiktoken rank file, by default the one in ``$TOKENIZER_DIR``.

    The file is read on the driver and shipped with the job. A string is considered random if it
    averages fewer than ``max_chars_per_token`` characters per token.
    """

    def __init__(
        self, vocabulary_path: str | None = None, max_chars_per_token: float = 2.0
    ):
        path = Path(
            vocabulary_path or Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
        )
        entries = map(bytes.split, path.read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._encoding = tiktoken.Encoding(
            path.stem, pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.max_chars_per_token = max_chars_per_token

    def spans(self, text: Column, with_names: bool = False) -> Column:
        """Return the text's ``Span`` structs, sorted by start offset, then kind definition order.

        An assignment's span covers only its value, or the full match if ``with_names`` is set.
        """

        def scan_batch(texts: pa.Array) -> dict:
            return {
                "spans": [
                    self._find(text or "", with_names) for text in texts.to_pylist()
                ]
            }

        schema = "spans array<struct<kind: string, start: long, end: long>>"
        return map_texts(scan_batch, schema, text)["spans"]

    def redacted(self, text: Column, mask: str = "[SECRET]") -> Column:
        """Replace each secret or group of overlapping secrets with one ``mask``, preserving nulls."""

        def redact(text: str) -> str:
            segments, position = [], 0
            for _, start, end in self._find(text):
                if start >= position:
                    segments.append(text[position:start])
                position = max(position, end)
            return mask.join([*segments, text[position:]])

        def redact_batch(texts: pa.Array) -> dict:
            return {"text": [text and redact(text) for text in texts.to_pylist()]}

        return map_texts(redact_batch, "text string", text)["text"]

    def _find(self, text: str, with_names: bool = False) -> list[Span]:
        matches = [
            (kind, match)
            for kind, (pattern, min_length) in _PATTERNS.items()
            for match in pattern.finditer(text)
            if len(match["secret"]) >= min_length
        ]
        spans = [
            Span(kind, *match.span(0 if with_names else "secret"))
            for kind, match in matches
        ]
        matched_bounds = {match.span("secret") for _, match in matches}
        spans += [
            Span(RANDOM_KIND, *bounds)
            for bounds in self._random_strings(text)
            if bounds not in matched_bounds
        ]
        return sorted(spans, key=lambda span: span.start)

    def _random_strings(self, text: str) -> Iterator[tuple[int, int]]:
        for match in _CANDIDATE_PATTERN.finditer(text):
            candidate = match[0].rstrip("=")
            if not _KNOWN_FORMAT_PATTERN.fullmatch(
                candidate
            ) and not self._is_identifier(candidate):
                if len(candidate) < self.max_chars_per_token * self._count_tokens(
                    candidate
                ):
                    yield match.span()

    def _is_identifier(self, candidate: str) -> bool:
        """Check whether a string splits into word-sized parts at separators, digits and case changes.

        Base32 and base36 keys often do so by chance, so long runs without a separator must also
        tokenise like natural language.
        """
        lengths = [len(part) for part in _IDENTIFIER_PART_PATTERN.findall(candidate)]
        if (
            sum(lengths) < 3 * len(lengths)
            or max(lengths, default=0) > _MAX_WORD_LENGTH
        ):
            return False
        return all(
            map(self._reads_as_words, _ALPHANUMERIC_RUN_PATTERN.findall(candidate))
        )

    def _reads_as_words(self, run: str) -> bool:
        """Check the parts' token efficiency. One or two always pass: they may be in any language."""
        parts = _IDENTIFIER_PART_PATTERN.findall(run)
        words = [part.lower() for part in parts if part.isalpha()]
        num_tokens = self._count_tokens("".join(f" {word}" for word in words))
        return (
            len(parts) <= 2
            or sum(map(len, words)) >= _MIN_LETTERS_PER_TOKEN * num_tokens
        )

    def _count_tokens(self, text: str) -> int:
        # BPE merging takes quadratic time, so tokenise long strings in chunks.
        chunks = (text[start : start + 256] for start in range(0, len(text), 256))
        return sum(len(self._encoding.encode_ordinary(chunk)) for chunk in chunks)


def redact_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Mask secrets in ``text`` and update ``n_chars`` if present, keeping all rows and columns."""
    redacted = docs.select(
        F.struct("*").alias("doc"), scanner.redacted(F.col("text")).alias("text")
    )
    doc = F.col("doc").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        is_changed = F.col("text") != F.col("doc.text")
        doc = doc.withField(
            "n_chars", F.when(is_changed, length).otherwise(F.col("doc.n_chars"))
        )
    return redacted.select(doc.alias("doc")).select("doc.*")
