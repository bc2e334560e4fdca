"""Secret detection using fixed regexes and a compression-based novelty score.

An identifier such as `default_session_timeout` compresses well because its parts occur in nearby
code or are common in code generally. A random key does not. Zstandard is primed with a dictionary
of identifiers and the surrounding text, and a string's novelty is the compressed size it adds per
byte. Incompressible strings are reported when they appear in a sensitive context: inside a key
block, or after a credential keyword on the same line, on the previous line or in the same string.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from martwright.llm.batches import with_computed_column

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "novel")

# Base kind -> (regex, minimum length of its last capture group).
_BASE_PATTERNS = {
    "assign": (
        r"(?i:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([\w+/.=-]+)",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
# Marks a context as sensitive: a credential keyword, or the username in a URL.
_KEYWORD_PATTERN = (
    r"(?i:pass(?:word|wd|phrase)|pwd|secret|token|key|auth|bearer|credential|signature|cookie)"
    r"|://[\w.-]{1,64}:"
)
_CANDIDATE_PATTERN = r"[\w+/.~!#$%^&*-]{12,}=*"
# A keyword embedded in a longer string, such as a URL path.
_INNER_KEYWORD_PATTERN = rf"(?:{_KEYWORD_PATTERN})[a-z]{{0,12}}[/._~!#$%^&*-]+"
# The body of an ASCII-armoured key, which may be truncated, and its last line, which may be short.
_KEY_BLOCK_PATTERN = r"(?s)-----BEGIN [A-Z0-9 ]*KEY(?: BLOCK)?-----(.*?)(-----END|\Z)"
_LAST_LINE_PATTERN = r"(?<![\w+/=\\])([\w+/]++=*+)(?:\s|\\[rn])*+\Z"
_CUE_REACH, _CONTEXT_CHARS = 48, 512

# Words commonly used in identifiers, settings and placeholders.
_COMMON_IDENTIFIERS = """
    access account address admin algorithm api application authentication authorization bearer
    cache certificate change changeme client config configuration connection context cookie create
    credentials current data database decode default development dummy enabled encode encrypted
    encryption endpoint enter environ environment example expiration expires false field file from
    generate generated get goes handler hash header headers here identifier insert internal key
    keystore length load local localhost login manager name none null number options parameter
    params password path placeholder private production properties provider public random read
    redacted refresh replace request required response sample secret secrets security self server
    service session settings signature signing storage store string system test this timeout token
    true type undefined update user username validate value variable vault with your
""".split()
_COMMON_SEQUENCES = ("0123456789" * 2, "abcdefghijklmnopqrstuvwxyz", "qwertyuiop")


class Span(NamedTuple):
    """A secret at code point offsets [`start`, `end`). `novelty` is set only for `novel` spans."""

    start: int
    end: int
    kind: str
    base: bool
    novelty: float | None


_SPANS_TYPE = pa.list_(
    pa.struct(
        zip(
            Span._fields,
            (pa.int32(), pa.int32(), pa.string(), pa.bool_(), pa.float64()),
        )
    )
)


def corpus_identifiers(docs: DataFrame, count: int = 2_000) -> list[str]:
    """Return the top `count` words, by document frequency, in names with a credential keyword.

    Assigned values are excluded. Otherwise, a widely duplicated secret would enter the compression
    dictionary and go undetected.
    """
    name_pattern = rf"(?<![\w.-])(?=[\w.-]++[\"']? *+[:=])(?=[\w.-]*?(?:{_KEYWORD_PATTERN}))[\w.-]++"
    names = F.array_join(F.regexp_extract_all("text", F.lit(name_pattern), 0), " ")
    words = F.regexp_extract_all(names, F.lit("[A-Z]?[a-z]{3,24}|[A-Z]{3,24}"), 0)
    has_assignment = F.col("text").contains("=") | F.col("text").contains(":")
    words_df = docs.where(has_assignment).select(
        F.explode_outer(F.array_distinct(words)).alias("word")
    )
    counts = words_df.groupBy(F.lower("word").alias("word")).count().dropna()
    return [
        row.word
        for row in counts.orderBy(F.desc("count"), "word").limit(count).collect()
    ]


def find_secrets(
    docs: DataFrame,
    identifiers: Sequence[str] = (),
    min_novelty: float = 0.7,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a `spans` column with the secret `Span`s in each row's full text, sorted by start.

    The `base` kinds are assignments of 12 or more characters to a password, secret, token or API
    key, access key ids, and runs of 16 or more hex digits. Spans of different kinds may overlap.
    `novel` spans are incompressible strings that the base spans do not cover. `identifiers` extends
    the built-in dictionary. Null or empty text has no spans, and duplicate rows are scanned
    independently. An existing `spans` column is overwritten, and `keep` selects which other columns
    to return. No shuffle is required.
    """
    dictionary = _build_compression_dictionary(identifiers)
    prefilter = "|".join(
        [_KEYWORD_PATTERN, *(pattern for pattern, _ in _BASE_PATTERNS.values())]
    )

    def scan_batch(texts: pa.Array) -> pa.Array:
        scorer = NoveltyScorer(dictionary)
        prefilter_mask = pc.match_substring_regex(texts, prefilter).to_pylist()
        spans = [
            _find_secret_spans(text.as_py(), scorer, min_novelty) if has_match else []
            for text, has_match in zip(texts, prefilter_mask)
        ]
        return pa.array(spans, _SPANS_TYPE)

    output_schema = f"spans {from_arrow_type(_SPANS_TYPE).simpleString()}"
    return with_computed_column(docs, ["text"], scan_batch, output_schema, keep)


class NoveltyScorer:
    """Scores string novelty using a dictionary-primed Zstandard compressor."""

    def __init__(self, dictionary: bytes):
        zstd_dict = zstandard.ZstdCompressionDict(
            dictionary, zstandard.DICT_TYPE_RAWCONTENT
        )
        # Levels 19 and above find matches as short as three bytes.
        zstd_dict.precompute_compress(level=19)
        compressor = zstandard.ZstdCompressor(
            dict_data=zstd_dict, write_content_size=False
        )
        self._compress = compressor.compress

    def novelty(self, value: str, context: str) -> float:
        """Return the compressed size that `value` adds per byte, ignoring copies in `context`."""
        baseline = context.replace(value, "").encode() + b"\n"
        added_bytes = len(self._compress(baseline + value.encode())) - len(
            self._compress(baseline)
        )
        return added_bytes / len(value)


def _build_compression_dictionary(identifiers: Sequence[str]) -> bytes:
    """Build a dictionary with each word in snake case, upper case and camel case.

    Order matters: entries near the end have the cheapest back-references.
    """
    words = [*reversed(identifiers), *_COMMON_SEQUENCES, *_COMMON_IDENTIFIERS]
    snake_case = "_".join(words)
    return f"{snake_case.upper()} {''.join(map(str.capitalize, words))} {snake_case}_".encode()


def _find_secret_spans(
    text: str, scorer: NoveltyScorer, min_novelty: float
) -> list[Span]:
    spans = [
        Span(*match.span(), kind, True, None)
        for kind, (pattern, min_length) in _BASE_PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]
    covered = bytearray(len(text))
    for start, end, *_ in spans:
        covered[start:end] = b"\1" * (end - start)
    for start, end in chain(_key_block_spans(text), _find_candidate_spans(text)):
        if 0 in covered[start:end]:
            context = text[max(start - _CONTEXT_CHARS, 0) : end + _CONTEXT_CHARS]
            if (novelty := scorer.novelty(text[start:end], context)) >= min_novelty:
                spans.append(Span(start, end, "novel", False, novelty))
                covered[start:end] = b"\1" * (end - start)
    return sorted(spans)


def _find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield spans that follow a credential keyword. Plain words count only as assigned values.

    The lookback window extends across a line break, blank lines and indentation. If a candidate
    starts its line, the keyword may appear anywhere on the previous line.
    """
    prev_line = ""
    for line in re.finditer(r"\S.*", text):
        first_word_start = re.match(r"\W*", line[0]).end()
        for match in re.finditer(_CANDIDATE_PATTERN, line[0], re.ASCII):
            start = line.start() + match.start()
            prefix = text[max(start - _CUE_REACH, line.start()) : start]
            lookback = (
                len(prev_line)
                if match.start() <= first_word_start
                else _CUE_REACH - len(prefix)
            )
            prev_line_tail = prev_line[max(len(prev_line) - lookback, 0) :]
            if re.search(_KEYWORD_PATTERN, f"{prev_line_tail}\n{prefix}", re.ASCII):
                if not _is_plain_words(match[0]) or _is_assignment(
                    prev_line_tail, prefix
                ):
                    yield start, start + len(match[0])
            yield from (
                (start + low, start + high)
                for low, high in _spans_after_keywords(match[0])
            )
        prev_line = line[0].rstrip()


def _spans_after_keywords(value: str) -> Iterator[tuple[int, int]]:
    """Yield the spans after each keyword in `value`, first whole and then by path segment."""
    for keyword, next_keyword in pairwise(
        [*re.finditer(_INNER_KEYWORD_PATTERN, value, re.ASCII), None]
    ):
        rest = value[keyword.end() : next_keyword.start() if next_keyword else None]
        for part in chain(
            re.finditer(_CANDIDATE_PATTERN, rest), re.finditer(r"[^/&#]{12,}", rest)
        ):
            if not _is_plain_words(part[0]):
                yield keyword.end() + part.start(), keyword.end() + part.end()


def _key_block_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield candidate spans from a key's BEGIN line to its END line, or to the end of the text."""
    for block in re.finditer(_KEY_BLOCK_PATTERN, text):
        matches = re.compile(_CANDIDATE_PATTERN, re.ASCII).finditer(
            text, *block.span(1)
        )
        yield from (match.span() for match in matches if not _is_plain_words(match[0]))
        if block[2] and (
            last := re.compile(_LAST_LINE_PATTERN, re.ASCII).search(
                text, *block.span(1)
            )
        ):
            yield last.span(1)


def _is_plain_words(value: str) -> bool:
    return bool(re.fullmatch(r"[A-Z]?[^A-Z0-9]*|[^a-z0-9]*", value))


def _is_assignment(prev_line_tail: str, prefix: str) -> bool:
    """Check whether `prefix` opens a quoted value in an assignment.

    For a single-line assignment, the credential keyword must be in `prefix` itself.
    """
    if prefix in ('"', "'"):
        return prev_line_tail.endswith((":", "="))
    return bool(
        re.search(_KEYWORD_PATTERN, prefix, re.ASCII)
        and re.search(r"[:=] *[\"']$", prefix)
    )
