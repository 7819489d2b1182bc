"""Secret detection: well-known formats, and credential values that are hard to guess.

Matches of the three base patterns are always reported. Any other value in a credential context is
scored by its minimum-cost segmentation into words, dates, repeats, keyboard walks and brute force.
Placeholders such as "changeme" or "********" score low and are ignored; real passwords are flagged.
Rows are scanned independently, with no shuffle.
"""

import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwatt.llm.batches import map_rows, with_struct_fields
from stockwatt.llm.documents import sanitize_text
from stockwatt.llm.kernels.guesses import GuessEstimator
from stockwatt.llm.kernels.spans import around, merged_spans
from stockwatt.llm.vocabulary import read_pieces

MIN_LOG10_GUESSES = 8.0
REDACTED = "[SECRET]"
# Common passwords and placeholder words, ordered roughly by frequency.
COMMON_WORDS = """
    password secret token key api your here example changeme test admin default sample dummy demo
    placeholder redacted hidden none null true false string value required optional user username
    pass passwd root guest login letmein welcome master iloveyou monkey dragon sunshine princess
    football baseball shadow superman trustno1 abc123 hunter2 access auth env todo insert replace
""".split()

# Each base pattern with the minimum length of its secret, which is the last capture group.
BASE_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
        ),
        6,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile("([0-9a-f]{24,})"), 24),
}
CREDENTIAL_KIND = "credential"
SECRET_KINDS = (*BASE_PATTERNS, CREDENTIAL_KIND)
_NAME_PATTERN = "pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|private)[_ -]?key"
_ASSIGNMENT_PATTERN = r"""(?:_key)?["']?[ \t]*+(?::=|=>|[:=])[ \t]*+"""
# Credential contexts: assigned to a sensitive name, quoted in prose, in a URL, or in a header.
CONTEXT_PATTERNS = tuple(
    re.compile(pattern, re.ASCII | re.IGNORECASE)
    for pattern in (
        rf"""(?:{_NAME_PATTERN})(?:{_ASSIGNMENT_PATTERN}| is )(["'])([^"'\s]++)\1""",
        rf"""(?:{_NAME_PATTERN}){_ASSIGNMENT_PATTERN}([^\s"'`,;<>(){{}}\[\]]++)(?![(\[])""",
        r"://[^\s/:@]++:([^\s/@]++)@",
        r"authorization: *(?:bearer|basic) +([\w+/.~=-]+)",
    )
)
# Every pattern above requires one of these, so a fast DFA scan can skip all other texts.
PREFILTER_PATTERN = (
    rf"(?i:{_NAME_PATTERN}|authorization:)|AKIA|[0-9a-f]{{24}}|://[^\s/:@]+:"
)
SECRETS_SCHEMA = (
    "secrets array<struct<kind: string, start: int, end: int, "
    "log10_guesses: double, patterns: array<string>, match_start: int>>"
)


def load_guess_estimator(model_file: str | None = None) -> GuessEstimator:
    """Build an estimator that ranks ``COMMON_WORDS``, then a SentencePiece model's whole words."""
    pieces, _ = read_pieces(model_file)
    words = (piece[1:] for piece in pieces if re.fullmatch(" [A-Za-z]{3,}", piece))
    return GuessEstimator([*COMMON_WORDS, *words])


def with_secrets(
    docs: DataFrame, guesser: GuessEstimator, least_cost: float = MIN_LOG10_GUESSES
) -> DataFrame:
    """Add a ``secrets`` array column, sorted by start offset and then in ``SECRET_KINDS`` order.

    A secret has a ``kind``, the ``start`` and exclusive ``end`` of its value in code points, its
    ``log10_guesses``, and the ``patterns`` of its minimum-cost segmentation. A ``credential`` must
    cost at least ``least_cost`` and not be fully covered by base secrets. ``match_start`` is the
    start of the name for an ``assign``; for any other kind it equals ``start``.

    Null or empty text has no secrets, and long text is not truncated. Only ``text`` is read, so rows
    are independent. An existing ``secrets`` column is replaced, and empty input returns no rows.
    """
    return with_struct_fields(
        docs,
        map_rows(partial(_scan, guesser, least_cost), SECRETS_SCHEMA, sanitize_text()),
    )


def redact_secrets(
    docs: DataFrame, guesser: GuessEstimator, least_cost: float = MIN_LOG10_GUESSES
) -> DataFrame:
    """Replace secrets found by ``with_secrets`` with ``REDACTED``, keeping other text and nulls."""
    redacted = map_rows(
        partial(_redact_texts, guesser, least_cost), "text string", sanitize_text()
    )
    return docs.withColumn("text", F.coalesce(redacted["text"], "text"))


def _iter_candidate_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN)
    ).to_pylist():
        yield row, texts[row].as_py()


def _find_secrets(text: str, guesser: GuessEstimator, least_cost: float) -> list[tuple]:
    spans = set()
    base_mask = bytearray(len(text))
    for kind, (pattern, min_length) in BASE_PATTERNS.items():
        for match in pattern.finditer(text):
            start, end = match.span(pattern.groups)
            if end - start >= min_length:
                spans.add((start, SECRET_KINDS.index(kind), end, match.start()))
                base_mask[start:end] = b"\1" * (end - start)
    for pattern in CONTEXT_PATTERNS:
        for start, end in (
            match.span(pattern.groups) for match in pattern.finditer(text)
        ):
            if not all(base_mask[start:end]):
                spans.add((start, SECRET_KINDS.index(CREDENTIAL_KIND), end, start))
    secrets = []
    for start, kind, end, match_start in sorted(spans):
        cost, patterns = guesser.price(text[start:end])
        if SECRET_KINDS[kind] != CREDENTIAL_KIND or cost >= least_cost:
            secrets.append(
                (SECRET_KINDS[kind], start, end, cost, patterns, match_start)
            )
    return secrets


def _scan(guesser: GuessEstimator, least_cost: float, texts: pa.Array) -> tuple[list]:
    secrets = [[]] * len(texts)
    for row, text in _iter_candidate_texts(texts):
        secrets[row] = _find_secrets(text, guesser, least_cost)
    return (secrets,)


def _redact_texts(
    guesser: GuessEstimator, least_cost: float, texts: pa.Array
) -> tuple[list]:
    """Return the redacted texts, with null for texts that contain no secrets."""
    redacted = [None] * len(texts)
    for row, text in _iter_candidate_texts(texts):
        if secrets := _find_secrets(text, guesser, least_cost):
            spans = merged_spans((start, end) for _, start, end, *_ in secrets)
            redacted[row] = REDACTED.join(around(text, spans))
    return (redacted,)
