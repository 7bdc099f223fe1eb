"""Secret detection and redaction using strong patterns and weak patterns confirmed by nearby credential parts."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazemart.functions.values import with_pushdown_barrier
from hazemart.llm.columns import (
    restore_columns,
    stash_columns,
    text_hash_key,
    text_or_empty,
)
from hazemart.operators.joins import lookup_join
from hazemart.scratch import materialize, materialize_with_cleanup

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class CredentialPattern:
    """A rule that detects one kind of credential part as leftmost non-overlapping matches of a Java regex ``pattern``.

    Matches of a ``strong`` pattern are always reported. If ``hints`` are given, the pattern only runs on texts that
    contain at least one of them. A match is valid only if the ``check`` regex is found within it.
    """

    kind: str
    role: str
    pattern: str
    strong: bool = False
    hints: tuple[str, ...] = ()
    check: str = ""


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_OPERATORS = (":", "=")
_NAME_START = r"(?i)(?<![a-z0-9])"
_HOST_PATTERN = r"[A-Za-z0-9][A-Za-z0-9.-]*+(?::[0-9]{1,5})?"
_USERINFO_CHAR = r"[^\s:/@]"

# Order matters: spans with the same start offset are sorted by their pattern's position in this tuple.
CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}[a-z0-9+/_.=-]+",
        strong=True,
        hints=_ASSIGNMENT_OPERATORS,
        check=r"""^[^:=]*+[:=]\x20*+["']?+.{6}""",
    ),
    CredentialPattern(
        "access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}", strong=True, hints=("AKIA",)
    ),
    CredentialPattern("hex", SECRET, r"[0-9a-f]{24,}", strong=True),
    CredentialPattern("session_id", IDENTIFIER, r"ASIA[A-Z0-9]{16,}", hints=("ASIA",)),
    CredentialPattern(
        "account",
        IDENTIFIER,
        rf"{_NAME_START}(?:user(?:_?name)?|login|uid|(?:user|client|app|account|tenant|key)_?s?id){_ASSIGNMENT_PATTERN}[\w.@+-]{{2,}}",
        hints=_ASSIGNMENT_OPERATORS,
    ),
    CredentialPattern(
        "email",
        IDENTIFIER,
        r"(?<![\w.+-])[\w.+-]++@[\w-]++(?:\.[\w-]++){1,9}",
        hints=("@",),
    ),
    CredentialPattern(
        "url_user",
        IDENTIFIER,
        rf"(?<=://){_USERINFO_CHAR}++(?=:{_USERINFO_CHAR}++@)",
        hints=("://",),
    ),
    CredentialPattern(
        "key_value",
        SECRET,
        rf"""{_NAME_START}(?:pwd|pass(?:phrase|code)?|pin|key|auth|credentials?){_ASSIGNMENT_PATTERN}[^\s"',;]{{4,}}""",
        hints=_ASSIGNMENT_OPERATORS,
    ),
    CredentialPattern(
        "url_password",
        SECRET,
        rf"(?<=:){_USERINFO_CHAR}++(?=@)(?<=://\S{{1,400}})",
        hints=("://",),
    ),
    CredentialPattern(
        "random_string",
        SECRET,
        r"[A-Za-z0-9+/_-]{20,}=*",
        check=r"^(?=.*[A-Z])(?=.*[a-z])(?=.*[0-9])",
    ),
    CredentialPattern(
        "url",
        ENDPOINT,
        rf"(?<![a-z])[a-z][a-z0-9+]{{1,20}}://(?:[^\s/@]++@)?{_HOST_PATTERN}",
        hints=("://",),
    ),
    CredentialPattern(
        "host",
        ENDPOINT,
        rf"{_NAME_START}(?:host(?:_?name)?|server|endpoint){_ASSIGNMENT_PATTERN}{_HOST_PATTERN}(?!://)",
        hints=_ASSIGNMENT_OPERATORS,
    ),
)

# A scope ends at a blank line or before a config section header.
_SCOPE_END = CredentialPattern(
    "scope_end", "none", r"\n(?=[\x20\t\r]*+(?:\n|\[[^\]\n]++\][\x20\t\r]*+\n))"
)


def scan_secrets(
    docs: DataFrame,
    *,
    text: str = "text",
    reach: int = 200,
    parts: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
) -> DataFrame:
    """Add a ``secrets`` column to ``docs``: spans sorted by start offset, with ``kind``, ``role`` and ``linked``.

    ``start`` and ``end`` are code point offsets, and ``end`` is exclusive. A secret is linked if an identifier or an
    endpoint occurs in the same scope within ``reach`` characters, and vice versa. Strong matches are always reported;
    weak matches only if linked. The scan uses only built-in functions, and only the spans are grouped and joined.

    Null or empty text yields an empty array. Spans depend only on the text, so duplicate rows are preserved with
    identical results, and ids may be null. An existing ``secrets`` column is overwritten.
    """
    secrets_df = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_secrets_by_text(docs, text, reach, parts)
    )
    joined_df = lookup_join(
        stash_columns(docs, key=text_hash_key(text_or_empty(text))),
        secrets_df,
        ["key"],
        "left",
    )
    return restore_columns(joined_df, docs, secrets=F.coalesce("secrets", F.array()))


def redact_secrets(
    docs: DataFrame, *, text: str = "text", marker: str = "[REDACTED]", **scan_options
) -> DataFrame:
    """Replace each span reported by ``scan_secrets`` with ``marker``, preserving all rows and columns of ``docs``.

    Overlapping spans are merged into one marker. Null texts and texts without secrets are unchanged.
    """
    scanned_df = scan_secrets(
        stash_columns(docs, text=F.col(text).cast("string")), **scan_options
    )
    redacted = F.when(
        F.size("secrets") > 0,
        F.array_join(_split_around_spans(F.col("text"), F.col("secrets")), marker),
    )
    return restore_columns(
        scanned_df, docs, **{text: redacted.otherwise(F.col("text"))}
    )


def _find_secrets_by_text(
    docs: DataFrame, text: str, reach: int, parts: Sequence[CredentialPattern]
) -> DataFrame:
    spans_df = materialize(
        _find_scoped_spans(docs.select(text_or_empty(text).alias("text")), parts)
    )
    reported_df = _flag_linked_spans(spans_df, reach).filter(
        F.col("strong") | F.col("linked")
    )
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", "rank", "end", "kind", "role", "linked"))
    )
    return reported_df.groupBy("key").agg(
        F.transform(sorted_spans, lambda span: span.dropFields("rank")).alias("secrets")
    )


def _find_matches(text: Column, part: CredentialPattern, rank: int) -> Column:
    """Return the pattern's matches, each with its ``length`` and ``advance`` (its end minus the previous end)."""
    pattern = F.lit(part.pattern)
    has_hint = (
        reduce(or_, map(text.contains, part.hints)) if part.hints else F.lit(True)
    )
    gaps = F.split(text, pattern)
    matches = F.regexp_extract_all(text, pattern, 0)

    def to_match_struct(pair: Column, index: Column) -> Column:
        return F.struct(
            *(
                F.lit(getattr(part, name)).alias(name)
                for name in ("kind", "role", "strong")
            ),
            F.lit(rank).alias("rank"),
            index.alias("number"),
            F.length(pair.match).alias("length"),
            (F.length(pair.gap) + F.length(pair.match)).alias("advance"),
            pair.match.rlike(part.check).alias("passes"),
        )

    pairs = F.filter(
        F.arrays_zip(gaps.alias("gap"), matches.alias("match")),
        lambda pair: pair.match.isNotNull(),
    )
    return F.when(
        has_hint & text.rlike(part.pattern), F.transform(pairs, to_match_struct)
    ).otherwise(F.array())


def _find_scoped_spans(
    texts_df: DataFrame, parts: Sequence[CredentialPattern]
) -> DataFrame:
    """Return the candidate spans of each distinct text, with their offsets and scope index.

    Weak identifiers and endpoints only matter near a secret, so their patterns run only on texts that already match
    a strong or secret pattern.
    """
    text = F.col("text")
    primary_matches, secondary_matches = [], []
    for rank, part in enumerate([*parts, _SCOPE_END]):
        (
            primary_matches if part.strong or part.role == SECRET else secondary_matches
        ).append(_find_matches(text, part, rank))

    candidates_df = texts_df.withColumn(
        "finds", with_pushdown_barrier(F.concat(*primary_matches))
    ).filter(F.size("finds") > 0)
    matches_df = candidates_df.select(
        text_hash_key(text).alias("key"),
        F.concat("finds", *secondary_matches).alias("all"),
    ).distinct()
    end_offset = F.sum("advance").over(
        Window.partitionBy("key", "rank").orderBy("number")
    )
    spans_df = (
        matches_df.repartition("key")
        .select("key", F.inline("all"))
        .withColumn("end", end_offset)
    )
    spans_df = spans_df.filter("passes").withColumn(
        "start", F.col("end") - F.col("length")
    )

    is_scope_end = F.col("rank") == len(parts)
    spans_df = spans_df.withColumn(
        "scope",
        F.count_if(is_scope_end).over(Window.partitionBy("key").orderBy("start")),
    )
    return spans_df.filter(~is_scope_end).select(
        "key", "scope", "start", "end", "rank", "kind", "role", "strong"
    )


def _flag_linked_spans(spans_df: DataFrame, reach: int) -> DataFrame:
    """Add ``linked`` using a range join between secrets and other roles, implemented as an equi-join on offset bins.

    A bin (``cell``) is narrower than any span padded by ``reach``, so every padded span that overlaps a bin crosses
    one of its boundaries. Two aggregated bounds per bin therefore summarize all of them, and each span joins to at
    most one row per bin regardless of how many spans are nearby.
    """
    bin_width = reach + 1
    is_secret = F.col("role") == SECRET

    def explode_bins(start: Column, end: Column) -> Column:
        return F.explode(
            F.sequence(F.floor(start / bin_width), F.floor(end / bin_width))
        ).alias("cell")

    padded_start = F.col("start") - reach
    padded_end = F.col("end") + reach
    covers_bin_start = padded_start <= F.col("cell") * bin_width
    bin_bounds_df = spans_df.select(
        "*", explode_bins(padded_start, padded_end)
    ).groupBy("key", "scope", "cell", (~is_secret).alias("is_secret"))
    bin_bounds_df = bin_bounds_df.agg(
        F.max(F.when(covers_bin_start, padded_end)).alias("up_to"),
        F.min(F.when(~covers_bin_start, padded_start)).alias("on_from"),
    )

    binned_df = spans_df.select(
        "*", is_secret.alias("is_secret"), explode_bins(F.col("start"), F.col("end"))
    )
    joined_df = binned_df.join(
        bin_bounds_df, ["key", "scope", "cell", "is_secret"], "left"
    )
    is_in_range = (F.col("start") <= F.col("up_to")) | (
        F.col("end") >= F.col("on_from")
    )
    return joined_df.groupBy(spans_df.columns).agg(
        (F.count_if(is_in_range) > 0).alias("linked")
    )


def _split_around_spans(text: Column, spans: Column) -> Column:
    """Return the substrings of ``text`` before, between and after the ranges covered by ``spans``."""
    gap_starts = F.concat(F.array(F.lit(0)), F.sort_array(spans["end"]))
    gap_ends = F.concat(F.sort_array(spans["start"]), F.array(F.length(text)))
    gaps = F.filter(
        F.arrays_zip(gap_starts.alias("start"), gap_ends.alias("end")),
        lambda gap: gap.start <= gap.end,
    )

    # UTF-32 is fixed-width, so slicing does not scan the text from the start. The decoder strips a leading byte
    # order mark (BOM), so prepend one to preserve any BOM that the substring itself starts with.
    def extract_gaps(utf32_bytes: Column) -> Column:
        def extract_gap(gap: Column) -> Column:
            gap_bytes = F.substring(
                utf32_bytes,
                (4 * gap.start + 1).cast("int"),
                (4 * (gap.end - gap.start)).cast("int"),
            )
            return F.decode(F.concat(F.unhex(F.lit("0000FEFF")), gap_bytes), "UTF-32")

        return F.transform(gaps, extract_gap)

    return F.flatten(F.transform(F.array(F.encode(text, "UTF-32")), extract_gaps))
