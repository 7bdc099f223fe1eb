"""URL filters: host and path rules first, then a list of single URLs behind a blocked Bloom filter."""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemart.functions.values import with_pushdown_barrier
from hazemart.llm.columns import restore_columns, stash_columns, text_or_empty
from hazemart.operators.joins import lookup_join
from hazemart.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Query parameters that only track a visit and do not change the page.
_TRACKING_PARAM_PATTERN = r"^(?:utm_\w+|gclid|fbclid|msclkid|mc_[ce]id)(?:=|\z)"
# The escapes of letters, digits and "-._~", which mean the same written out.
_UNRESERVED_HEX_PATTERN = r"(?i:2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)"
_BLOCK_WORD_COLUMNS = [f"word_{number}" for number in range(8)]
_BLOCK_BYTES = 8 * len(_BLOCK_WORD_COLUMNS)
# This much holds 12 bits for each of 44 million URLs.
MAX_FILTER_BYTES = 64 << 20


@dataclass(frozen=True)
class UrlRule:
    """The verdict for URLs of ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


class BlockedBloomFilter:
    """A table of 512-bit blocks. A key sets one bit in each word of one block, so a probe joins just one row."""

    def __init__(
        self, keys: DataFrame, bits_per_key: float, max_bytes: int = MAX_FILTER_BYTES
    ):
        """Build the filter for the one column of ``keys``. With 12 bits per key, about 1 in 250 others passes.

        It stops growing at ``max_bytes``, so it can always be broadcast. More keys then let more others pass.
        """
        wanted = math.ceil(keys.count() * bits_per_key / (8 * _BLOCK_BYTES))
        self.size = max(1, min(wanted, max_bytes // _BLOCK_BYTES))
        hashed = self._hashed(keys, keys[0])
        words = [
            F.bit_or(_bit_mask(number)).alias(word)
            for number, word in enumerate(_BLOCK_WORD_COLUMNS)
        ]
        self.blocks = materialize(hashed.groupBy("block").agg(*words))

    def probe(self, rows: DataFrame, key: Column, name: str) -> DataFrame:
        """Add a column that is true for every key of the filter, and rarely for others."""
        probed = self._hashed(rows, key).join(F.broadcast(self.blocks), "block", "left")
        all_set = reduce(
            and_,
            (
                F.col(word).bitwiseAND(_bit_mask(number)) != 0
                for number, word in enumerate(_BLOCK_WORD_COLUMNS)
            ),
        )
        return probed.select(*rows.columns, all_set.eqNullSafe(True).alias(name))

    def _hashed(self, rows: DataFrame, key: Column) -> DataFrame:
        return rows.withColumns(
            {
                "block": F.pmod(F.xxhash64(key), F.lit(self.size)),
                "bits": F.xxhash64(F.lit(1), key),
            }
        )


def _bit_mask(word: int) -> Column:
    return F.expr(f"shiftleft(1L, int(shiftright(bits, {6 * word}) & 63))")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z lower-cased; empty without ``://``."""
    return F.translate(
        F.regexp_extract(url, _URL_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(url, _URL_PATTERN, 2)


def canonical_url(url: Column) -> Column:
    """One spelling for the URLs of a page, or null if there is no host.

    The scheme, login, default port, ``www.``, fragment, tracking parameters, index file, and empty or dot segments
    go. Needless escapes are written out, and the parameters are sorted.
    """
    host = F.regexp_replace(
        url_host(url), r"(?s)^(?:.*@)?(?:www\.)?|\.?(?::(?:80|443)?)?\z", ""
    )
    path = F.regexp_replace(
        _resolve_dot_segments(_percent_decode(url_path(url))),
        r"(?:^|/)index\.(?:html?|php)\z",
        "",
    )
    parameters = F.split(_percent_decode(F.regexp_extract(url, _URL_PATTERN, 3)), "&")
    query = F.array_join(
        F.sort_array(
            F.filter(
                parameters,
                lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAM_PATTERN),
            )
        ),
        "&",
    )
    return F.concat(
        F.nullif(host, F.lit("")),
        F.lit("/"),
        F.concat_ws("?", path, F.nullif(query, F.lit(""))),
    )


def _resolve_dot_segments(path: Column) -> Column:
    """The path's named segments. Read from the end, each ``..`` cancels the next one."""
    segments = F.filter(F.split(path, "/"), lambda segment: ~segment.isin("", "."))

    def step(state: Column, segment: Column) -> Column:
        return (
            F.when(segment == "..", state.withField("owed", state.owed + 1))
            .when(state.owed > 0, state.withField("owed", state.owed - 1))
            .otherwise(
                state.withField(
                    "tail", F.concat_ws("/", segment, F.nullif(state.tail, F.lit("")))
                )
            )
        )

    resolved = F.aggregate(
        F.reverse(segments),
        F.struct(F.lit(0).alias("owed"), F.lit("").alias("tail")),
        step,
    )
    return F.when(path.contains(".."), resolved.tail).otherwise(
        F.array_join(segments, "/")
    )


def _percent_decode(part: Column) -> Column:
    protected = F.replace(
        F.regexp_replace(part, f"%(?!{_UNRESERVED_HEX_PATTERN})", "%25"),
        F.lit("+"),
        F.lit("%2B"),
    )
    return F.url_decode(protected)


def filter_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    *,
    url: str = "url",
    bits_per_url: float = 12,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Every row of ``pages`` with ``host``, ``path``, ``canonical_url``, ``listed``, ``rule`` and ``verdict``.

    The longest rule that fits gives the verdict; of equally long ones, a blocking one does. Without a rule, a page
    is blocked if its canonical URL is that of a ``url`` in ``blocklist``. The Bloom filter, a fortieth of the list's
    size and at most ``max_filter_bytes``, is broadcast and settles most pages where they lie. Only its possible hits
    go on to the exact hash join, so ``listed`` is right at any size of the filter. The list itself is broadcast only
    if it is small enough, and else joined with hot keys salted.

    A URL that is null or lacks ``://`` has an empty host and path, is never listed and is allowed. Such entries of
    the list are ignored. Repeated pages stay, and repeated entries do not multiply them. Columns with the six
    names are replaced. Only built-in functions run.
    """
    listed = blocklist.select(
        canonical_url(text_or_empty("url")).alias("canonical_url")
    )
    listed = materialize(listed.distinct()).dropna()
    address = text_or_empty(url)
    work = stash_columns(
        pages, host=url_host(address), path=url_path(address), address=address
    )
    work = work.withColumn(
        "canonical_url", with_pushdown_barrier(canonical_url(F.col("address")))
    )

    probed = BlockedBloomFilter(listed, bits_per_url, max_filter_bytes).probe(
        work, F.col("canonical_url"), "possible"
    )
    entries = listed.withColumn("listed", F.lit(True))
    checked = lookup_join(
        probed.filter("possible"), entries, ["canonical_url"], "left", hashed=True
    )
    judged = checked.unionByName(
        probed.filter(~F.col("possible")), allowMissingColumns=True
    ).fillna(False, "listed")

    judged = judged.withColumn(
        "winner", _match_longest_rule(rules, F.col("host"), F.col("path"))
    )
    verdict = F.coalesce(
        "winner.verdict", F.when(F.col("listed"), BLOCK).otherwise(ALLOW)
    )
    return restore_columns(
        judged,
        pages,
        "host",
        "path",
        "canonical_url",
        "listed",
        rule=F.col("winner.name"),
        verdict=verdict,
    )


def _match_longest_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    choices = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    ]
    return F.coalesce(
        *choices, F.lit(None).cast("struct<name: string, verdict: string>")
    )
