"""URL classification using host/path rules and a blocklist of any size. Uses only DataFrame functions."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from epispark.functions.columns import any_of, alias_columns
from epispark.llm.frames import ascii_lower, unnest_columns, nest_columns, text_or_empty
from epispark.operators.skew import find_hot_keys, salted_join
from epispark.sources.workspace import checkpoint, checkpoint_and_count

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Query parameters used only for referral tracking.
_TRACKING_PARAMS = ("utm_[a-z]+", "gclid", "fbclid", "msclkid", "ref")

# Each Bloom filter block has eight 64-bit words (512 bits). A key sets one bit per word in a single block.
_BLOOM_WORD_COLUMNS = [f"word_{i}" for i in range(8)]
_BLOCK_BYTES = 64


class UrlRule(NamedTuple):
    """A rule that assigns ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to ``?`` or ``#``; empty if absent."""
    return regexp_extract(url, _HOST_AND_PATH, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, ``www.``, default port, trailing dot and slashes, fragment and tracking
    parameters, and sorts the remaining query parameters.
    """
    host = regexp_replace(url_host(url), r"^(?:.*@)?(?:www\.)?|\.?(?::80|:443)?\z", "")
    path = rtrim(url_path(url), lit("/"))
    params = split(regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "&")
    filtered_params = F.filter(
        params,
        lambda param: ~param.rlike(rf"^(?:(?:{'|'.join(_TRACKING_PARAMS)})=|\z)"),
    )
    query = nullif(array_join(sort_array(filtered_params), "&"), lit(""))
    return when(host != "", concat_ws("?", concat(host, path), query))


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    *,
    bits_per_url: float = 12,
    max_filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Classify pages by ``url``, adding ``host``, ``path``, the matched ``rule``, ``verdict`` and ``listed``.

    The longest matching rule takes precedence, with ties broken by rule order. If no rule matches, a page is
    blocked when its canonical URL matches that of a ``url`` in ``blocklist``, and allowed otherwise. A blocked
    Bloom filter, capped at ``max_filter_bytes``, rules out most pages without a shuffle. Only possible hits
    are shuffled for an exact hash join, so a saturated filter affects performance but not results.

    A URL that is null or lacks ``://`` gets an empty host and path and is allowed; such blocklist entries are
    ignored. URLs are compared without truncation. Duplicate pages each get a verdict, while the blocklist is
    deduplicated. Either input may be empty. Other columns are preserved unless an output column has the same name.
    """
    url = text_or_empty("url")
    keys, n_keys = checkpoint_and_count(
        blocklist.select(canonical_url(url).alias("key")).dropna().distinct()
    )
    n_blocks = max(
        1, min(math.ceil(n_keys * bits_per_url / 8), max_filter_bytes) // _BLOCK_BYTES
    )

    keyed_pages = nest_columns(
        pages, key=canonical_url(url), host=url_host(url), path=url_path(url)
    )
    probed = probe_bloom_filter(
        keyed_pages, checkpoint(build_bloom_filter(keys, n_blocks)), n_blocks
    )
    definite_misses = probed.where("NOT possible_hit").withColumn("listed", lit(False))
    possible_hits = probed.where("possible_hit").withColumn(
        "spread", F.hash(col("row").cast("string"))
    )
    blocklist_lookup = keys.withColumn("listed", lit(True)).hint("shuffle_hash")
    hot_keys = find_hot_keys(
        pages,
        ["key"],
        derive=lambda sample: sample.select(canonical_url(url).alias("key")),
    )
    joined = salted_join(
        possible_hits, blocklist_lookup, "key", "left", spread_by="spread", hot=hot_keys
    )

    rule = _longest_matching_rule(rules)
    blocklist_verdict = when(col("listed"), "block").otherwise("allow")
    classified = definite_misses.unionByName(
        joined.drop("spread").fillna({"listed": False})
    )
    classified = classified.withColumns(
        {"rule": rule["name"], "verdict": coalesce(rule["verdict"], blocklist_verdict)}
    )
    return unnest_columns(classified, "host", "path", "rule", "verdict", "listed")


def build_bloom_filter(keys: DataFrame, n_blocks: int) -> DataFrame:
    """Build a blocked Bloom filter over ``key``, with one row per non-empty block (at most ``n_blocks``)."""
    words = (bit_or(mask).alias(word) for word, mask in _bloom_bit_masks().items())
    return keys.groupBy(_bloom_block_index(n_blocks).alias("block")).agg(*words)


def probe_bloom_filter(df: DataFrame, blocks: DataFrame, n_blocks: int) -> DataFrame:
    """Add a ``possible_hit`` flag for each ``key``. False positives are possible, but false negatives are not."""
    has_unset_bit = any_of(
        col(word).bitwiseAND(mask) == 0 for word, mask in _bloom_bit_masks().items()
    )
    return (
        df.withColumn("block", _bloom_block_index(n_blocks))
        .join(broadcast(blocks), "block", "left")
        .withColumn(
            "possible_hit",
            coalesce(~has_unset_bit, lit(False)) & col("key").isNotNull(),
        )
        .drop("block", *_BLOOM_WORD_COLUMNS)
    )


def _bloom_block_index(n_blocks: int) -> Column:
    return pmod(xxhash64("key"), lit(n_blocks))


def _bloom_bit_masks() -> dict[str, Column]:
    """Return the key's single-bit mask for each word, each derived from six bits of a second hash."""
    return {
        word: expr(f"shiftleft(1L, int(shiftright(xxhash64(key, 1), {6 * i}) & 63))")
        for i, word in enumerate(_BLOOM_WORD_COLUMNS)
    }


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = concat(lit("."), col("host"))
    rule_matches = (
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(
                *alias_columns(
                    name=lit(rule.host + rule.path), verdict=lit(rule.verdict)
                )
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )
