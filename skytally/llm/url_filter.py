"""URL allow/block filtering using a broadcast trie of reversed host labels and path segments."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from skytally.llm.batches import (
    fold_broadcast_blocks,
    map_text_batches,
    unique_column_name,
    text_or_empty,
)

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Matches compare as tuples, so field order sets precedence: longest rule, then longest host, then "block" over "allow".
_MATCH_TYPE = pa.struct(
    {
        "length": pa.int32(),
        "host_length": pa.int32(),
        "verdict": pa.string(),
        "rule": pa.string(),
    }
)
Match = tuple[int, int, str, str]


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, block_bytes: int = 8 << 20
) -> DataFrame:
    """Add the `host` and `path` of each `url`, the best matching `rule` (if any) and the `verdict`.

    The host runs from the first "://" to the next "/", "?" or "#", with A-Z lowercased; the path ends at "?" or "#".
    `rules` has columns `verdict` (allow or block), `host` and `path`. A rule matches its host and all subdomains when
    its path is a prefix of the URL's path. The longest rule wins, with ties broken by longer host, then by block over
    allow. Unmatched URLs get `default`. Rule sets larger than `block_bytes` are applied in multiple passes, with one
    trie per pass.

    A null URL or one without "://" has an empty host and path and gets `default`. A null rule path is treated as empty
    and matches any path; rules with no host or no verdict are ignored. Rows are evaluated independently, with no shuffle.
    """
    _validate_verdict(default)
    best_match_col = unique_column_name(pages, "match")

    def apply_block(df: DataFrame, block: pa.Table) -> DataFrame:
        trie = df.sparkSession.sparkContext.broadcast(RuleTrie(block.to_pylist()))

        def find_best_matches(
            hosts: pa.Array, paths: pa.Array, prev_matches: pa.Array
        ) -> list[Match | None]:
            return [
                max(
                    [
                        *trie.value.fitting(host, path),
                        *([tuple(prev_match.values())] if prev_match else []),
                    ],
                    default=None,
                )
                for host, path, prev_match in zip(
                    hosts.to_pylist(), paths.to_pylist(), prev_matches.to_pylist()
                )
            ]

        return df.withColumn(
            best_match_col,
            map_text_batches(
                df,
                find_best_matches,
                _MATCH_TYPE,
                F.col("path"),
                F.col(best_match_col),
                text="host",
            ),
        )

    host, path = (
        F.regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed_pages = pages.withColumns(
        {
            "host": F.translate(host, _UPPER_CASE, _UPPER_CASE.lower()),
            "path": path,
            best_match_col: F.lit(None).cast(from_arrow_type(_MATCH_TYPE)),
        }
    )
    valid_rules = rules.where(
        (F.col("host") != "") & F.col("verdict").isNotNull()
    ).select(
        "verdict",
        F.translate("host", _UPPER_CASE, _UPPER_CASE.lower()).alias("host"),
        text_or_empty("path").alias("path"),
    )
    evaluated_pages = fold_broadcast_blocks(
        parsed_pages, valid_rules, apply_block, block_bytes
    )
    output_cols = {
        "rule": F.col(best_match_col)["rule"],
        "verdict": F.coalesce(F.col(best_match_col)["verdict"], F.lit(default)),
    }
    return evaluated_pages.withColumns(output_cols).drop(best_match_col)


class RuleTrie:
    """A trie of URL rules, keyed by reversed host labels followed by complete path segments.

    Each node is a dict. Label keys end in "." and segment keys in "/", so they never collide. The `None` key holds a
    node's rules, indexed by the remainder of their path, which must be a prefix of the URL's next segment.
    """

    def __init__(self, rules: list[dict]):
        self._root: dict = {}
        for rule in rules:
            self._add(**rule)

    def _add(self, verdict: str, host: str, path: str) -> None:
        _validate_verdict(verdict)
        *segments, prefix = path.split("/")
        node = self._root
        for key in [
            *(f"{label}." for label in reversed(host.split("."))),
            *(f"{segment}/" for segment in segments),
        ]:
            node = node.setdefault(key, {})
        match = (len(host + path), len(host), verdict, host + path)
        rules_by_prefix = node.setdefault(None, {})
        rules_by_prefix[prefix] = max(match, rules_by_prefix.get(prefix, match))

    def fitting(self, host: str, path: str) -> Iterator[Match]:
        """Yield every matching rule. Lookup time is independent of the number of rules."""
        host_node, segments = self._root, path.split("/")
        for label in reversed(host.split(".")):
            if (host_node := host_node.get(f"{label}.")) is None:
                return
            node = host_node
            for segment in segments:
                if rules_by_prefix := node.get(None):
                    yield from _iter_prefix_matches(segment, rules_by_prefix)
                if (node := node.get(f"{segment}/")) is None:
                    break


def _iter_prefix_matches(
    segment: str, rules_by_prefix: dict[str, Match]
) -> Iterator[Match]:
    """Yield the rules keyed by a prefix of `segment`, scanning either the keys or its prefixes, whichever are fewer."""
    candidates = (
        rules_by_prefix
        if len(rules_by_prefix) <= len(segment)
        else (segment[:end] for end in range(len(segment) + 1))
    )
    return (
        rules_by_prefix[prefix]
        for prefix in candidates
        if prefix in rules_by_prefix and segment.startswith(prefix)
    )


def _validate_verdict(verdict: str) -> None:
    if verdict not in (ALLOW, BLOCK):
        raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {verdict!r}")
