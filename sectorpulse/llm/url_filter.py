"""URL allowlist and blocklist filtering, using a broadcast trie of reversed host labels followed by path segments.

A rule matches its host and all subdomains when the rule's path is a prefix of the URL's path. The longest matching
rule takes precedence, and block rules win ties.

Edge cases: a null URL, or one without `://`, has an empty host and path and matches no rule. The rule path `/` does
not match an empty path. The host is the full authority, including any port or user name. URLs are never truncated, and
duplicate rows each get a verdict. Existing columns with the same names as the output columns are overwritten.
"""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_extract,
    struct,
    translate,
)

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# At this total length (about half a million rules), the trie uses about 300 MB in each Python worker.
MAX_RULE_CHARS = 10_000_000

# Reserved trie keys. Host labels and path segments cannot contain a slash, so they never collide with these.
PATHS, ENDINGS = "/", "//"
LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class UrlRule(NamedTuple):
    verdict: str
    host: str
    path: str = ""


def apply_url_rules(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    default: str = ALLOW,
    max_rule_chars: int = MAX_RULE_CHARS,
) -> DataFrame:
    """Add the `host`, `path`, best matching `rule` and `verdict` for each `url` in `pages`.

    If no rule matches, `rule` is null and `verdict` is `default`. To limit the broadcast size, raises `ValueError` if
    the rules total more than `max_rule_chars` characters.
    """
    _validate_verdict(default)
    trie = pages.sparkSession.sparkContext.broadcast(_build_trie(rules, max_rule_chars))

    @arrow_udf("struct<rule: string, verdict: string>")
    def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        decisions = [
            max(
                _iter_matching_rules(trie.value, host, path),
                key=_precedence,
                default=(None, default),
            )
            for host, path in zip(hosts.to_pylist(), paths.to_pylist())
        ]
        return pa.array(
            decisions, pa.struct({"rule": pa.string(), "verdict": pa.string()})
        )

    host, path = (
        regexp_extract(coalesce("url", lit("")), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return (
        pages.withColumns(
            {
                "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
                "path": path,
            }
        )
        .withColumn("rule", match_rules("host", "path"))
        .withColumns({"rule": col("rule.rule"), "verdict": col("rule.verdict")})
    )


def filter_allowed_pages(
    pages: DataFrame, rules: Iterable[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Return the rows whose `url` is allowed, with only their original columns."""
    with_verdicts = apply_url_rules(
        pages.select("url", struct("*").alias("row")), rules, default
    )
    return with_verdicts.filter(col("verdict") == ALLOW).select("row.*")


def _validate_verdict(verdict: str) -> None:
    if verdict not in (ALLOW, BLOCK):
        raise ValueError(f"A verdict is {ALLOW!r} or {BLOCK!r}, not {verdict!r}.")


def _precedence(decision: tuple[str, str]) -> tuple:
    rule, verdict = decision
    return len(rule), verdict == BLOCK, rule


def _build_trie(rules: Iterable[UrlRule], max_chars: int) -> dict:
    """Build the rule trie. The last path segment is prefix-matched, so it is stored under `ENDINGS`, not as an edge."""
    root, total_chars = {}, 0
    for verdict, host, path in rules:
        _validate_verdict(verdict)
        if not host or "/" in host or path[:1] not in ("", "/"):
            raise ValueError(
                f"A rule needs a host and a path that is empty or starts with /: {host!r}, {path!r}."
            )
        if (total_chars := total_chars + len(host) + len(path)) > max_chars:
            raise ValueError(
                f"The rules have more than {max_chars} characters, which is too much to broadcast."
            )
        host, node = host.translate(LOWERCASE_TABLE), root
        *segments, last_segment = path.split("/")
        for key in (*reversed(host.split(".")), PATHS, *segments, ENDINGS):
            node = node.setdefault(key, {})
        length_bucket = node.setdefault(len(last_segment), {})
        decision = (host + path, verdict)
        length_bucket[last_segment] = max(
            decision, length_bucket.get(last_segment, decision), key=_precedence
        )
    return root


def _iter_matching_rules(trie: dict, host: str, path: str) -> Iterator[tuple[str, str]]:
    """Yield the text and verdict of every matching rule."""
    segments, host_node = path.split("/"), trie
    for label in reversed(host.split(".")):
        if (host_node := host_node.get(label)) is None:
            return
        path_node = host_node.get(PATHS)
        for segment in segments:
            if path_node is None:
                break
            for length, length_bucket in path_node.get(ENDINGS, {}).items():
                if decision := length_bucket.get(segment[:length]):
                    yield decision
            path_node = path_node.get(segment)
