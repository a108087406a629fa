"""Allow and block rules for urls, looked up in a trie of reversed host labels and path segments.

A rule names a host and a path.  It fits the host and all its subdomains when the
url's path starts with the rule's.  Of all rules that fit, the longest decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rules are sent to every task in tries of at most this many characters of rule text each.
TRIE_CHARS = 8_000_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


class RuleTrie:
    """Host labels from the last to the first lead to a node; its path segments lead on to rules."""

    def __init__(self, rules: Iterable[Rule]):
        self.root: dict = {}
        for rule in rules:
            node = self.root
            for label in reversed(rule.host.lower().split(".")):
                node = node.setdefault(("host", label), {})
            *whole, rest = rule.path.split("/")
            for segment in whole:
                node = node.setdefault(("path", segment), {})
            known = node.setdefault("rules", {}).get(rest)
            if known is None or rule.verdict == "block":
                node["rules"][rest] = rule

    def longest(self, host: str, path: str) -> Rule | None:
        """The fitting rule with the longest text; of equally long ones, that with the longer host."""
        best, node = None, self.root
        for label in reversed(host.split(".")):
            node = node.get(("host", label))
            if node is None:
                break
            for rule in self._on_path(node, path):
                if best is None or len(rule.host) + len(rule.path) >= len(best.host) + len(best.path):
                    best = rule
        return best

    @staticmethod
    def _on_path(node: dict, path: str) -> Iterator[Rule]:
        while node is not None:
            for rest, rule in node.get("rules", {}).items():
                if path.startswith(rest):
                    yield rule
            segment, slash, path = path.partition("/")
            node = node.get(("path", segment)) if slash else None


def _tries(rules: Iterable[Rule]) -> Iterator[RuleTrie]:
    held, size = [], 0
    for rule in rules:
        held.append(rule)
        size += len(rule.host) + len(rule.path)
        if size >= TRIE_CHARS:
            yield RuleTrie(held)
            held, size = [], 0
    if held:
        yield RuleTrie(held)


def _lookup(trie: RuleTrie) -> Column:
    @F.pandas_udf("length int, host_length int, rule string, verdict string")
    def match(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = [trie.longest(host, path) for host, path in zip(hosts, paths, strict=True)]
        return pd.DataFrame([(len(r.host) + len(r.path), len(r.host), r.host + r.path, r.verdict) if r else (-1, -1, None, None)
                             for r in found], columns=["length", "host_length", "rule", "verdict"])

    return match.asNondeterministic()("host", "path")


def judge_urls(pages: DataFrame, rules: Iterable[Rule], default: str = "allow",
               id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """One row per page: its host, path, the deciding rule (or null) and the verdict.

    The host is what stands between the first ``://`` and the next ``/``, ``?`` or ``#``,
    in lower case; a null url and one without ``://`` have an empty host and path.
    Where no rule fits, the verdict is ``default``.  Of two rules for one place,
    ``block`` wins.  Repeated rows are judged alike; other columns are ignored.
    """
    part = lambda k: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    urls = (pages.select(F.col(id_column).alias("id"), F.col(url_column).cast("string").alias("url"))
            .select("id", F.translate(part(1), _UPPER, _LOWER).alias("host"), part(2).alias("path")))
    matches = [_lookup(trie) for trie in _tries(rules)]
    for k, match in enumerate(matches):
        urls = urls.withColumn(f"match{k}", match)
    names = [F.col(f"match{k}") for k in range(len(matches))]
    best = F.greatest(*names) if len(names) > 1 else names[0] if names else F.lit(None).cast("struct<rule string, verdict string>")
    return (urls.withColumn("best", best)
            .select(F.col("id").alias(id_column), "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
