"""Allow and block URLs by host and path rules.

The rules form a trie: first the labels of the host from the right
(``net``, ``example``, ``www``), then the segments of the path. One walk down
the trie finds the longest rule that fits a URL, whatever the number of rules.
The trie goes to the executors as a broadcast value; its size follows the rule
list, which is an argument, and is checked against ``MAX_RULES``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import lower_ascii

#: A rule takes a few hundred bytes in the trie, so this bounds the broadcast to a few hundred megabytes.
MAX_RULES = 1_000_000


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass
class _Node:
    below: dict[str, _Node] = field(default_factory=dict)
    paths: _Node | None = None
    # rules whose path ends inside the next segment, by the characters they ask for, the longest first
    ends: dict[str, Rule] = field(default_factory=dict)


class RuleTrie:
    """Rules by reversed host labels and path segments."""

    def __init__(self, rules: Sequence[Rule]):
        if len(rules) > MAX_RULES:
            raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} fit in one broadcast trie")
        self.root = _Node()
        for rule in rules:
            if rule.verdict not in ("allow", "block") or not rule.host:
                raise ValueError(f"a rule needs a host and the verdict allow or block: {rule}")
            node = self.root
            for label in reversed(rule.host.lower().split(".")):
                node = node.below.setdefault(label, _Node())
            node.paths = node = node.paths or _Node()
            *whole, last = rule.path.split("/")
            for segment in whole:
                node = node.below.setdefault(segment, _Node())
            held = node.ends.get(last)
            if held is not None and held.verdict != rule.verdict:
                raise ValueError(f"both verdicts for {rule.name!r}")
            node.ends[last] = rule
            node.ends = dict(sorted(node.ends.items(), key=lambda e: -len(e[0])))

    @staticmethod
    def _longest_path(node: _Node, path: str) -> Rule | None:
        found, segments = None, path.split("/")
        for segment in segments:
            found = next((rule for start, rule in node.ends.items() if segment.startswith(start)), found)
            node = node.below.get(segment)
            if node is None:
                break
        return found

    def match(self, host: str, path: str) -> Rule | None:
        """The longest rule that fits: the most characters of host and path together, then the longer host."""
        node, best = self.root, None
        for label in reversed(host.split(".")):
            node = node.below.get(label)
            if node is None:
                break
            found = self._longest_path(node.paths, path) if node.paths else None
            if found is not None and (best is None or len(found.name) >= len(best.name)):
                best = found
        return best


def judge_urls(pages: DataFrame, rules: Sequence[Rule], default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per input row: ``id_col, host, path, rule, verdict``.

    The host lies between the first ``://`` and the next ``/``, ``?``, ``#`` or
    the end, with A-Z lower-cased; the path goes on up to ``?``, ``#`` or the
    end. A null URL or one without ``://`` has an empty host and path. Where no
    rule fits, ``rule`` is null and ``verdict`` is ``default``. Repeated rows
    stay, null ids too, and other columns are not read. An empty table gives
    an empty result.
    """
    if default not in ("allow", "block"):
        raise ValueError(f"default must be allow or block, not {default!r}")
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    @F.pandas_udf("struct<rule string, verdict string>")
    def judged(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in parts:
            found = [trie.value.match(h, p) for h, p in zip(hosts, paths)]
            yield pd.DataFrame({"rule": [r and r.name for r in found], "verdict": [r.verdict if r else default for r in found]})

    after = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col(url_col), F.lit(""))
    split = pages.select(
        F.col(id_col).alias("id"), lower_ascii(F.regexp_extract(url, after, 1)).alias("host"), F.regexp_extract(url, after, 2).alias("path")
    )
    told = split.withColumn("told", judged("host", "path"))
    return told.select(F.col("id").alias(id_col), "host", "path", "told.rule", "told.verdict")
