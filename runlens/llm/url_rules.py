"""URL filtering by pattern rules that are indexed by their rarest literal token.

A rule's pattern is matched against a URL's host and path.  Regular expressions
are run only for rules whose index token occurs in the URL, and each rule is
indexed by the one of its tokens that the fewest URLs hold.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile("[A-Za-z0-9]+")


@dataclass(frozen=True)
class Rule:
    """A verdict for URLs that fit a pattern.

    ``pattern`` is either a site such as ``example.com/en/``, which fits the host,
    its subdomains and all paths that start alike, or, with ``wildcard``, a text in
    which ``*`` stands for any characters, fitting anywhere in host and path.  Site
    rules go before wildcard rules, then longer ones before shorter ones.
    """

    verdict: str
    pattern: str
    wildcard: bool = False

    def expression(self) -> re.Pattern:
        if self.wildcard:
            return re.compile(".*?".join(map(re.escape, self.pattern.split("*"))), re.DOTALL)
        return re.compile(rf"(?:[^/]*\.)?{re.escape(self.pattern)}", re.DOTALL)

    def tokens(self) -> list[str]:
        """Literal tokens that a fitting URL always holds in full."""
        found = []
        for part in self.pattern.split("*") if self.wildcard else [self.pattern]:
            for match in _TOKEN.finditer(part):
                open_left = self.wildcard and match.start() == 0
                if not open_left and match.end() < len(part):
                    found.append(match[0])
        return found

    def order(self) -> tuple[bool, int, str]:
        return self.wildcard, -len(self.pattern), self.pattern


#: Host labels of spam sites, and paths of advertisement and tracking calls.
SPAM_PATTERNS = (
    Rule("block", "*casino-win.*", wildcard=True),
    Rule("block", "*-casino.*", wildcard=True),
    Rule("block", "*free-bets.*", wildcard=True),
    Rule("block", "*cheap-pills.*", wildcard=True),
    Rule("block", "*/ads/*", wildcard=True),
    Rule("block", "*/track/click/*", wildcard=True),
)


def host_and_path(url: str | None) -> tuple[str, str]:
    """Host, with A-Z lower-cased, and path of a URL; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    rest = re.split("[?#]", rest, maxsplit=1)[0]
    host, slash, path = rest.partition("/")
    if not found:
        return "", ""
    return re.sub("[A-Z]+", lambda match: match[0].lower(), host), slash + path


def token_counts(pages: DataFrame, tokens: Sequence[str], url: str = "url") -> dict[str, int]:
    """In how many rows' URLs each of the given tokens occurs; one number per token is returned."""
    wanted = pages.sparkSession.createDataFrame([(token,) for token in tokens], "token string")
    held = pages.select(F.explode(F.array_distinct(F.split(url, "[^A-Za-z0-9]+"))).alias("token"))
    counts = held.join(F.broadcast(wanted), "token").groupBy("token").count().collect()
    return dict.fromkeys(tokens, 0) | {row["token"]: row["count"] for row in counts}


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule], *, default: str = "allow", key: str = "page_id", url: str = "url"
) -> DataFrame:
    """Give every URL the verdict of the first rule that fits it, or ``default``.

    Returns ``key``, ``host``, ``path``, ``rule`` (the site rule that decided, else
    NULL), ``verdict`` and ``pattern`` (the wildcard rule that decided, else NULL), one
    row for each row of ``pages``.  NULL URLs and those without ``://`` have an empty
    host and path and get ``default`` unless a rule fits the empty text.
    """
    tokens = sorted({token for rule in rules for token in rule.tokens()})
    counts = token_counts(pages, tokens, url) if tokens else {}
    index: dict[str, list[tuple]] = defaultdict(list)
    for rule in rules:
        rarest = min(rule.tokens(), key=lambda token: (counts[token], token), default="")
        index[rarest].append((rule.order(), rule, rule.expression()))
    index = dict(index)

    def verdict(host: str, path: str) -> tuple[str | None, str, str | None]:
        site = host + path
        candidates = [c for token in {"", *_TOKEN.findall(site)} for c in index.get(token, ())]
        for _, rule, expression in sorted(candidates, key=lambda c: c[0]):
            if expression.search(site) if rule.wildcard else expression.match(site):
                return (None, rule.verdict, rule.pattern) if rule.wildcard else (rule.pattern, rule.verdict, None)
        return None, default, None

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [host_and_path(value) for value in batch.column(url).to_pylist()]
            rows = [(host, path, *verdict(host, path)) for host, path in parts]
            columns = [pa.array(column, pa.string()) for column in zip(*rows, strict=True)]
            if rows:
                yield pa.record_batch([batch.column(key), *columns], [key, *_COLUMNS])

    kind = pages.schema[key].dataType.simpleString()
    text_columns = ", ".join(f"{name} string" for name in _COLUMNS)
    return pages.select(key, url).mapInArrow(judge, f"`{key}` {kind}, {text_columns}")


_COLUMNS = ("host", "path", "rule", "verdict", "pattern")
