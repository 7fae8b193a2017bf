"""Judge URLs by pattern rules that are looked up by their rarest literal token.

A rule has a regular expression over the URL's host and path, and the literal
tokens that every matching URL must contain.  The URLs themselves are counted
to find each rule's rarest token, and the rule is filed under it.  A URL then
fetches the rules filed under its own tokens and runs only those expressions.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuelab.llm.common import fold_case

TOKEN = "[^a-z0-9]+"


class Rule(NamedTuple):
    """``name`` is reported; ``verdict`` is allow or block; of matching rules the highest ``rank`` wins."""

    name: str | None
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int


def site_rule(site: str, verdict: str) -> Rule:
    """A rule for ``host/path``: the host, its subdomains, and paths that start so; longer rules outrank shorter."""
    host, slash, path = site.partition("/")
    tokens = tuple(t for t in re.split(TOKEN, host.lower()) if t)
    return Rule(site, verdict, rf"^([^/]*\.)?{re.escape(host)}{re.escape(slash + path)}", tokens, 1000 + len(site))


def word_rule(word: str) -> Rule:
    """Block hosts and paths with ``word`` as a token of its own."""
    return Rule(None, "block", rf"(?i)(^|[^a-z0-9]){re.escape(word)}($|[^a-z0-9])", (word,), 0)


SITE_RULES = (
    site_rule("net/", "block"),
    site_rule("example.net/en/", "allow"),
    site_rule("example.com/de/", "block"),
    site_rule("org/fr/", "allow"),
)

#: Words that mark gambling, drug, adult and link-farm addresses.
WORD_RULES = tuple(map(word_rule, ("casino", "poker", "pills", "viagra", "porn", "xxx", "spam", "warez")))


def host_of(url) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    return fold_case(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url) -> Column:
    """After the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(address) -> Column:
    return F.array_distinct(F.split(F.lower(address), TOKEN))


def rarest_tokens(addresses: DataFrame, rules: tuple[Rule, ...]) -> dict[str, list[Rule]]:
    """File each rule under the one of its tokens that the fewest rows of ``address`` hold, ties by name.

    The counts cover all rows, but only tokens of rules are counted and
    returned: at most one number for each.
    """
    wanted = sorted({t for r in rules for t in r.tokens})
    token = addresses.select(F.explode(_tokens(F.col("address"))).alias("token"))
    seen = {r["token"]: r["count"] for r in token.where(F.col("token").isin(wanted)).groupBy("token").count().collect()}
    index: dict[str, list[Rule]] = {}
    for rule in rules:
        index.setdefault(min(rule.tokens, key=lambda t: (seen.get(t, 0), t)), []).append(rule)
    return index


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = SITE_RULES + WORD_RULES, otherwise: str = "allow") -> DataFrame:
    """Add ``host, path, rule, verdict`` to rows with a ``url``.

    ``rule`` names the winning rule, null where it has no name or none
    matches; without a match the verdict is ``otherwise``.  Null and malformed
    URLs have an empty host and path, match nothing and keep their row.
    """
    parts = pages.withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
    address = F.concat("host", "path")
    index = rarest_tokens(parts.select(address.alias("address")), rules)
    filed = F.create_map(*[x for token, group in sorted(index.items()) for x in (F.lit(token), F.array(*[
        F.struct(F.lit(r.rank).alias("rank"), F.lit(r.name).cast("string").alias("name"), F.lit(r.verdict).alias("verdict"),
                 F.lit(r.pattern).alias("pattern")) for r in group]))])
    fetched = F.flatten(F.transform(F.filter(_tokens(address), lambda t: F.map_contains_key(filed, t)), lambda t: filed[t]))
    matching = F.filter(fetched, lambda r: F.regexp_like(address, r["pattern"]))
    judged = parts.withColumn("_won", F.array_max(matching))
    return (judged.withColumn("rule", F.col("_won.name"))
            .withColumn("verdict", F.coalesce("_won.verdict", F.lit(otherwise))).drop("_won"))
