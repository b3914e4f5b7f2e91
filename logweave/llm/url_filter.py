"""URL filter: rules first, then a naive Bayes score of segmented host and path words.

Host names often join words without a break. A unigram model of words splits them by the
likeliest segmentation (Viterbi); multinomial naive Bayes then scores the words. The unigram
model counts the words of all addresses; only the classifier is fitted on a sample of them.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.common import map_columns, read_columns

#: ``(rule, verdict)``: a host, then the beginning of a path. The longest rule that fits decides.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
#: Words that mark a host as unwanted; hosts with one of them are the model's first examples.
UNWANTED = frozenset("""ads adult bet bets betting bingo casino crypto escort gambling jackpot loans lottery pills poker porn sex
    slots spam viagra warez xxx""".split())
#: Most different (host, path) pairs that the classifier is fitted on.
TRAINING_ROWS = 20_000
#: Added to every word count of the classifier. Small, as hosts are few and most words are rare.
SMOOTHING = 0.05
#: Longest word of the unigram model: a part of a host name has no more letters.
LONGEST_WORD = 63
LETTERS = re.compile(r"[^\W\d_]+")
SCHEMA = "page_id long, host string, path string, rule string, verdict string, score double"


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` that fits; null if none does."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(set(rules), key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        chosen = F.when(fits, F.lit(rule)).otherwise(chosen)
    return chosen


@dataclass
class UrlModel:
    """``words``: log probability of each known word; ``odds``: what a word adds to the log odds
    that an address is unwanted; ``prior``: the log odds before any word."""

    words: dict[str, float]
    odds: dict[str, float]
    prior: float
    longest: int = 0
    _seen: dict[str, tuple] = field(default_factory=dict, repr=False)

    def __post_init__(self):
        self.longest = max(map(len, self.words), default=1)

    def split(self, name: str) -> tuple[str, ...]:
        """Likeliest split of ``name`` into known words; unknown stretches cost more by length."""
        if name in self._seen:
            return self._seen[name]
        best, back = [0.0], [0]
        for end in range(1, len(name) + 1):
            options = []
            for start in range(max(0, end - max(self.longest, 24)), end):
                word = name[start:end]
                cost = self.words.get(word, -12.0 - 2.5 * len(word))
                options.append((best[start] + cost, start))
            score, start = max(options)
            best.append(score)
            back.append(start)
        parts, end = [], len(name)
        while end:
            parts.append(name[back[end]:end])
            end = back[end]
        if len(self._seen) > 100_000:
            self._seen.clear()
        return self._seen.setdefault(name, tuple(reversed(parts)))

    def tokens(self, host: str, path: str) -> list[str]:
        return [w for name in LETTERS.findall(f"{host} {path.lower()}") for w in self.split(name)]

    def score(self, host: str, path: str) -> float:
        """Log odds that the address is unwanted."""
        return self.prior + sum(self.odds.get(w, 0.0) for w in self.tokens(host, path))


def separate_words(host: str, path: str) -> set[str]:
    """Words that stand by themselves in an address: those of the path, of host labels with several words, and the
    top-level domain. Any other label may be words joined without a break, so it is no evidence of a word, also where
    the path repeats it."""
    *labels, top = host.split(".")
    words = {*LETTERS.findall(path.lower())}.union(*(parts for label in labels if len(parts := LETTERS.findall(label)) > 1))
    if labels or "-" in top:
        words.update(LETTERS.findall(top))
    return {w for w in words if len(w) <= LONGEST_WORD} - {*labels}


def count_words(pages: DataFrame) -> dict[str, int]:
    """Number of different hosts for each separate word in all addresses of ``pages``."""
    def cut(hosts, paths):
        pairs = {(h, w) for h, p in zip(hosts, paths) for w in separate_words(h, p)}
        return [h for h, _ in pairs], [w for _, w in pairs]

    parts = pages.select(url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    found = map_columns(parts, cut, "host string, word string")
    counts = found.distinct().groupBy("word").count().toPandas()
    return dict(zip(counts["word"], counts["count"].tolist()))


def fit_urls(addresses: Iterable[tuple[str, str]], word_counts: Mapping[str, int] | None = None,
             unwanted: frozenset[str] = UNWANTED) -> UrlModel:
    """Fit the classifier on different ``(host, path)`` pairs, and the word model on ``word_counts`` or else on the same pairs.

    Word counts are numbers of different hosts, so a busy site weighs as much as a quiet one.
    """
    by_host: dict[str, set[str]] = {}
    separate: set[tuple[str, str]] = set()
    for host, path in addresses:
        by_host.setdefault(host, set()).update(LETTERS.findall(path.lower()))
        if word_counts is None:
            separate.update((host, w) for w in separate_words(host, path))
    counts = Counter(w for _, w in separate) if word_counts is None else Counter(word_counts)
    for word in unwanted:
        counts[word] += 1
    total = sum(counts.values())
    model = UrlModel({w: math.log(k / total) for w, k in counts.items() if len(w) > 1 or k > 2}, {}, 0.0)
    classes, hosts = (Counter(), Counter()), [0, 0]
    for host, words in by_host.items():
        found = {w for name in {*LETTERS.findall(host), *words} for w in model.split(name)}
        label = int(bool(found & unwanted))
        hosts[label] += 1
        classes[label].update(found)
    known = unwanted | classes[0].keys() | classes[1].keys()
    totals = [sum(c.values()) + SMOOTHING * len(known) for c in classes]
    odds = {w: math.log((classes[1][w] + SMOOTHING) / totals[1]) - math.log((classes[0][w] + SMOOTHING) / totals[0])
            for w in known}
    return UrlModel(model.words, odds, math.log((hosts[1] + 1) / (hosts[0] + 1)))


def judge_urls(pages: DataFrame, model: UrlModel, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Host, path, fitting rule, verdict and model score for every row of ``pages``.

    The rule's verdict counts where one fits, else the model's. Addresses that are null or have
    no ``://`` have an empty host and path and are allowed unless the model objects; repeated rows
    stay; other columns are ignored; an empty table gives an empty result.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    parts = parts.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), [r for r, _ in rules]))
    verdicts = dict(rules)

    def judge(ids, hosts, paths, fitting):
        scores = [model.score(h, p) for h, p in zip(hosts, paths)]
        said = [verdicts[r] if r else "block" if s > 0 else "allow" for r, s in zip(fitting, scores)]
        return ids, hosts, paths, fitting, said, scores

    return map_columns(parts, judge, SCHEMA)


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on the address of every stored page, by word counts of all stored addresses and a classifier fitted on a sample."""
    pages = read_columns(spark, base_dir, "pages", "page_id", "url")
    pairs = (pages.select(url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")).distinct()
             .orderBy(F.xxhash64("host", "path"), "host", "path").limit(TRAINING_ROWS))
    return judge_urls(pages, fit_urls(((r.host, r.path) for r in pairs.collect()), count_words(pages)))
