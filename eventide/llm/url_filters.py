"""URL rules and block lists judged by one bit-parallel automaton.

All rules are written as globs and packed, one state per literal, into the bits of a few 64-bit words.  One
pass over a URL moves all globs at once (Shift-And with self-loops for wildcards), so the cost of a URL
depends on the number of words, not on the number of rules.  NumPy runs the pass over a batch of URLs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host and its subdomains, from a path prefix on."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


#: The crawl's rules; the longest that fits a URL decides.
CRAWL_RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)
#: Judged where no rule fits: hosts of link farms, and paths that hold no text.
BLOCKED_GLOBS = ("*casino**", "*pills**", "*spam**", "**.exe", "**.zip", "**.jpg", "**.png", "**.mp4")


class GlobAutomaton:
    """Matches byte strings against many globs at once: ``*`` spans anything but ``/``, ``**`` anything."""

    def __init__(self, globs: Sequence[str]):
        literals: list[tuple[int, int]] = []  # state reached, byte that leads to it
        loops: list[tuple[int, bool]] = []  # state that stays, whether on "/" too
        starts, self.ends, state = [], [], 0
        for glob in globs:
            starts.append(state)
            raw, i = glob.encode(), 0
            while i < len(raw):
                if raw[i] == ord("*"):
                    deep = raw[i : i + 2] == b"**"
                    loops.append((state, deep))
                    i += 1 + deep
                else:
                    state += 1
                    literals.append((state, raw[i]))
                    i += 1
            self.ends.append(state)
            state += 1
        self.words = state // 64 + 1
        self.start = np.zeros(self.words, np.uint64)
        self.step = np.zeros((256, self.words), np.uint64)
        self.stay = np.zeros((256, self.words), np.uint64)
        for s in starts:
            self.start[s // 64] |= np.uint64(1 << s % 64)
        for s, byte in literals:
            self.step[byte, s // 64] |= np.uint64(1 << s % 64)
        for s, deep in loops:
            self.stay[:, s // 64] |= np.uint64(1 << s % 64)
            if not deep and (s, True) not in loops:
                self.stay[ord("/"), s // 64] &= ~np.uint64(1 << s % 64)

    def matches(self, texts: Sequence[bytes]) -> np.ndarray:
        """A boolean row per text, a column per glob."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        order = np.argsort(-lengths, kind="stable")
        data = np.frombuffer(b"".join(texts), np.uint8)
        begins = (np.cumsum(lengths) - lengths)[order]
        live = len(texts) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), side="right")
        state = np.tile(self.start, (len(texts), 1))
        for i, n in enumerate(live):
            byte, now = data[begins[:n] + i], state[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = (moved & self.step[byte]) | (now & self.stay[byte])
        ends = np.array(self.ends, np.int64)
        found = np.empty((len(texts), len(ends)), bool)
        found[order] = (state[:, ends // 64] >> (ends % 64).astype(np.uint64)) & np.uint64(1) == 1
        return found


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = CRAWL_RULES, blocked: Sequence[str] = BLOCKED_GLOBS,
               url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    The host follows the first ``://`` and ends before ``/``, ``?`` or ``#``; the path ends before ``?`` or
    ``#``.  A URL that is null or has no ``://`` has neither; no rule or glob fits it, so it is allowed.  Of
    rules of equal length that both fit, the first listed decides.  Columns of these names are replaced.
    """
    ranked = sorted(rules, key=lambda r: -len(r.text))
    automaton = GlobAutomaton([f"*.{r.host}{r.path}**" for r in ranked] + list(blocked))
    n = len(ranked)

    @F.pandas_udf("int")
    def decide(host: pd.Series, path: pd.Series) -> pd.Series:
        # The place of the deciding rule; n: a blocked glob fits; n + 1: nothing fits.
        found = automaton.matches([f".{h}{p}".encode() for h, p in zip(host, path)])
        found = np.column_stack([found[:, :n], found[:, n:].any(axis=1), np.ones(len(found), bool)])
        return pd.Series(found.argmax(axis=1).astype("int32"))

    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(F.col(url), F.lit(""))
    names = F.array(*[F.lit(r.text) for r in ranked], F.lit(None), F.lit(None))
    verdicts = F.array(*[F.lit(r.verdict) for r in ranked], F.lit("block"), F.lit("allow"))
    return (
        pages.withColumns({"host": F.translate(F.regexp_extract(text, parts, 1), UPPER, LOWER),
                           "path": F.regexp_extract(text, parts, 2)})
        .withColumn("rule", decide("host", "path"))
        .withColumns({"rule": F.get(names, F.col("rule")), "verdict": F.get(verdicts, F.col("rule"))})
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every crawled page's host and path, the rule that decides on it and whether it is allowed or blocked."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
