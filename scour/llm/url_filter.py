"""URL rules matched by a bit-parallel automaton.

All rules are packed into one row of bits, one bit per pattern position, spread
over as many 64-bit words as needed. Reading one byte of a URL moves every rule
forward at once: states = ((states << 1) & may_read[byte]) | (states & may_stay[byte]).
The states of many URLs are moved together.

Patterns run over the canonical form of a URL, "." + host + path. In a pattern
``*`` stands for any text without "/", ``**`` for any text, ``?`` for one byte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``name`` is reported for a match. Of all matching rules that with the
    highest ``rank`` decides, of equal ones the first."""

    name: str | None
    pattern: str
    verdict: str
    rank: int


def prefix_rule(verdict: str, host: str, path: str) -> Rule:
    """A rule for ``host`` with all its subdomains and every path that starts
    with ``path``. Longer rules outrank shorter ones."""
    return Rule(host + path, f"*.{host}{path}**", verdict, len(host) + len(path))


class Automaton:
    """Bit masks of a list of patterns."""

    def __init__(self, patterns: list[str]):
        steps, stays, self.first, self.last = [], [], [], []
        for p in patterns:
            # position 0 of each pattern is its start state, which reads nothing
            steps.append(set())
            stays.append(set())
            self.first.append(len(steps) - 1)
            raw, i = p.encode(), 0
            while i < len(raw):
                if raw[i:i + 1] == b"*":
                    deep = raw[i:i + 2] == b"**"
                    stays[-1] |= set(range(256)) - (set() if deep else {ord("/")})
                    i += 2 if deep else 1
                    continue
                steps.append(set(range(256)) if raw[i:i + 1] == b"?" else {raw[i]})
                stays.append(set())
                i += 1
            self.last.append(len(steps) - 1)
        self.words = -(-len(steps) // 64)
        self.read, self.stay = self._masks(steps), self._masks(stays)
        self.start = self._masks([{0} if i in set(self.first) else set() for i in range(len(steps))])[0]

    def _masks(self, positions: list[set]) -> np.ndarray:
        masks = np.zeros((256, self.words), np.uint64)
        for i, allowed in enumerate(positions):
            for byte in allowed:
                masks[byte, i // 64] |= np.uint64(1 << (i % 64))
        return masks

    def match(self, texts: list[bytes]) -> np.ndarray:
        """Whether each text as a whole (rows) matches each pattern (columns)."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        order = np.argsort(-lengths, kind="stable")  # longest first: the texts still being read are always in front
        data, starts = np.frombuffer(b"".join(texts), np.uint8), (np.cumsum(lengths) - lengths)[order]
        states = np.tile(self.start, (len(texts), 1))
        live = np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0) + 1), side="right")
        for i, n in enumerate(live):
            byte, now = data[starts[:n] + i], states[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            states[:n] = (moved & self.read[byte]) | (now & self.stay[byte])
        out = np.empty((len(texts), len(self.last)), bool)
        for k, i in enumerate(self.last):
            out[order, k] = states[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)
        return out


def judge_urls(urls: DataFrame, rules: list[Rule], default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to every row by its ``url``.

    host is what follows the first "://" up to "/", "?", "#" or the end, with A-Z
    lower-cased; path is what follows up to "?", "#" or the end. Without "://", or
    for a null url, both are empty. ``rule`` is the name of the deciding rule, null
    if none matches; then the verdict is ``default``. Columns of these names in the
    input are replaced."""
    automaton = Automaton([r.pattern for r in rules])
    order = np.array(sorted(range(len(rules)), key=lambda i: -rules[i].rank), int)
    names = np.array([r.name for r in rules] + [None], object)
    verdicts = np.array([r.verdict for r in rules] + [default], object)

    @F.pandas_udf("rule string, verdict string")
    def decide(address: pd.Series) -> pd.DataFrame:
        out = []
        for part in np.array_split(address.to_numpy(), max(1, -(-len(address) // 4096))):
            hits = automaton.match([x.encode() for x in part])[:, order]
            out.append(np.where(hits.any(axis=1), order[hits.argmax(axis=1)], len(rules)))
        best = np.concatenate(out)
        return pd.DataFrame({"rule": names[best], "verdict": verdicts[best]})

    rest = F.when(F.locate("://", "url") > 0, F.expr("substring(url, locate('://', url) + 3)")).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"\A[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"\A[^/?#]*(/[^?#]*)", 1)
    judged = urls.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    decided = decide(F.concat(F.lit("."), "host", "path"))
    return (judged.withColumn("__decided", decided)
            .withColumns({"rule": F.col("__decided.rule"), "verdict": F.col("__decided.verdict")}).drop("__decided"))
