"""URL filter: all glob rules matched at once by a bit-parallel automaton.

Every rule is a glob over a canonical URL. The globs are packed one after
another into masks with one bit per glob position (Shift-And); Python's
integers serve as masks of any number of machine words. Reading one character
advances every rule by a shift, two ands and an or, however many rules there
are.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``site`` is a host followed by the start of a path, like ``example.com/en/``.

    It covers the host and all its subdomains. ``*`` in it stands for any
    characters but ``/``, ``**`` for any characters, ``?`` for one but ``/``.
    """

    verdict: str
    site: str

    @property
    def glob(self) -> str:
        return f"*.{self.site}**"


class GlobSet:
    """Globs simulated together; the last matching one wins."""

    def __init__(self, globs: Sequence[str]):
        self.enter: dict[str, int] = defaultdict(int)  # character -> positions it leads into
        self.enter_any = 0  # ``?``: positions entered by anything but "/"
        self.stay_any = 0  # ``**``: positions that hold through any character
        self.stay_part = 0  # ``*``: the same, but for "/"
        self.start = 0
        self.ends: list[int] = []
        bit = 0
        for glob in globs:
            self.start |= 1 << bit
            i = 0
            while i < len(glob):
                if glob.startswith("**", i):
                    self.stay_any |= 1 << bit
                    i += 2
                    continue
                if glob[i] == "*":
                    self.stay_part |= 1 << bit
                else:
                    bit += 1
                    if glob[i] == "?":
                        self.enter_any |= 1 << bit
                    else:
                        self.enter[glob[i]] |= 1 << bit
                i += 1
            self.ends.append(bit)
            bit += 1
        self.final = sum(1 << b for b in self.ends)
        self.rule_at = {b: i for i, b in enumerate(self.ends)}

    def match(self, text: str) -> int | None:
        """Index of the last glob that matches the whole text."""
        at = self.start
        for c in text:
            part = c != "/"
            enter = self.enter.get(c, 0) | (self.enter_any if part else 0)
            stay = self.stay_any | (self.stay_part if part else 0)
            at = ((at << 1) & enter) | (at & stay)
            if not at:
                return None
        found = at & self.final
        return self.rule_at[found.bit_length() - 1] if found else None


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(df: DataFrame, url: str, rules: Sequence[Rule], default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``df``.

    Of the rules that fit, the longest wins, and of equally long ones the
    first. Without any, ``rule`` is null and the verdict is ``default``; so
    it is for null, empty and relative URLs, which have no host. Every row
    stays, repeated ones too. A column of ``df`` named like one of the four
    is replaced.
    """
    # The last match wins: longest rules last, and of equals the first one last.
    ranked = sorted(reversed(rules), key=lambda r: len(r.site))

    @F.arrow_udf("struct<rule: string, verdict: string>")
    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        globs = GlobSet([r.glob for r in ranked])
        for batch in batches:
            found = [globs.match(u) for u in batch.to_pylist()]
            yield pa.StructArray.from_arrays(
                [pa.array([None if i is None else ranked[i].site for i in found], pa.string()),
                 pa.array([default if i is None else ranked[i].verdict for i in found], pa.string())],
                ["rule", "verdict"])

    # The leading dot lets one glob cover the host itself and its subdomains.
    canonical = F.concat(F.lit("."), F.col("host"), F.col("path"))
    address = F.struct(host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    return (df.withColumn("__address", address)
            .withColumns({"host": F.col("__address.host"), "path": F.col("__address.path")})
            .withColumn("__judged", judged(canonical))
            .withColumns({"rule": F.col("__judged.rule"), "verdict": F.col("__judged.verdict")})
            .drop("__address", "__judged"))
