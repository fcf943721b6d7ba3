"""URL filter: allow and block rules for hosts and paths, found by binary search in a sorted digest array.

The index file holds the 64-bit xxhash digests of all rules in ascending order
and, beside them, the rules' full strings. It lies in the shared folder; Spark
hands every executor a copy, whose Python workers map it into memory and so
share its pages. A URL is split into every host suffix and path beginning that a
rule could name; these are probed together with one vectorised binary search,
and a hit counts only if the stored string is the same.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ledgercast.llm.common import use_checkpoints

ASCII_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
URL = re.compile(r"://([^/?#]*)([^?#]*)", re.S)
Rule = tuple[str, str]  # verdict ("allow" or "block") and rule, such as "example.com/en/"


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty for null and for a text without ``://``."""
    found = URL.search(url or "")
    return (found[1].translate(ASCII_LOWER), found[2]) if found else ("", "")


class RuleIndex:
    """Digests, string offsets, path lengths and strings of the rules, as views on one array of bytes."""

    def __init__(self, data: np.ndarray):
        rules, lengths = (int(x) for x in data[:16].view(np.uint64))
        numbers = data[16:16 + 8 * (2 * rules + 1 + lengths)].view(np.uint64)
        self.digests, self.offsets = numbers[:rules], numbers[rules:2 * rules + 1]
        self.path_lengths = [int(n) for n in numbers[2 * rules + 1:]]
        self.strings = data[16 + numbers.nbytes:]

    @staticmethod
    def build(rules: Iterable[Rule]) -> bytes:
        """Bytes of the index. A rule given twice counts once; if once as allow and once as block, it blocks."""
        verdicts: dict[str, str] = {}
        for verdict, rule in rules:
            host, slash, path = rule.partition("/")
            rule = host.translate(ASCII_LOWER) + slash + path
            verdicts[rule] = max(verdict, verdicts.get(rule, verdict))
        found = sorted((xxhash.xxh64_intdigest(rule), f"{verdict} {rule}".encode()) for rule, verdict in verdicts.items())
        offsets = np.cumsum([0, *(len(text) for _, text in found)], dtype=np.uint64)
        lengths = sorted({len(rule) - len(rule.partition("/")[0]) for rule in verdicts})
        head = np.array([len(found), len(lengths), *(d for d, _ in found)], np.uint64)
        return head.tobytes() + offsets.tobytes() + np.array(lengths, np.uint64).tobytes() + b"".join(t for _, t in found)

    def find(self, probes: list[str]) -> list[str | None]:
        """Verdict of each probe that is a rule, else null."""
        out: list[str | None] = [None] * len(probes)
        keys = np.array([xxhash.xxh64_intdigest(p) for p in probes], np.uint64)
        first, last = (np.searchsorted(self.digests, keys, side) for side in ("left", "right"))
        for i in np.flatnonzero(first < last):
            for at in range(first[i], last[i]):  # more than one only where digests collide
                text = self.strings[int(self.offsets[at]):int(self.offsets[at + 1])].tobytes().decode()
                if text[6:] == probes[i]:
                    out[i] = text[:5]
        return out

    def judge(self, urls: Iterable[str | None], default: str) -> list[tuple[str, str, str | None, str]]:
        """Host, path, longest fitting rule and verdict of each URL."""
        parts = [split_url(url) for url in urls]
        probes, owners = [], []
        for i, (host, path) in enumerate(parts):
            labels = host.split(".") if host else []
            suffixes = [".".join(labels[k:]) for k in range(len(labels))]
            found = [s + path[:n] for s in suffixes for n in self.path_lengths if n <= len(path)]
            probes += found
            owners += [i] * len(found)
        best: dict[int, Rule] = {}
        for i, rule, verdict in zip(owners, probes, self.find(probes)):
            if verdict and len(rule) > len(best.get(i, ("", ""))[1]):
                best[i] = (verdict, rule)
        return [(host, path, best[i][1] if i in best else None, best[i][0] if i in best else default)
                for i, (host, path) in enumerate(parts)]


def publish_index(spark: SparkSession, rules: Iterable[Rule]) -> str:
    """Write the index below the checkpoint folder, hand it to all executors and return its file name."""
    use_checkpoints(spark)
    data = RuleIndex.build(rules)
    name = f"url-rules-{xxhash.xxh64_hexdigest(data)}"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{spark.sparkContext.getCheckpointDir()}/{name}")
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path, True)
    stream.write(bytearray(data))
    stream.close()
    spark.sparkContext.addFile(path.toString())
    return name


def url_verdict(spark: SparkSession, url: str | Column, rules: Iterable[Rule], default: str = "allow") -> Column:
    """Struct of host, path, rule and verdict for a column of URLs.

    A rule fits its host and all subdomains where the path starts as the rule's
    does; the longest fitting rule decides, and without one ``default`` holds.
    """
    name = publish_index(spark, rules)

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        index = RuleIndex(np.memmap(SparkFiles.get(name), np.uint8, "r"))
        for urls in batches:
            yield pd.DataFrame(index.judge(urls, default), columns=["host", "path", "rule", "verdict"])

    return judge(url)
