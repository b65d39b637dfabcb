"""URL filter with rules for hosts and paths, looked up in a sorted array of digests.

A rule is a host and the start of a path, such as ``example.org/es/``. It fits
the host, its subdomains and every path that begins so; of the rules that fit,
the longest decides. The rules' 64-bit digests lie in sorted order in a file that
every executor gets once and maps into memory, so that lists of many millions
of rules cost no heap and are shared by all workers of a machine. URLs probe it
by binary search, many at a time, and a hit counts only if the stored rule
itself agrees.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.storage import fresh_path

#: Rules of one index file. Longer lists fill several files, so that the driver never holds more than this at once.
FILE_RULES = 2_000_000
VERDICTS = ("allow", "block")

#: Editorial rules for crawled pages: ``(host, path, verdict)``.
CRAWL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z in lower case; empty if there is none."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What stands between the host and the query or fragment; empty if there is none."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _digests(rules: list[str]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(r.encode()) for r in rules), np.uint64, len(rules))


class DigestIndex:
    """Rules in a memory-mapped file: digests in ascending order, then ends of the rules, verdicts, and the rules."""

    def __init__(self, path: str):
        n = int(np.memmap(path, "<i8", "r", shape=(1,))[0])
        self.digests = np.memmap(path, "<u8", "r", 8, (n,))
        self.ends = np.memmap(path, "<i8", "r", 8 + 8 * n, (n + 1,))
        self.verdicts = np.memmap(path, np.uint8, "r", 16 + 16 * n, (n,))
        self.rules = np.memmap(path, np.uint8, "r", 16 + 17 * n) if self.ends[-1] else np.empty(0, np.uint8)

    @staticmethod
    def content(rules: list[str], verdicts: list[int]) -> Iterator[bytes]:
        """The parts of an index file."""
        digests = _digests(rules)
        order = np.argsort(digests, kind="stable")
        texts = [rules[i].encode() for i in order]
        yield np.array([len(rules)], "<i8").tobytes()
        yield digests[order].astype("<u8").tobytes()
        yield np.cumsum([0, *map(len, texts)]).astype("<i8").tobytes()
        yield np.array(verdicts, np.uint8)[order].tobytes()
        yield b"".join(texts)

    def find(self, keys: list[str]) -> np.ndarray:
        """The verdict number of each key that is a rule, else -1."""
        digests = _digests(keys)
        found = np.full(len(keys), -1)
        at = np.searchsorted(self.digests, digests)
        probing = np.flatnonzero(at < len(self.digests))
        while len(probing := probing[self.digests[at[probing]] == digests[probing]]):
            for i in probing:
                low, high = self.ends[at[i]:at[i] + 2]
                if self.rules[low:high].tobytes() == keys[i].encode():
                    found[i] = self.verdicts[at[i]]
            # Other rules with the same digest follow.
            at[probing] += 1
            probing = probing[(found[probing] < 0) & (at[probing] < len(self.digests))]
        return found


@lru_cache(maxsize=64)
def _index(name: str) -> DigestIndex:
    return DigestIndex(SparkFiles.get(name))


def distribute_rules(rules: DataFrame) -> tuple[list[str], list[int], int]:
    """Write ``rules(host, path, verdict)`` to index files and hand them to all executors.

    Returns the names of the files, the lengths of the rules' paths and the
    length of the longest host. Rules with a null are ignored; of
    contradicting verdicts on one rule, block holds.
    """
    spark = rules.sparkSession
    rules = (rules.where("host IS NOT NULL AND path IS NOT NULL").where(F.col("verdict").isin(*VERDICTS))
             .groupBy(F.lower("host").alias("host"), "path").agg((F.max("verdict") == "block").cast("int").alias("verdict")))
    about = rules.agg(F.count("*"), F.collect_set(F.length("path")), F.max(F.length("host"))).first()
    names, files = [], -(-about[0] // FILE_RULES)
    for part in range(files):
        rows = rules.select(F.concat("host", "path").alias("rule"), "verdict").where(
            F.pmod(F.xxhash64("rule"), F.lit(files)) == part).toArrow()
        path = f"{fresh_path(spark, 'rules')}.bin"
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        out = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target)
        for block in DigestIndex.content(*(c.to_pylist() for c in rows.columns)):
            for start in range(0, len(block), 8 << 20):
                out.write(bytearray(block[start:start + (8 << 20)]))
        out.close()
        spark.sparkContext.addFile(path)
        names.append(os.path.basename(path))
    return names, sorted(about[1], reverse=True), about[2] or 0


def _candidates(host: str, path: str, lengths: list[int], longest_host: int) -> Iterator[str]:
    """Rules that would fit a URL."""
    if len(host) > longest_host:
        # The longest end of the host that a rule could name.
        host = host[-longest_host - 1:].partition(".")[2]
    while host:
        for length in lengths:
            if length <= len(path):
                yield host + path[:length]
        host = host.partition(".")[2]


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the deciding ``rule`` and the ``verdict`` for every row of ``pages``.

    Where no rule fits, the rule is null and the verdict ``otherwise``. A null
    URL or one without ``://`` has an empty host and path. Of equally long
    rules, the one with the longer host decides. Repeated rows stay, and other
    columns than ``page_id`` and ``url`` are not read.
    """
    names, lengths, longest_host = distribute_rules(rules)

    @F.pandas_udf("rule string, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        keys = [list(_candidates(host, path, lengths, longest_host)) for host, path in zip(hosts, paths, strict=True)]
        flat = [key for own in keys for key in own]
        found = np.full(len(flat), -1)
        for name in names:
            found = np.maximum(found, _index(name).find(flat))
        decided, start = [], 0
        for own in keys:
            fits = [(key, verdict) for key, verdict in zip(own, found[start:start + len(own)], strict=True) if verdict >= 0]
            start += len(own)
            rule, verdict = max(fits, key=lambda fit: len(fit[0]), default=(None, None))
            decided.append((rule, otherwise if rule is None else VERDICTS[verdict]))
        return pd.DataFrame(decided, columns=["rule", "verdict"])

    return (pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
            .withColumn("judged", judge("host", "path")).select("page_id", "host", "path", "judged.*"))


def crawl_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crawl rules' verdict on every page."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(os.path.join(tables_dir, "pages.parquet")), rules)
