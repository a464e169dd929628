"""Allow or block URLs using lists of hosts and path prefixes.

Each list is written to one index file: the sorted 64-bit xxHash digests of its entries, followed by the entries.
Executors memory-map the file, so all workers on a machine share one copy. URLs are looked up in batches with a
vectorised binary search, and every hit is verified against the stored key, so hash collisions cause no false matches.
"""

import posixpath
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.cluster import prepare_workers, unique_column_name, store
from lapsewatch.llm.vectors import ranges
from lapsewatch.sources import files

ALLOW, BLOCK = "allow", "block"
MAX_INDEX_BYTES = 256 * 2**20

# Keywords that indicate gambling, adult, pharmacy-spam and advertising sites when they are whole words in a host name.
BLOCKED_HOST_KEYWORDS = (
    *("bet", "bets", "betting", "casino", "gambling", "poker", "slots"),
    *("adult", "escort", "porn", "sex", "xxx"),
    *("pills", "viagra"),
    *("ads", "adserver", "malware", "phishing", "spam", "warez"),
)

# Must match the seed of Spark's xxhash64.
_HASH_SEED = 42

# Key prefix of the marker entry recording that a host has rules. It cannot occur in a host.
_HAS_RULES_MARKER = "?"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Match each `url` against the rules, adding or replacing `host`, `path`, `rule`, `verdict` and `listed`.

    A rule (`host`, `path`, `verdict`) matches its host and all subdomains if its path is a prefix of the URL's
    path. The longest rule wins; ties go to the longer host, then to `block`. A URL with no matching rule is
    blocked if it matches a `blocklist` entry (`host`, `path`), which is reported in `listed`. Blocklist matching
    ignores the host's user name, port and trailing dot. All other URLs are allowed.

    A URL that is null or has no `://` gets an empty host and path and is allowed. A rule with a null path matches
    every path; a rule without a host or a known verdict is ignored. Input rows are not deduplicated.
    A list whose index would exceed `max_index_bytes` is joined instead of sent to the executors, with the same result.
    """
    url_pattern = r"(?s)://([^/?#]*+)([^?#]*+)"
    host, path = (
        F.ifnull(F.regexp_extract("url", url_pattern, group), F.lit(""))
        for group in (1, 2)
    )
    result_df = pages.withColumns({"host": _ascii_lower(host), "path": path})
    result_df = _with_best_rule(
        result_df, "rule", F.col("host"), rules, max_index_bytes
    )
    if blocklist is None:
        result_df = result_df.withColumn(
            "listed", F.lit(None).cast("struct<key: string>")
        )
    else:
        normalized_host = F.regexp_replace(
            F.substring_index("host", "@", -1), r"\.?(:[0-9]*+)?\z", ""
        )
        block_rules = blocklist.withColumn("verdict", F.lit(BLOCK))
        result_df = _with_best_rule(
            result_df, "listed", normalized_host, block_rules, max_index_bytes
        )
    default_verdict = F.when(F.col("listed.key").isNotNull(), BLOCK).otherwise(ALLOW)
    return result_df.withColumns(
        {
            "verdict": F.coalesce("rule.verdict", default_verdict),
            "rule": F.col("rule.key"),
            "listed": F.col("listed.key"),
        }
    )


def build_host_blocklist(
    pages: DataFrame, keywords: Sequence[str] = BLOCKED_HOST_KEYWORDS
) -> DataFrame:
    """Build a blocklist of crawled host suffixes, each starting at the last label that contains one of `keywords`."""
    labels = F.split(
        _ascii_lower(F.regexp_extract("url", r"://(?:[^/?#]*@)?([^/?#:]*[^/?#:.])", 1)),
        r"\.",
    )
    # Exclude the top-level domain: a match there would block every site under it.
    match_positions = F.transform(
        F.slice("labels", 1, F.size("labels") - 1),
        lambda label, i: F.when(
            F.arrays_overlap(F.split(label, "[^a-z]+"), F.lit(list(keywords))), i + 1
        ),
    )
    suffix = F.array_join(
        F.slice("labels", F.array_max(match_positions), F.size("labels")), "."
    )
    hosts_df = (
        pages.select(labels.alias("labels"))
        .distinct()
        .select(suffix.alias("host"), F.lit("").alias("path"))
    )
    return hosts_df.dropna().distinct()


@dataclass(frozen=True)
class DigestArray:
    """A lookup index of (`digest`, `key`, `verdict`) entries, sorted by digest."""

    entries: pa.RecordBatch

    @classmethod
    def open(cls, path: str) -> "DigestArray":
        return cls(pa.ipc.open_file(pa.memory_map(path)).get_batch(0))

    def find(self, keys: Sequence[str]) -> np.ndarray:
        """Return the position of each key, or -1 if absent. Hash collisions are resolved by comparing the keys."""
        digests = self.entries["digest"].to_numpy()
        key_digests = np.array(
            [xxhash.xxh64_intdigest(key.encode(), _HASH_SEED) for key in keys],
            np.uint64,
        ).view(np.int64)
        starts = np.searchsorted(digests, key_digests)
        hit_counts = np.searchsorted(digests, key_digests, "right") - starts
        key_indices = np.repeat(np.arange(len(keys)), hit_counts)
        entry_indices = ranges(starts, hit_counts)
        stored_keys = self.entries["key"].take(entry_indices)
        is_match = pc.equal(
            stored_keys, pa.array(keys, stored_keys.type).take(key_indices)
        ).to_numpy(zero_copy_only=False)
        positions = np.full(len(keys), -1)
        positions[key_indices[is_match]] = entry_indices[is_match]
        return positions

    def best_rules(
        self,
        hosts: list[str],
        paths: list[str],
        max_labels: int,
        path_lengths: list[int],
    ) -> pa.Array:
        """Return the best matching rule per URL. Path prefixes are only looked up for host suffixes that have rules."""
        host_suffixes = [
            (host, suffix)
            for host in set(hosts)
            for suffix in _host_suffixes(host, max_labels)
        ]
        suffixes_with_rules: dict[str, list[str]] = {}
        for i in np.flatnonzero(
            self.find([_HAS_RULES_MARKER + suffix for _, suffix in host_suffixes]) >= 0
        ):
            suffixes_with_rules.setdefault(host_suffixes[i][0], []).append(
                host_suffixes[i][1]
            )
        candidates = [
            (len(suffix) + length, len(suffix), row, suffix + path[:length])
            for row, (host, path) in enumerate(zip(hosts, paths))
            for suffix in suffixes_with_rules.get(host, ())
            for length in path_lengths
            if length <= len(path)
        ]
        positions = self.find([key for *_, key in candidates])
        best_positions: list[int | None] = [None] * len(hosts)
        for i in sorted(np.flatnonzero(positions >= 0), key=candidates.__getitem__):
            best_positions[candidates[i][2]] = positions[i]
        return (
            self.entries.select(["key", "verdict"])
            .take(pa.array(best_positions, pa.int64()))
            .to_struct_array()
        )


def _with_best_rule(
    urls: DataFrame,
    output_col: str,
    host: Column,
    rules: DataFrame,
    max_index_bytes: int,
) -> DataFrame:
    """Add the best matching rule as the struct `output_col`, whose `key` and `verdict` are null if none matches."""
    entries = store(_build_index_entries(rules))
    index_bytes, max_labels, path_lengths = entries.agg(
        F.sum(F.octet_length("key") + 24), F.max("labels"), F.collect_set("path_length")
    ).first()
    if not index_bytes:
        return urls.withColumn(
            output_col, F.lit(None).cast("struct<key: string, verdict: string>")
        )
    if index_bytes > max_index_bytes:
        return _match_rules_by_join(
            urls, output_col, host, entries, max_labels, path_lengths
        )
    index_filename = _publish_index(entries)

    @F.arrow_udf("key string, verdict string")
    def probe_index(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        index = DigestArray.open(SparkFiles.get(index_filename))
        for hosts, paths in batches:
            yield index.best_rules(
                hosts.to_pylist(), paths.to_pylist(), max_labels, path_lengths
            )

    return urls.withColumn(output_col, probe_index(host, "path"))


def _build_index_entries(rules: DataFrame) -> DataFrame:
    """Return one entry per distinct valid rule, plus one marker entry with a null verdict per host."""
    is_matchable = F.col("host").rlike(r"\A[^/?#]+\z") & F.col("path").rlike(
        r"\A(/|\z)"
    )
    valid_rules = rules.select(
        _ascii_lower(F.col("host")).alias("host"),
        F.ifnull("path", F.lit("")).alias("path"),
        "verdict",
    ).filter(is_matchable & F.col("verdict").isin(ALLOW, BLOCK))
    num_labels = F.size(F.split("host", r"\.")).alias("labels")
    verdict = (
        F.when(F.bool_or(F.col("verdict") == BLOCK), BLOCK)
        .otherwise(ALLOW)
        .alias("verdict")
    )
    rule_entries = valid_rules.groupBy(
        F.concat("host", "path").alias("key"), F.length("path").alias("path_length")
    ).agg(verdict)
    host_markers = valid_rules.select(
        F.concat(F.lit(_HAS_RULES_MARKER), "host").alias("key"), num_labels
    ).distinct()
    return rule_entries.unionByName(host_markers, allowMissingColumns=True)


def _publish_index(entries: DataFrame) -> str:
    """Write the index to shared storage, where current and future executors can fetch it, and return its file name."""
    spark = entries.sparkSession
    table = (
        entries.select(F.xxhash64("key").alias("digest"), "key", "verdict")
        .orderBy("digest")
        .toArrow()
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, table.schema) as writer:
        writer.write_table(table.combine_chunks())
    path = files.write_bytes(
        spark,
        files.make_temp_path(spark, "digests") + ".arrow",
        [sink.getvalue().to_pybytes()],
    )
    spark.sparkContext.addFile(path)
    prepare_workers(spark)
    return posixpath.basename(path)


def _match_rules_by_join(
    urls: DataFrame,
    output_col: str,
    host: Column,
    entries: DataFrame,
    max_labels: int,
    path_lengths: list[int],
) -> DataFrame:
    host_suffix = F.expr("substring_index(host, '.', -depth)").alias("parent")
    max_depth = F.least(F.size(F.split("host", r"\.")), F.lit(max_labels))
    matches_df = (
        urls.select(host.alias("host"), "path")
        .distinct()
        .withColumn("depth", F.explode(F.sequence(F.lit(1), max_depth)))
        .select("host", "path", host_suffix)
        .join(
            entries.filter("verdict IS NULL").select(
                F.substr("key", F.lit(2)).alias("parent")
            ),
            "parent",
            "left_semi",
        )
        .withColumn(
            "length",
            F.explode(
                F.filter(F.lit(path_lengths), lambda length: length <= F.length("path"))
            ),
        )
        .withColumn("key", F.concat("parent", F.left("path", "length")))
        .join(entries, "key")
    )
    precedence = F.struct(F.length("key"), F.length("parent"))
    best_df = matches_df.groupBy("host", "path").agg(
        F.max_by(F.struct("key", "verdict"), precedence).alias("rule")
    )
    match_col = unique_column_name(urls, "found")
    join_condition = (host == F.col(match_col)["host"]) & (
        F.col("path") == F.col(match_col)["path"]
    )
    joined_df = urls.join(
        store(best_df).select(F.struct("*").alias(match_col)), join_condition, "left"
    )
    return joined_df.withColumn(output_col, F.col(match_col)["rule"]).drop(match_col)


def _host_suffixes(host: str, max_labels: int) -> list[str]:
    labels = host.rsplit(".", max_labels)[-max_labels:]
    return [".".join(labels[start:]) for start in range(len(labels))]


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
