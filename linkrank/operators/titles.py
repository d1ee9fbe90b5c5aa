"""A keyword index over page titles, with each page's rank.

The index is stored in buckets of words, in order of word and rank. Looking up a word
reads one bucket, and of it only the files whose range of words holds the word. A word of
very many titles is spread over several files.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{M}\p{Nd}]+"
BUCKETS = 64


def unescape(text: Column) -> Column:
    """``text`` with its %XX escapes decoded as UTF-8, once; unchanged if that gives invalid UTF-8."""
    escape = "%[0-9A-Fa-f]{2}"
    plain = lambda part: F.encode(part, "UTF-8")
    decode = lambda part: F.when(
        part.rlike(f"^{escape}"), F.concat(F.unhex(F.substring(part, 2, 2)), plain(F.substring(part, F.lit(4), F.length(part))))
    ).otherwise(plain(part))
    parts = F.transform(F.split(text, f"(?={escape})"), decode)
    whole = F.aggregate(parts, F.encode(F.lit(""), "UTF-8"), lambda a, b: F.concat(a, b))
    return F.coalesce(F.try_validate_utf8(whole.cast("string")), text)


def title_words(pages: DataFrame, prefix: str) -> DataFrame:
    """``(word, url, ...)`` for each different word in the title of the pages ``<prefixTITLE>``.

    Words are runs of letters, combining marks and decimal digits, in lower case. Other
    columns of ``pages`` are kept.
    """
    title = F.regexp_extract("url", f"(?s)^<{re.escape(prefix)}(.*)>$", 1)
    words = F.transform(F.regexp_extract_all(unescape(title), F.lit(WORD), F.lit(0)), F.lower)
    return pages.select(F.explode(F.array_distinct(words)).alias("word"), "*")


def _bucket(word: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(buckets)).cast("int")


def write_index(words: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    """Write ``words`` (word, url, rank) to the new folder ``path``."""
    placed = words.select("word", "url", "rank", _bucket(F.col("word"), buckets).alias("bucket"))
    best_first = F.desc_nulls_last("rank")
    ordered = placed.repartitionByRange("bucket", "word", best_first, "url").sortWithinPartitions("bucket", "word", best_first, "url")
    ordered.write.mode("errorifexists").partitionBy("bucket").parquet(path)


def look_up(spark: SparkSession, path: str, word: str, k: int | None = None, buckets: int = BUCKETS) -> DataFrame:
    """``(url, rank)`` of the pages whose title holds ``word``, best first, at most ``k``.

    ``buckets`` is the number that the index was written with.
    """
    key = F.lower(F.lit(word))
    found = spark.read.parquet(path).where((F.col("bucket") == _bucket(key, buckets)) & (F.col("word") == key))
    ranked = found.select("url", "rank").orderBy(F.desc_nulls_last("rank"), "url")
    return ranked if k is None else ranked.limit(k)
