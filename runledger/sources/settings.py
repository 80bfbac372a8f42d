"""Scanner and loader configuration: the configured systems and their watermarks.

Both are small and are inlined as literals in the query plan, so each keyword regex is compiled once
and time filters prune partitions. More than ``MAX_SETTINGS`` systems raise an error rather than
being truncated.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.text import (
    UNICODE_FLAGS,
    WHITE_SPACE,
    any_of,
    contains_phrase,
    to_java_pattern,
    build_trie_pattern,
)
from runledger.schemas import SCAN_CONFIG_FILE, WATERMARK_HISTORY
from runledger.sources.state import read_state
from runledger.sources.storage import path_exists

MAX_SETTINGS = 10_000

# The format of watermarks and time parameters, and the default for a system without a watermark.
TIMESTAMP_FORMAT = "%Y-%m-%d %H:%M:%S"
EPOCH = datetime(1970, 1, 1)

# Up to this many keywords, matching them one by one is faster than a single combined regex.
MAX_INLINE_KEYWORDS = 64

_METACHARACTERS = frozenset(r".^$*+?{}[]\|()")


@dataclass(frozen=True)
class Keyword:
    """A lowercase keyword. ``pattern`` is set if it is a valid regex rather than plain text."""

    text: str
    pattern: str | None = None
    valid: bool = True

    def hits(self, line: Column) -> Column:
        """Return whether the keyword matches a lowercase line. An empty keyword always matches."""
        has_text = contains_phrase(line, self.text)
        return (
            has_text
            if self.pattern is None
            else has_text | line.rlike(UNICODE_FLAGS + self.pattern)
        )


@dataclass(frozen=True)
class System:
    """A configured system with its log directory, distinct keywords and watermark."""

    name: str
    folder: str
    keywords: tuple[Keyword, ...]
    since: datetime = EPOCH
    malformed_watermark: str | None = None

    def hits(self, line: Column) -> Column:
        """Return whether any keyword matches a lowercase line. Long lists use a trie regex."""
        if len(self.keywords) <= MAX_INLINE_KEYWORDS:
            return any_of(keyword.hits(line) for keyword in self.keywords)
        has_text = line.rlike(
            build_trie_pattern(keyword.text for keyword in self.keywords)
        )
        patterns = [
            keyword.pattern for keyword in self.keywords if keyword.pattern is not None
        ]
        return any_of(
            [has_text, *(line.rlike(UNICODE_FLAGS + pattern) for pattern in patterns)]
        )


def parse_keyword(spark: SparkSession, text: str, use_patterns: bool) -> Keyword:
    """Parse a lowercase keyword, also as a regex if that is enabled and it has metacharacters."""
    if not use_patterns or _METACHARACTERS.isdisjoint(text):
        return Keyword(text)
    pattern = to_java_pattern(spark, text)
    return Keyword(text, pattern, valid=pattern is not None)


def read_systems(
    spark: SparkSession,
    config_path: str,
    watermarks_path: str | None = None,
    use_patterns: bool = True,
) -> list[System]:
    """Read a JSON file containing an array of systems and pass it to :func:`load_systems`."""
    config_df = spark.read.json(
        config_path, SCAN_CONFIG_FILE, multiLine=True, mode="FAILFAST"
    )
    return load_systems(config_df, watermarks_path, use_patterns)


def load_systems(
    config_df: DataFrame, watermarks_path: str | None = None, use_patterns: bool = True
) -> list[System]:
    """Validate the configuration and return its systems sorted by name.

    A missing, empty or malformed watermark defaults to the epoch. If ``use_patterns`` is false,
    keywords are matched as substrings only.
    """
    keywords_col = F.transform(
        F.split("key_words", ","),
        lambda token: F.lower(F.btrim(token, F.lit(WHITE_SPACE))),
    )
    normalized_df = config_df.select(
        "system_type", "log_file_path", F.array_distinct(keywords_col)
    )
    entries = normalized_df.take(MAX_SETTINGS + 1)
    if len(entries) > MAX_SETTINGS:
        raise ValueError(
            f"More than {MAX_SETTINGS} systems; split them over several jobs."
        )

    systems, watermarks = {}, {}
    if watermarks_path:
        names = [name for name, _, _ in entries]
        watermarks = read_current_watermarks(
            config_df.sparkSession, watermarks_path, names
        )
    for name, log_dir, keyword_texts in entries:
        if None in (name, log_dir, keyword_texts):
            raise ValueError(
                f"System {name!r} needs a name, a folder and a keyword list."
            )
        if name in systems:
            raise ValueError(f"System {name!r} is configured twice.")

        keywords = [
            parse_keyword(config_df.sparkSession, text, use_patterns)
            for text in keyword_texts
        ]
        watermark, malformed_watermark = EPOCH, None
        if last_run := watermarks.get(name):
            try:
                watermark = datetime.strptime(last_run, TIMESTAMP_FORMAT)
            except ValueError:
                malformed_watermark = last_run
        systems[name] = System(
            name, log_dir.rstrip("/"), tuple(keywords), watermark, malformed_watermark
        )
    return [systems[name] for name in sorted(systems)]


def read_current_watermarks(
    spark: SparkSession, path: str, names: Sequence[str] | None = None
) -> dict[str, str | None]:
    """Return the latest raw watermark for each of ``names``, or for all entries by default.

    Jobs append only the watermarks they advance, so a failed write cannot corrupt the others.
    """
    if not path_exists(spark, path):
        return {}
    history = read_state(spark, path, WATERMARK_HISTORY)
    if names is not None:
        history = history.where(F.col("system_type").isin(*names))
    return dict(latest_entries(history).select("system_type", "last_run").collect())


def latest_entries(history: DataFrame) -> DataFrame:
    """Return the most recently stored watermark row for each ``system_type``."""
    latest = F.max(F.struct("stored_at", "last_run")).alias("latest")
    return history.groupBy("system_type").agg(latest).select("system_type", "latest.*")
