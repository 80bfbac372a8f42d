"""Fill-in-the-middle (FIM) examples (Bavarian et al., 2022), built with counted regex quantifiers.

A text is a sequence of units, such as tokens or lines. Two split points are sampled, and the span
between them is moved to the end so that a model learns to generate it from the surrounding context.
The split points are inserted into a per-row pattern, ``(unit{a}+)(unit{b-a}+)(.*)``, so one match
rearranges the text without building an array of units. All quantifiers are possessive, so matching
takes linear time and no stack. Only built-in Spark expressions are used, and there is no shuffle.
"""

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.text import any_of

# Supported split granularities. Each pattern matches one unit, starting where the previous one ended.
UNIT_PATTERNS = {
    "tokens": "[A-Za-z]++|[^A-Za-z]",
    "characters": "(?s:.)",
    "lines": r"[^\n]++\n?+|\n",
}

# Example formats, and the order of the parts in each FIM layout.
PLAIN_FORMAT = "plain"
PARTS = ("prefix", "middle", "suffix")
LAYOUTS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}

# The percentage of texts that get the FIM transform, and the percentage of those that use SPM order.
INFILL_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20

# ``regexp_count`` keeps every match in memory, so units are counted in chunks of this size.
_UNITS_PER_CHUNK = 64


@dataclass(frozen=True)
class Sentinels:
    """The sentinel tokens that precede the three parts. None may overlap itself or another."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def __post_init__(self):
        markers = [self.prefix, self.middle, self.suffix]
        if any(not marker or {"\\", "$"} & set(marker) for marker in markers):
            raise ValueError(
                "A sentinel needs a character, and no backslash or dollar sign."
            )
        for (i, marker), (j, other) in product(enumerate(markers), repeat=2):
            has_overlap = any(
                other.startswith(marker[offset:]) for offset in range(1, len(marker))
            )
            if has_overlap or i != j and marker in other:
                raise ValueError(f"The sentinels {marker!r} and {other!r} overlap.")


SHORT_SENTINELS = Sentinels()
FIM_SENTINELS = Sentinels("<|fim_prefix|>", "<|fim_middle|>", "<|fim_suffix|>")


def count_units(text: Column, unit: str = "tokens") -> Column:
    """Count the units in a text by counting full chunks and then the remainder."""
    chunk_pattern = f"(?:{UNIT_PATTERNS[unit]}){{{_UNITS_PER_CHUNK}}}+"
    n_chunks = F.regexp_count(text, F.lit(rf"\G{chunk_pattern}")).cast("long")
    remainder = F.regexp_replace(text, rf"\A(?:{chunk_pattern})*+", "")
    return n_chunks * _UNITS_PER_CHUNK + F.regexp_count(
        remainder, F.lit(UNIT_PATTERNS[unit])
    )


def apply_fim_transform(
    text: Column,
    middle_start: Column,
    middle_end: Column,
    fim_format: Column,
    unit: str = "tokens",
    sentinels: Sentinels = SHORT_SENTINELS,
) -> Column:
    """Split the text at two unit offsets and reorder it. Offsets must be in order and in bounds."""
    unit_pattern = f"(?:{UNIT_PATTERNS[unit]})"
    pattern = F.format_string(
        rf"\A({unit_pattern}{{%s}}+)({unit_pattern}{{%s}}+)((?s:.*+))",
        middle_start,
        middle_end - middle_start,
    )
    replacement = F.lit(None)
    for layout_name, part_order in LAYOUTS.items():
        group_refs = "".join(
            f"{getattr(sentinels, part)}${PARTS.index(part) + 1}" for part in part_order
        )
        replacement = F.when(fim_format == layout_name, group_refs).otherwise(
            replacement
        )
    return F.when(fim_format == PLAIN_FORMAT, text).otherwise(
        F.regexp_replace(text, pattern, replacement)
    )


def extract_fim_part(
    example: Column,
    fim_format: Column,
    part: str,
    sentinels: Sentinels = SHORT_SENTINELS,
) -> Column:
    """Extract an example's ``prefix``, ``middle`` or ``suffix``, or null if the format is plain."""
    after_marker = F.substring_index(example, getattr(sentinels, part), -1)
    result = F.lit(None)
    for layout_name, part_order in LAYOUTS.items():
        next_parts = part_order[part_order.index(part) + 1 :]
        part_text = after_marker
        if next_parts:
            part_text = F.substring_index(
                after_marker, getattr(sentinels, next_parts[0]), 1
            )
        result = F.when(fim_format == layout_name, part_text).otherwise(result)
    return result


def invert_fim_transform(
    example: Column, fim_format: Column, sentinels: Sentinels = SHORT_SENTINELS
) -> Column:
    """Reconstruct the exact original text from an example in the given format."""
    parts = [extract_fim_part(example, fim_format, part, sentinels) for part in PARTS]
    return F.when(fim_format == PLAIN_FORMAT, example).otherwise(F.concat(*parts))


def make_infilling_examples(
    documents: DataFrame,
    seed: int = 1,
    unit: str = "tokens",
    infill_percent: int = INFILL_PERCENT,
    suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
    sentinels: Sentinels = SHORT_SENTINELS,
) -> DataFrame:
    """Return ``doc_id``, ``n_units``, the format (``form``) and the transformed ``text`` per row.

    Split points and format are derived from a SHA-256 of the seed and id, so they are independent of
    row order and partitioning. Use a different seed for each epoch. A text stays plain if it is not
    sampled for FIM, or if it contains a sentinel, which would make the transform irreversible.

    Null texts are treated as empty, and empty texts stay plain. Rows with the same id get the same
    random values, and rows with a null id hash their text instead. Very long texts use a few times
    their size in memory. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if unit not in UNIT_PATTERNS:
        raise ValueError(
            f"The unit must be one of {', '.join(UNIT_PATTERNS)}, not {unit!r}."
        )
    text, n_units = F.col("text"), F.col("n_units")
    sampling_key = F.coalesce(F.col("doc_id").cast("string"), text)
    prepared_df = documents.select(
        "doc_id", F.coalesce(text, F.lit("")).alias("text")
    ).withColumns(
        {
            "n_units": count_units(text, unit),
            "digest": F.sha2(F.concat(F.lit(f"{seed}:"), sampling_key), 256),
        }
    )

    random_ints = [
        F.conv(F.substring("digest", pos, 8), 16, 10).cast("long")
        for pos in (1, 9, 17, 25)
    ]
    splits = [value % (n_units + 1) for value in random_ints[:2]]
    has_sentinel = any_of(text.contains(getattr(sentinels, part)) for part in PARTS)
    fim_format = (
        F.when(
            (text == "") | (random_ints[2] % 100 >= infill_percent) | has_sentinel,
            PLAIN_FORMAT,
        )
        .when(random_ints[3] % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    example = apply_fim_transform(
        text, F.least(*splits), F.greatest(*splits), F.col("form"), unit, sentinels
    )
    return prepared_df.withColumn("form", fim_format).select(
        "doc_id", n_units, "form", example.alias("text")
    )


def infilling_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's FIM format, part lengths, and digests of its output and restored text."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    example, fim_format = F.col("text"), F.col("form")
    return make_infilling_examples(documents).select(
        "doc_id",
        F.col("n_units").alias("n"),
        fim_format,
        F.length(extract_fim_part(example, fim_format, "prefix"))
        .cast("long")
        .alias("prefix_chars"),
        F.length(extract_fim_part(example, fim_format, "middle"))
        .cast("long")
        .alias("middle_chars"),
        F.sha2(example, 256).alias("output_sha256"),
        F.sha2(invert_fim_transform(example, fim_format), 256).alias("restored_sha256"),
    )
