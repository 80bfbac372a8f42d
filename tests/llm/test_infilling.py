"""Test fill-in-the-middle (FIM) examples against a list-slicing reference, mostly on synthetic text."""

import random
import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from runledger.catalog import load_duckdb_sql
from runledger.llm import infilling
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    make_documents_df,
    sample_folder,
    sha256,
)

UNIT_PATTERNS = {
    "tokens": "[A-Za-z]+|[^A-Za-z]",
    "characters": "(?s).",
    "lines": "[^\n]+\n?|\n",
}
TEXT_FRAGMENTS = [
    "a",
    "Word",
    " ",
    "\n",
    "\r",
    "\x85",
    "é",
    "🙂",
    "$1",
    "\\",
    "%s",
    "<",
    "<S",
    "P>",
    "|>",
]


def reference_infilling_example(doc_id, text, unit, seed, sentinels):
    text = text or ""
    units = re.findall(UNIT_PATTERNS[unit], text)
    digest = sha256(f"{seed}:{text if doc_id is None else doc_id}")
    draws = [int(digest[offset : offset + 8], 16) for offset in (0, 8, 16, 24)]
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix = sentinels.prefix + "".join(units[:start])
    middle = sentinels.middle + "".join(units[start:end])
    suffix = sentinels.suffix + "".join(units[end:])
    if (
        not text
        or draws[2] % 100 >= 90
        or any(sentinel in text for sentinel in vars(sentinels).values())
    ):
        return doc_id, len(units), "plain", text, text
    if draws[3] % 100 < 20:
        return doc_id, len(units), "spm", suffix + prefix + middle, text
    return doc_id, len(units), "psm", prefix + suffix + middle, text


@pytest.mark.parametrize(
    ("unit", "seed", "marks"),
    [
        ("tokens", 1, infilling.SHORT_SENTINELS),
        ("characters", 2, infilling.FIM_SENTINELS),
        ("lines", 3, infilling.SHORT_SENTINELS),
    ],
)
def test_examples_match_reference_and_round_trip(spark, unit, seed, marks):
    rng = random.Random(seed)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=length)) for length in range(400)]
    texts += ["." * 64, "." * 128, "a <M> b", "<|fim_suffix|>", "long line\n" * 200_000]
    rows = [*enumerate(texts), *EDGE_CASE_DOCUMENTS]

    examples_df = infilling.make_infilling_examples(
        make_documents_df(spark, rows), seed, unit, sentinels=marks
    )
    restored_col = infilling.invert_fim_transform(F.col("text"), F.col("form"), marks)
    expected = Counter(
        reference_infilling_example(*row, unit, seed, marks) for row in rows
    )
    assert to_multiset(examples_df.withColumn("restored", restored_col)) == expected
    assert {form for _, _, form, _, _ in expected} == {"plain", "psm", "spm"}


def test_empty_input_returns_no_examples(spark):
    assert (
        infilling.make_infilling_examples(make_documents_df(spark, [])).collect() == []
    )


@pytest.mark.parametrize("prefix", ["", "<M>", "M", "aba", "x<", "$0"])
def test_rejects_ambiguous_sentinels(prefix):
    with pytest.raises(ValueError, match="sentinel"):
        infilling.Sentinels(prefix=prefix)


def test_round_trip_on_sample_data_matches_duckdb(spark):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_folder()}/documents.parquet'"
        )
        expected = connection.sql(
            load_duckdb_sql(infilling.infilling_round_trip)
        ).fetchall()
    assert to_multiset(
        infilling.infilling_round_trip(spark, sample_folder())
    ) == Counter(expected)
