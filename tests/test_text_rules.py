"""Test edge cases in timestamp parsing, JSON parsing and regexes. All log lines are synthetic."""

import re
import time
from datetime import datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from runledger import schemas
from runledger.functions.text import UNICODE_FLAGS, to_java_pattern, wording
from runledger.plans import audit, scan
from runledger.sources.settings import Keyword, System
from tests.support.tables import make_df


def apply_to_texts(spark, column_fn, texts):
    df = make_df(spark, [{"file_text": text} for text in texts], schemas.LOG_FILES)
    return [value for (value,) in df.select(column_fn(F.col("file_text"))).collect()]


def test_parses_csv_timestamps_with_decimal_comma_or_no_minutes(spark):
    text = 'time\n"2024-10-27 10:00:00,123"\n2024-10-27T10\n2024-10-27T10Z\n2024-10-27T25\n'
    files_df = make_df(
        spark, [{"file_path": "f", "file_text": text}], schemas.LOG_FILES
    )
    timestamps = [
        row.line_timestamp
        for row in scan.scan_records(scan.parse_csv_records(files_df)).collect()
    ]
    ten_am = datetime(2024, 10, 27, 10)
    assert timestamps == [ten_am.replace(microsecond=123_000), ten_am, ten_am, None]


def test_parse_record_requires_single_valid_json_object(spark):
    expected_levels = {
        '{"level":"ERROR","x":[1, "]"]}': "ERROR",
        '{"level":"ERROR"}],"x":[{}': None,
        '{"level":"ERROR"}],"reached_end":true}': None,
        '{"level":"ERROR","x":+INF}': None,
        '{"level":"ERROR"} {}': None,
    }
    assert apply_to_texts(
        spark, lambda text: audit.parse_record(text)["level"], expected_levels
    ) == [*expected_levels.values()]


def test_non_string_values_are_serialized_as_compact_json(spark):
    texts = [
        '{"message": {"a": [1, true]}}',
        '{"message": 1.50}',
        '{"message": "1.50"}',
    ]
    messages = apply_to_texts(
        spark, lambda text: audit.parse_record(text)["message"], texts
    )
    assert messages == ['{"a":[1,true]}', "1.5", "1.50"]


def test_error_rules_run_in_linear_time(spark):
    expected_by_line = {
        "connection " * 90_000: False,
        "connection " * 90_000 + "refused": True,
        "task " * 200_000 + "failing": False,
        "error " + "done. " * 170_000: True,
        "error " + "done. " * 170_000 + "skip=0": False,
        "connection\nrefused": False,
        "connection\nconnection refused": True,
    }
    start_time = time.monotonic()
    assert apply_to_texts(spark, audit.is_error_line, expected_by_line) == [
        *expected_by_line.values()
    ]
    assert time.monotonic() - start_time < 30


def table_heading(text):
    return audit.extract_flat_fields(text, F.lower(text))["table_name"]


def test_table_headings_match_reference_regex(spark):
    rng = Random(1)
    tokens = ["table:", "Table: [", "[", "]", " ", "\n", "\xa0", "\r", "t"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(12))) for _ in range(20_000)]
    matches = [re.search(r"(?i)table:\s*\[(.*?)\]", text) for text in texts]
    assert apply_to_texts(spark, table_heading, texts) == [
        match and match[1].strip() for match in matches
    ]


def test_unclosed_table_headings_parse_in_linear_time(spark):
    unclosed = "table: [" * 130_000
    start_time = time.monotonic()
    assert apply_to_texts(
        spark, table_heading, [unclosed, f"{unclosed}table:\n[t]"]
    ) == [None, "t"]
    assert time.monotonic() - start_time < 10


def test_large_keyword_set_matches_naive_search(spark):
    rng = Random(2)

    def random_text(length):
        return "".join(rng.choices("abcdefghijklmnop.-]^\\ é🙂", k=length))

    literals = {random_text(rng.randint(4, 9)) for _ in range(5000)} | {
        "z" * n + "y" for n in range(300)
    }
    keywords = (*map(Keyword, literals - {"y", "zy"}), Keyword(r"q\d", r"q\d"))
    lines = [random_text(30) for _ in range(2000)] + [
        "z" * 299 + "y",
        "zy",
        "q7",
        r"q\d",
        "",
    ]
    expected = [
        any(keyword.text in line for keyword in keywords) or line == "q7"
        for line in lines
    ]
    assert 100 < sum(expected) < 1900
    assert apply_to_texts(spark, System("A", "a", keywords).hits, lines) == expected
    assert all(
        apply_to_texts(spark, System("A", "a", (*keywords, Keyword(""))).hits, lines)
    )


@pytest.mark.parametrize(
    ("pattern", "hit", "missed"),
    [
        (r"error\Z", "an error", "error\n"),
        (r"error\z", "an error", "error\n"),
        (r"^(?P<exit_code>\d{,3}) {", "12 {", "1234 {"),
        (r"(?<code>\d)-\k<code>(?P=code)", "7-77", "7-78"),
        (r"[a[&&b]", "&", "c"),
        (r"\herror", "\terror", "\nerror"),
        (r"owner: (\p{l}+)", "owner: é", "owner: 1"),
        (r"^[\p{greek}\pn]+\x{21}", "αβ1!", "ab1!"),
        (r"(?<!no )\\h", "\\h", "no \\h"),
    ],
)
def test_translates_regex_syntax_to_java(spark, pattern, hit, missed):
    java_pattern = UNICODE_FLAGS + to_java_pattern(spark, pattern)
    assert apply_to_texts(
        spark, lambda text: text.rlike(java_pattern), [hit, missed]
    ) == [True, False]


@pytest.mark.parametrize(
    "pattern", ["*stop", "step [3", r"\p{nonsense}", r"\k<none>", r"[\z]"]
)
def test_invalid_patterns_return_none(spark, pattern):
    assert to_java_pattern(spark, pattern) is None


def test_closing_tag_is_not_masked(spark):
    assert apply_to_texts(spark, wording, ["<entry>/var/log</entry>"]) == [
        "<entry><*></entry>"
    ]
