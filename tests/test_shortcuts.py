"""Work that large scans and loads leave out, without any change to what they find."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from runledger import schemas
from runledger.functions.text import WHITE_SPACE, contains_phrase, trim_whitespace
from runledger.plans import audit, audit_loader
from runledger.sources import folders
from tests.support.builders import make_result_row, write_log
from tests.support.tables import assert_same_rows, make_df

# A made-up line that reads as a failure both as flat text and as a JSON record.
FAILURE_LINE = '{"level": "ERROR", "message": "job aborted"}'


@pytest.fixture
def lines(spark):
    """A session of each kind, and two that change their kind after a harmless first line."""
    systems = {"flat": "II", "records": "CC", "flat_first": "IC", "records_first": "CI"}
    rows = [
        make_result_row(session, number, text)
        | {"system_type": {"I": "INFA", "C": "CDGC"}[kind]}
        for session, kinds in systems.items()
        for number, (kind, text) in enumerate(zip(kinds, ["begun", FAILURE_LINE]), 1)
    ]
    return make_df(spark, rows, schemas.RESULTS)


@pytest.mark.parametrize("listed", [1, 2])
def test_a_large_load_reads_only_mixed_sessions_both_ways(
    spark, tmp_path, lines, listed
):
    lines.write.parquet(f"{tmp_path}/results")
    both_ways = []

    def note_and_store(readings):
        twice = readings.dropna(subset=["flat_error", "record_error"])
        both_ways.extend(row.id for row in twice.collect())
        return audit.stored_readings(readings)

    with (
        mock.patch.multiple(
            audit_loader, MAX_LISTED_KEYS=1, stored_readings=note_and_store
        ),
        mock.patch.object(audit, "MAX_LISTED_KEYS", listed),
    ):
        audit_loader.catch_up(
            spark, *(f"{tmp_path}/{to}" for to in ("results", "audit", "state"))
        )

    unlisted = {"flat", "records"} if listed == 1 else set()
    assert set(both_ways) == {"flat_first", "records_first"} | unlisted
    expected = audit.audit_records(
        audit.stored_readings(audit.line_readings(lines))
    ).collect()
    assert {record.run_status for record in expected} == {schemas.FAILED}
    stored = spark.read.parquet(f"{tmp_path}/audit")
    assert_same_rows(stored, [record.asDict() for record in expected], ["lastupdated"])


def test_small_files_are_handed_over_in_full_batches(spark, tmp_path):
    texts = {f"{n}.log": f"{n:03}" * (300_000 if n < 4 else 1) for n in range(100)}
    for name, text in texts.items():
        write_log(tmp_path, f"a/{name}", text)
    listing, _ = folders.list_folders(spark, str(tmp_path), ["a"])
    with mock.patch.object(type(listing), "mapInArrow", autospec=True) as run:
        folders.read_blocks(listing)
    ranges, read, _ = run.call_args.args

    batches = list(
        read(ranges.sort(F.desc("size")).toArrow().combine_chunks().to_batches())
    )
    assert [batch.num_rows for batch in batches] == [2, 2, 96]
    rows = [row for batch in batches for row in batch.to_pylist()]
    assert {
        row["file_path"].removeprefix("a/"): row["block_text"] for row in rows
    } == texts


def test_quick_searching_and_trimming_agree_with_the_plain_ones(spark):
    phrases = [
        "",
        "e",
        "ok",
        "exception",
        " failed",
        "session failed",
        "ungültig",
        "a😀bc",
    ]
    texts = [None, "~", "\x7f", *phrases, *(phrase[1:] for phrase in phrases)]
    texts += [
        form.format(sign)
        for sign in WHITE_SPACE
        for form in ("{}", "{}a", "a{}", "é{}é")
    ]
    rows = spark.createDataFrame([(one,) for one in texts], "text string")
    text = F.col("text")
    quick = rows.select(
        trim_whitespace(text), *(contains_phrase(text, phrase) for phrase in phrases)
    )
    plain = rows.select(F.btrim(text, F.lit(WHITE_SPACE)), *map(text.contains, phrases))
    assert quick.collect() == plain.collect()
