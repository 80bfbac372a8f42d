"""End-to-end tests of the corpus CLI jobs, from input tables to written output, on synthetic rows."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from runledger.llm.__main__ import parse_options, run_job
from runledger.llm.token_files import read_token_files
from runledger.llm.tokens import default_tokenizer_path

TEXTS = ["the cat sat on the mat", "the cat sat on the mat", None]
ROWS = {
    "doc_id": [1, 2, 3],
    "item_id": [1, 2, 3],
    "conv_id": [1, 1, 2],
    "turn": [0, 1, 0],
    "role": ["user", "assistant", "assistant"],
    "lang": ["en", None, None],
    "source": ["a", "a", "b"],
    "text": TEXTS,
}


@pytest.fixture
def table(tmp_path):
    pq.write_table(pa.table(ROWS), tmp_path / "rows.parquet")
    return str(tmp_path / "rows.parquet")


@pytest.mark.parametrize(
    ("job", "options", "column", "expected"),
    [
        ("chat", ["--template", "chatml"], "valid", [True, False]),
        ("language", ["--labelled", "{table}"], "lang_pred", ["en", "en", "und"]),
        ("fingerprints", [], "distinct_shingles", [2, 2, 0]),
        ("near-duplicates", [], "component_id", [1, 1, 3]),
        ("repeats", ["--min-words", "4"], "n_removed", [0, 6, 0]),
        ("contamination", ["--benchmark", "{table}"], "n_hit", [6, 6, 0]),
        ("pii", [], "text", TEXTS),
        ("shards", ["--shards", "1"], "shard", [0, 0, 0]),
        ("infill", ["--unit", "characters"], "n_units", [22, 22, 0]),
        ("count-tokens", ["--tokenizer", "{tokenizer}"], "n_tokens", [6, 6, 0]),
    ],
)
def test_job_writes_expected_output(
    spark, tmp_path, table, job, options, column, expected
):
    options = [
        option.format(table=table, tokenizer=default_tokenizer_path())
        for option in options
    ]
    run_job(spark, parse_options([job, table, f"{tmp_path}/result", *options]))
    output_rows = sorted(spark.read.parquet(f"{tmp_path}/result").collect())
    assert [row[column] for row in output_rows] == expected


def test_encode_decode_round_trip_and_token_file_offsets(spark, tmp_path, table):
    tokenizer_args = ["--tokenizer", default_tokenizer_path()]
    ids_path, texts_path, files_path = (
        f"{tmp_path}/{name}" for name in ("ids", "texts", "files")
    )
    for job_args in (
        ["encode", table, ids_path],
        ["decode", ids_path, texts_path],
        ["token-files", table, files_path],
    ):
        run_job(spark, parse_options([*job_args, *tokenizer_args]))

    assert dict(spark.read.parquet(texts_path).collect()) == {
        1: TEXTS[0],
        2: TEXTS[1],
        3: "",
    }
    assert sorted(
        row.start for row in read_token_files(spark, files_path).collect()
    ) == [0, 7, 14]


def test_saved_manifest_verifies_rows_and_detects_removal(
    spark, tmp_path, table, capsys
):
    manifest_path = f"{tmp_path}/manifest"
    verification_path = f"{tmp_path}/verdicts"
    run_job(
        spark,
        parse_options(
            ["manifest", table, manifest_path, "--columns", "doc_id", "text"]
        ),
    )
    run_job(
        spark,
        parse_options(
            ["verify", table, verification_path, "--manifest", manifest_path]
        ),
    )
    actual = (
        spark.read.parquet(verification_path)
        .select("folded_root", "verified")
        .collect()
    )
    assert actual == [(capsys.readouterr().out.strip(), True)] * 3

    subset_path = f"{tmp_path}/shorter.parquet"
    changes_path = f"{tmp_path}/changes"
    pq.write_table(pa.table(ROWS).slice(1), subset_path)
    run_job(
        spark,
        parse_options(
            ["changes", subset_path, changes_path, "--manifest", manifest_path]
        ),
    )
    assert spark.read.parquet(changes_path).collect() == [("a", 1, 1, 0, "removed")]
