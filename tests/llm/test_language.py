"""Test language identification for held-out accuracy and on synthetic edge cases."""

import re
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import zstandard

from runledger.llm import language
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    sample_folder,
    sample_rows,
    make_df,
)

ENGLISH = "the weather is fine today and the children are playing in the garden behind the house"
GERMAN = (
    "das wetter ist heute schön und die kinder spielen im garten hinter dem alten haus"
)


def labelled(spark, rows):
    return make_df(spark, rows, lang="string", text="string")


def test_held_out_accuracy(spark):
    true_labels = dict(sample_rows("documents", "doc_id", "lang"))
    predictions = language.document_languages(spark, sample_folder()).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    held_out = [row for row in predictions if row.held_out]
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in held_out
    ) >= 0.97 * len(held_out)
    assert sum(row.rejected for row in held_out) <= 0.03 * len(held_out)


def test_rejects_low_margin_predictions_and_texts_without_letters(spark):
    training_rows = [
        ("en", ENGLISH),
        ("de", GERMAN),
        (None, "sans étiquette"),
        ("fr", None),
        ("es", "1"),
    ]
    dictionaries = language.train_dictionaries(labelled(spark, training_rows))
    assert list(dictionaries) == ["de", "en"]

    texts = [
        "THE CHILDREN, in the garden!",
        GERMAN[15:] * 3000,
        "совсем другой язык",
        "12 + 3",
    ]
    documents_df = make_documents_df(spark, [*enumerate(texts), *EDGE_CASE_DOCUMENTS])
    predictions = language.identify_languages(documents_df, dictionaries).collect()
    predictions_by_id = {
        row.doc_id: (row.lang_pred, row.rejected) for row in predictions
    }
    assert len(predictions) == len(texts) + len(EDGE_CASE_DOCUMENTS)
    assert [predictions_by_id[n] for n in range(3)] == [
        ("en", False),
        ("de", False),
        ("de", True),
    ]
    assert {predictions_by_id[n] for n in (3, 900, 901, 902)} == {("und", True)}


def test_training_sample_is_bounded_and_deduplicated(spark):
    rows = [("en", f"text {'x' * n}") for n in range(1, 300)]
    model = language.train_dictionaries(labelled(spark, rows), 10)
    assert len(set(model["en"].split()) - {b"text"}) == 10
    assert model == language.train_dictionaries(
        labelled(spark, rows[::-1] + rows[:1] * 900), 10
    )


def test_training_uses_full_texts_and_supports_many_languages(spark):
    rows = [("long", f"opening {'filler ' * 50_000} closing")]
    rows += [(f"language {i}", "word") for i in range(300)]
    model = language.train_dictionaries(labelled(spark, rows))
    assert len(model) == 301 and set(model["long"].split()) == {
        b"opening",
        b"filler",
        b"closing",
    }


def test_predictions_match_zstd_reference_without_held_out_leakage(spark, tmp_path):
    rows = sample_rows("documents", "doc_id", "lang", "text", size="sf0.001")
    is_held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id, _, _ in rows}
    training_rows = [
        (lang, text) for doc_id, lang, text in rows if not is_held_out[doc_id]
    ]
    model = language.train_dictionaries(labelled(spark, training_rows))
    compression_params = zstandard.ZstdCompressionParameters.from_level(
        5,
        source_size=2048,
        dict_size=max(map(len, model.values())),
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    compressors = {
        lang: zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(
                content, zstandard.DICT_TYPE_RAWCONTENT
            ),
            compression_params=compression_params,
        )
        for lang, content in model.items()
    }

    def predict_language(text):
        data = re.sub(rb"[\t-\r -@\[-`{-~]+", b" ", f" {text.lower()} ".encode())
        chunks = [data[offset : offset + 2048] for offset in range(0, len(data), 2048)]
        sizes = {
            lang: sum(len(c.compress(chunk)) for chunk in chunks)
            for lang, c in compressors.items()
        }
        best, second = sorted(sizes, key=sizes.get)[:2]
        has_letter = any(map(str.isalpha, text))
        return (best, 1 - sizes[best] / sizes[second]) if has_letter else ("und", 0)

    mislabelled_rows = [
        {
            "doc_id": doc_id,
            "lang": "held out" if is_held_out[doc_id] else lang,
            "text": text,
        }
        for doc_id, lang, text in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(mislabelled_rows), tmp_path / "documents.parquet"
    )
    predictions = language.document_languages(spark, str(tmp_path)).collect()
    assert {row.doc_id: (row.lang_pred, row.score) for row in predictions} == {
        doc_id: predict_language(text) for doc_id, _, text in rows
    }


def test_handles_single_language_empty_model_and_empty_input(spark):
    documents_df = make_documents_df(spark, [(1, ENGLISH)])
    assert (
        not language.identify_languages(documents_df, {"en": ENGLISH.encode()})
        .first()
        .rejected
    )
    assert language.train_dictionaries(labelled(spark, [])) == {}
    assert language.identify_languages(documents_df, {}).collect() == [
        (1, "und", 0.0, True)
    ]
    assert language.identify_languages(make_documents_df(spark, []), {}).collect() == []
