"""Run a corpus operator as a job: read a Parquet table and write the result to a new directory.

python -m runledger.llm near-duplicates corpus/documents.parquet groups --min-similarity 0.9
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from runledger.llm import (
    chat,
    decontamination,
    fingerprints,
    infilling,
    language,
    manifests,
    near_duplicates,
    pii,
    repeats,
    shards,
    token_files,
    tokens,
)

TEMPLATES = {"instruct": chat.INSTRUCT, "chatml": chat.CHATML}
SENTINELS = {"short": infilling.SHORT_SENTINELS, "fim": infilling.FIM_SENTINELS}


def parse_options(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the ``job`` name, its ``input`` and ``output`` paths, and job-specific options."""
    parser = argparse.ArgumentParser(
        "python -m runledger.llm", description="Prepare a corpus."
    )
    subparsers = parser.add_subparsers(dest="job", required=True)
    io_parent = argparse.ArgumentParser(add_help=False)
    io_parent.add_argument("input", help="Parquet table to read")
    io_parent.add_argument("output", help="new folder for the result")

    job = subparsers.add_parser(
        "chat", parents=[io_parent], help="format conversations with a loss mask"
    )
    job.add_argument("--template", choices=TEMPLATES, default="instruct")

    job = subparsers.add_parser(
        "language", parents=[io_parent], help="predict each document's language"
    )
    job.add_argument(
        "--labelled", help="table of text and lang to learn from; default: the input"
    )
    job.add_argument("--min-margin", type=float, default=language.MIN_MARGIN)

    job = subparsers.add_parser(
        "fingerprints", parents=[io_parent], help="sketch each document's shingles"
    )
    job.add_argument("--size", type=int, default=fingerprints.SKETCH_SIZE)

    job = subparsers.add_parser(
        "near-duplicates", parents=[io_parent], help="group near copies"
    )
    job.add_argument("--shingle-words", type=int, default=near_duplicates.SHINGLE_WORDS)
    job.add_argument(
        "--min-similarity", type=float, default=near_duplicates.MIN_SIMILARITY
    )

    job = subparsers.add_parser(
        "repeats", parents=[io_parent], help="cut passages that occurred earlier"
    )
    job.add_argument("--min-words", type=int, default=repeats.MIN_REPEAT_WORDS)

    job = subparsers.add_parser(
        "contamination", parents=[io_parent], help="find benchmark passages"
    )
    job.add_argument("--benchmark", required=True, help="table of item_id and text")
    job.add_argument("--window-words", type=int, default=decontamination.WINDOW_WORDS)

    subparsers.add_parser(
        "pii", parents=[io_parent], help="replace personal data by surrogates"
    )

    job = subparsers.add_parser(
        "shards", parents=[io_parent], help="shuffle into shards of equal size"
    )
    job.add_argument("--shards", type=int, default=shards.DEFAULT_NUM_SHARDS)
    job.add_argument("--seed", type=int, default=0)

    job = subparsers.add_parser(
        "infill", parents=[io_parent], help="make fill-in-the-middle examples"
    )
    job.add_argument("--seed", type=int, default=1)
    job.add_argument("--unit", choices=infilling.UNIT_PATTERNS, default="tokens")
    job.add_argument("--sentinels", choices=SENTINELS, default="short")

    job = subparsers.add_parser(
        "manifest", parents=[io_parent], help="store a Merkle manifest"
    )
    job.add_argument("--columns", nargs="+", default=manifests.LEAF_COLUMNS)

    job = subparsers.add_parser(
        "verify", parents=[io_parent], help="check rows against a manifest"
    )
    job.add_argument("--manifest", required=True, help="folder of the manifest")

    job = subparsers.add_parser(
        "changes", parents=[io_parent], help="list what differs from a manifest"
    )
    job.add_argument(
        "--manifest", required=True, help="folder of the earlier version's manifest"
    )

    for name, help_text in [
        ("count-tokens", "count greedy word pieces"),
        ("encode", "turn texts into BPE ids"),
        ("decode", "turn BPE ids into texts"),
        ("token-files", "write BPE ids as indexed binary files"),
    ]:
        job = subparsers.add_parser(name, parents=[io_parent], help=help_text)
        job.add_argument(
            "--tokenizer", required=True, help="vocabulary file on this machine"
        )
    return parser.parse_args(argv)


def run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the selected operator to the entire input. Fails if the output already exists."""
    input_df = spark.read.parquet(args.input)
    match args.job:
        case "chat":
            result_df = chat.format_conversations(input_df, TEMPLATES[args.template])
        case "language":
            labelled_df = (
                spark.read.parquet(args.labelled) if args.labelled else input_df
            )
            dictionaries = language.train_dictionaries(labelled_df)
            result_df = language.identify_languages(
                input_df, dictionaries, args.min_margin
            )
        case "fingerprints":
            result_df = fingerprints.fingerprint_documents(input_df, args.size)
        case "near-duplicates":
            result_df = near_duplicates.group_near_duplicates(
                input_df, args.shingle_words, args.min_similarity
            )
        case "repeats":
            anchor_words = min(repeats.ANCHOR_WORDS, args.min_words)
            result_df = repeats.remove_repeats(input_df, args.min_words, anchor_words)
        case "contamination":
            benchmark_df = spark.read.parquet(args.benchmark)
            result_df = decontamination.find_contamination(
                input_df, benchmark_df, args.window_words
            )
        case "pii":
            result_df = pii.replace_personal_data(input_df)
        case "shards":
            shards.write_shards(input_df, args.output, args.shards, args.seed)
            return
        case "infill":
            result_df = infilling.make_infilling_examples(
                input_df, args.seed, args.unit, sentinels=SENTINELS[args.sentinels]
            )
        case "manifest":
            print(manifests.build_manifest(input_df, args.output, args.columns).root)
            return
        case "verify":
            manifest = manifests.read_manifest(spark, args.manifest)
            result_df = manifests.verify_documents(input_df, manifest).drop("proof")
        case "changes":
            old_manifest = manifests.read_manifest(spark, args.manifest)
            new_manifest = manifests.build_manifest(
                input_df, None, old_manifest.columns, old_manifest.fan_out
            )
            result_df = manifests.compare_manifests(spark, old_manifest, new_manifest)
        case "count-tokens":
            result_df = tokens.count_tokens(
                input_df, tokens.read_vocabulary(args.tokenizer)
            )
        case "encode":
            result_df = tokens.encode_documents(input_df, args.tokenizer).select(
                "doc_id", "ids"
            )
        case "decode":
            result_df = tokens.decode_documents(input_df, args.tokenizer)
        case "token-files":
            token_files.write_token_files(input_df, args.output, args.tokenizer)
            return
    result_df.write.parquet(args.output)


if __name__ == "__main__":
    chosen = parse_options()
    builder = SparkSession.builder.appName(chosen.job).config(
        "spark.ui.enabled", "false"
    )
    run_job(builder.getOrCreate(), chosen)
