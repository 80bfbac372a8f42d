"""Pseudonymise personally identifiable information (PII) with realistic surrogates.

Names are learnt from the corpus; other PII is detected with regular expressions. Each mention is
normalized to an entity: a kind and an unformatted value. A keyed hash generates a surrogate of the
same kind, script, gender and format for each entity. A candidate is rejected if it collides with a
real value in the corpus or with another entity's surrogate. Across all documents, two mentions
therefore share a surrogate if and only if they are the same entity.
"""

import hashlib
import hmac
import ipaddress
import logging
import random
import string
import unicodedata
from collections.abc import Callable, Iterable
from itertools import chain, count, pairwise

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm.corpus import shuffles_released
from runledger.llm.names import (
    GIVEN_NAMES,
    HAN_SURNAMES,
    NAME,
    NAME_KINDS,
    POSSIBLE_NAME,
    learn_names,
    find_name_mentions,
    probe_word_filter,
    build_word_filter,
)
from runledger.sources.storage import materialize, scratch_folder, new_work_folder

logger = logging.getLogger(__name__)

SECRET_CONF_KEY = "spark.runledger.pii.secret"

# Each entity tries one candidate, then up to this many per pass after a collision. Surrogates grow
# longer from the third full batch of candidates, because short values, such as addresses of single
# digits, can exhaust their format. IP addresses stay well-formed for the first few growth steps.
CANDIDATES_PER_PASS = 4
_FORMAT_PRESERVING_STEPS = 8

# Salt the join key to avoid skew from entities that appear in many documents, e.g. in a footer.
SALT_BUCKETS = 1024

# Script -> (vowels, consonants, female suffix, male suffix), used to generate synthetic names.
_SCRIPTS = {
    "LATIN": ("aeiou", "bcdfghjklmnprstvz", "na", "no"),
    "CYRILLIC": ("аеиоуыэюя", "бвгдзклмнпрстх", "на", "н"),
    "GREEK": ("αεηιουω", "βγδθκλμνπρτφχ", "να", "νος"),
    "ARABIC": ("اوي", "بتجحدرسفكلمن", "ة", "ن"),
}

# Street types and articles are preserved so that a surrogate still looks like an address.
_ENGLISH_STREET = "Street|St|Avenue|Ave|Road|Rd|Lane|Boulevard|Blvd|Drive|Terrace"
_FRENCH_STREET = "rue|avenue|boulevard|impasse|allée|quai"
_SPANISH_STREET = "Calle|Avenida|Paseo|Plaza"
_GERMAN_STREET = "straße|strasse|gasse|allee"
_ARTICLE = "de la|de|del|des|du"
_STREET_WORD = regex.compile(
    rf"(?i)(\b(?:{_ENGLISH_STREET}|{_FRENCH_STREET}|{_SPANISH_STREET}|{_ARTICLE})\b"
    rf"|(?:{_GERMAN_STREET})\b)"
)

_COUNTRY_CODE = r"\+(?<!\w.)(?:[0-9]{1,3}[ .-]|[17]|[0-9]{2})"
_PLACE_NAME = rf"{NAME}(?: {NAME}){{0,2}}"
_HOUSE_NUMBER = r"[1-9](?<![0-9][.,:/-].)[0-9]{0,4}\b(?![.,:/-][0-9])"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"

# Only the "value" capture group is replaced. Earlier patterns take precedence when matches overlap.
_PII_PATTERNS = [
    (kind, regex.compile(pattern))
    for kind, pattern in [
        (
            "email",
            r"(?<![\w.%+-])[.%+-]*+(?P<value>[\w.%+-]++@(?:[\w-]++\.)+\p{L}{2,})",
        ),
        (
            "secret",
            r"\b(?:AKIA|gh[pousr]_|xox[abpr]-|sk_live_|sk-)(?P<value>[A-Za-z0-9_-]{16,})",
        ),
        (
            "secret",
            r"(?i)(?:token|secret|passw(?:or)?d|(?:api|access|secret)[_-]?key)[\"']? ?[:=] ?"
            r"(?:[\"'](?P<value>[^\s\"']{6,}+)[\"']|(?=[a-z]*+[0-9])(?P<value>[\w/+-]{8,}))",
        ),
        (
            "iban",
            r"\b(?P<value>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)\b",
        ),
        (
            "card",
            r"\b(?P<value>[0-9](?<![0-9]\..)[0-9]{3}(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3}))\b",
        ),
        ("card", r"\b(?P<value>3[47][0-9]{2}[ -][0-9]{6}[ -][0-9]{5})\b"),
        ("ssn", r"\b(?<!-)(?P<value>[0-9]{3}-[0-9]{2}-[0-9]{4})\b(?!-)"),
        ("ipv4", rf"\b(?<![0-9]\.)(?P<value>{_OCTET}(?:\.{_OCTET}){{3}})\b(?!\.[0-9])"),
        (
            "ipv6",
            r"(?<![\w:])(?P<value>(?:[0-9a-fA-F]{1,4}::?){2,7}[0-9a-fA-F]{1,4})(?![\w:])",
        ),
        (
            "phone",
            r"(?=[(0-9])(?P<value>(?:\([0-9]{3}\) ?|\b[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4})\b",
        ),
        ("phone", rf"{_COUNTRY_CODE}(?P<value>\(?[0-9](?:\)?[ .-]?[0-9]){{6,11}})\b"),
        (
            "phone",
            r"\b0(?<![0-9][ ./-]0)(?P<value>[1-9][0-9]{1,3}[ /][0-9]{3,4} ?[0-9]{3,4})\b",
        ),
        (
            "phone",
            r"\b0(?<![0-9][ ./-]0)(?P<value>[1-9](?:[ .][0-9]{2}){4})\b(?![ .][0-9])",
        ),
        (
            "street",
            rf"\b(?P<value>{_HOUSE_NUMBER} {_PLACE_NAME} (?:{_ENGLISH_STREET}))\b",
        ),
        (
            "street",
            rf"\b(?P<value>{_HOUSE_NUMBER},? (?i:{_FRENCH_STREET}) (?:(?:{_ARTICLE}) )?{_PLACE_NAME})",
        ),
        (
            "street",
            rf"\b(?P<value>(?i:{_SPANISH_STREET}) (?:(?:{_ARTICLE}) )?{_PLACE_NAME},? {_HOUSE_NUMBER})",
        ),
        (
            "street",
            rf"\b(?P<value>\p{{Lu}}\p{{Ll}}{{2,30}}(?:{_GERMAN_STREET}) {_HOUSE_NUMBER})",
        ),
    ]
]
# Cheap prefilter: every match contains one of these characters, except all-letter AKIA keys.
_PII_PREFILTER = regex.compile("[0-9@:=_-]")

_GROUPED_KINDS = ("card", "ssn", "phone", "iban")
_MENTION_TYPE = pa.struct(
    {"start": pa.int32(), "stop": pa.int32(), "kind": pa.string(), "value": pa.string()}
)


def find_mentions(
    text: str, name_filter: Callable[[Iterable[str]], set[str]] | None = None
) -> list[tuple[int, int, str, str]]:
    """Return ``(start, stop, kind, value)`` for each PII mention, sorted by position.

    Names with a context cue in the text are always detected. If given, ``name_filter`` selects the
    words that may be names in the corpus, and their other occurrences are returned as
    ``possible_name``. Only those mentions may overlap each other.
    """
    mentions, matched_mask = [], bytearray(len(text))
    for kind, pattern in (
        _PII_PATTERNS if _PII_PREFILTER.search(text) or "AKIA" in text else ()
    ):
        for match in pattern.finditer(text):
            start, stop = match.span("value")
            if _is_valid_mention(kind, match["value"]) and not any(
                matched_mask[start:stop]
            ):
                matched_mask[start:stop] = b"\1" * (stop - start)
                mentions.append(
                    (start, stop, kind, _normalize_value(kind, match["value"]))
                )
    for start, stop, kind in find_name_mentions(text, name_filter or set):
        if (name_filter or kind != POSSIBLE_NAME) and not any(matched_mask[start:stop]):
            mentions.append((start, stop, kind, text[start:stop].lower()))
    return sorted(mentions)


def _normalize_value(kind: str, raw_value: str) -> str:
    """Strip separators from grouped kinds and lowercase all others, except non-hex secrets."""
    if kind in _GROUPED_KINDS:
        return "".join(filter(str.isalnum, raw_value))
    return (
        raw_value if kind == "secret" and not _is_hex(raw_value) else raw_value.lower()
    )


def _is_valid_mention(kind: str, raw_value: str) -> bool:
    """Validate checksums and syntax. Any 16 digits count as a card, even if the Luhn check fails.

    Punctuation-only matches such as ``_@_.png`` are rejected: they identify nobody and contain
    nothing to replace.
    """
    value = _normalize_value(kind, raw_value)
    if kind == "email":
        return any(map(str.isalnum, value.rpartition(".")[0]))
    if kind == "card":
        return (
            len(value) == 16
            or _luhn_check_digit(value[:-1]) == value[-1]
            and value[0] in "3456"
        )
    if kind == "iban":
        return _iban_check_digits(value[:2], value[4:]) == value[2:4]
    if kind == "ipv6":
        try:
            ipaddress.IPv6Address(value)
        except ValueError:
            return False
    return any(map(str.isalnum, value))


def _is_hex(value: str) -> bool:
    return not value.strip(string.hexdigits)


def _luhn_check_digit(digits: str) -> str:
    weighted = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(digits)))
    return str(-sum(product // 10 + product % 10 for product in weighted) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{98 - number % 97:02d}"


def generate_surrogate(secret: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate an entity's candidate surrogate for the given ``attempt``.

    Without the secret, the surrogate reveals only the format of the value.
    """
    rng = random.Random(
        hmac.digest(secret, f"{kind}:{attempt}:{value}".encode(), "sha256")
    )
    growth_steps = max(attempt // CANDIDATES_PER_PASS - 1, 0)
    overflow_steps = max(growth_steps - _FORMAT_PRESERVING_STEPS, 0)

    def randomize(part: str) -> str:
        padded = part + "".join(filter(str.isalnum, part))[-1:] * growth_steps
        return "".join(_random_similar_character(char, rng) for char in padded)

    if kind == "email":
        mailbox_and_host, _, top_level_domain = value.rpartition(".")
        return f"{randomize(mailbox_and_host)}.{top_level_domain}"
    if kind == "card":
        digits = value[0] + randomize(value[1:-1])
        checksum_error = int(value[-1]) - int(_luhn_check_digit(value[:-1]))
        return digits + str(
            (int(_luhn_check_digit(digits)) + bool(checksum_error)) % 10
        )
    if kind == "iban":
        account = randomize(value[4:])
        return value[:2] + _iban_check_digits(value[:2], account) + account
    if kind in ("phone", "ssn"):
        return rng.choice("234578") + randomize(value[1:])
    if kind == "street":
        parts = _STREET_WORD.split(value)
        parts[::2] = map(randomize, parts[::2])
        return regex.sub(r"\b0", rng.choice("123456789"), "".join(parts))
    if kind == "ipv4":
        ranges_by_length = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
        full_range = range(256 << overflow_steps)
        octet_ranges = [
            full_range if growth_steps else ranges_by_length[len(octet)]
            for octet in value.split(".")
        ]
        return ".".join(str(rng.choice(octet_range)) for octet_range in octet_ranges)
    if kind == "ipv6":
        padded = (
            regex.sub("[^:]+", "0" * (4 + overflow_steps), value)
            if growth_steps
            else value
        )
        return "".join(
            ":" if char == ":" else f"{rng.randrange(16):x}" for char in padded
        )
    if kind == "secret" and _is_hex(value):
        return "".join(
            f"{rng.randrange(16):x}" for _ in range(len(value) + growth_steps)
        )
    if kind in NAME_KINDS and value[0] in HAN_SURNAMES:
        return rng.choice(HAN_SURNAMES) + randomize(value[1:])
    if (kind, script := _get_script(value[0])) in GIVEN_NAMES:
        if attempt < CANDIDATES_PER_PASS - 1:
            return rng.choice(GIVEN_NAMES[kind, script].split()).lower()
        vowels, consonants, female_suffix, male_suffix = _SCRIPTS[script]
        syllables = [
            rng.choice(consonants) + rng.choice(vowels) for _ in range(2 + growth_steps)
        ]
        return "".join(syllables) + (
            female_suffix if kind == "female_name" else male_suffix
        )
    return randomize(value)


def _get_script(letter: str) -> str:
    return unicodedata.name(letter, "").partition(" ")[0]


def _random_similar_character(char: str, rng: random.Random) -> str:
    """Return a random digit for a digit, or a random letter for a letter.

    Letters keep their script, case and vowel/consonant class. Other characters are unchanged.
    """
    if char.isdecimal():
        return chr(ord(char) - int(char) + rng.randrange(10))
    if not char.isalnum():
        return char
    script = _get_script(char)
    if script in _SCRIPTS:
        vowels, consonants, *_ = _SCRIPTS[script]
        is_vowel = unicodedata.normalize("NFD", char.lower())[0] in vowels
        replacement = rng.choice(vowels if is_vowel else consonants)
        return replacement.upper() if char.isupper() else replacement
    nearby_chars = map(chr, range(ord(char) & ~127, (ord(char) | 127) + 1))
    candidates = (
        c for c in nearby_chars if unicodedata.category(c) == unicodedata.category(char)
    )
    return rng.choice([c for c in candidates if _get_script(c) == script])


def _apply_original_format(raw_value: str, kind: str, surrogate: str) -> str:
    """Apply the original mention's separators or capitalization to the surrogate."""
    if kind in _GROUPED_KINDS:
        surrogate_chars = iter(surrogate)
        return "".join(
            [
                *(next(surrogate_chars) if old.isalnum() else old for old in raw_value),
                *surrogate_chars,
            ]
        )
    if raw_value == _normalize_value(kind, raw_value):
        return surrogate
    if raw_value.isupper():
        return surrogate.upper()
    char_pairs = zip(raw_value.ljust(len(surrogate)), surrogate)
    return "".join(new.upper() if old.isupper() else new for old, new in char_pairs)


def assign_surrogates(entities: DataFrame, secret: bytes) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``kind`` and ``value``.

    Real values and previously assigned surrogates are reserved and cannot be chosen. Collisions
    between candidates go to the earliest attempt, and each entity takes its first accepted
    candidate. Passes repeat until every entity is assigned. ``widened`` marks entities that needed
    a longer surrogate because their format had too many collisions. The result depends only on the
    secret and the set of entities.
    """

    @F.arrow_udf("string")
    def generate_candidates(
        kinds: pa.Array, values: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        rows = zip(kinds.to_pylist(), values.to_pylist(), attempts.to_pylist())
        return pa.array([generate_surrogate(secret, *row) for row in rows], "string")

    pending = materialize(entities.select("kind", "value").distinct(), "entities")
    reserved = pending.select(F.col("value").alias("surrogate"))
    assigned = None
    for first_attempt, stop in pairwise(
        chain([0, 1], count(CANDIDATES_PER_PASS, CANDIDATES_PER_PASS))
    ):
        accepted = materialize(
            pending.withColumn("draw", F.explode(F.lit([*range(first_attempt, stop)])))
            .withColumn("surrogate", generate_candidates("kind", "value", "draw"))
            .unionByName(
                reserved.withColumn("draw", F.lit(-1)), allowMissingColumns=True
            )
            .groupBy("surrogate")
            .agg(F.min(F.struct("draw", "kind", "value")).alias("claim"))
            .where(F.col("claim.draw") >= 0)
            .groupBy("claim.kind", "claim.value")
            .agg(F.min_by("surrogate", "claim.draw").alias("surrogate"))
            .withColumn("widened", F.lit(first_attempt >= 2 * CANDIDATES_PER_PASS)),
            "surrogates",
        )
        assigned = accepted if assigned is None else assigned.union(accepted)
        pending = materialize(
            pending.join(accepted, ["kind", "value"], "left_anti"), "entities"
        )
        if pending.isEmpty():
            return assigned
        reserved = reserved.union(accepted.select("surrogate"))


def replace_personal_data(
    documents: DataFrame, secret: bytes | None = None
) -> DataFrame:
    """Replace PII in ``text`` and add a ``replaced`` column listing each mention's kind.

    Covers names; street, email and IP addresses; credentials; and phone, card, bank account and
    social security numbers. Name attributes inferred from one text, such as gender from "Mrs",
    apply to the whole corpus.

    Pass ``secret`` or set ``spark.runledger.pii.secret`` to give an entity the same candidates in
    every corpus. Its final surrogate may still differ if a candidate collides with a value in that
    corpus. By default the secret is a digest of the affected texts, so it cannot be derived without
    them. Intermediate tables containing real values are deleted before this function returns.

    Each input row yields one output row. Other columns are preserved regardless of name, except
    that an existing ``replaced`` column is overwritten. Texts without PII, including null and empty
    ones, are unchanged. Long texts are scanned in full, in linear time. Ids are not used, so they
    may be null or duplicated. Empty input returns an empty DataFrame.
    """
    spark = documents.sparkSession
    output_path = new_work_folder(spark, "pseudonymised")

    @F.arrow_udf("text string, replaced array<string>")
    def rewrite_texts(texts: pa.Array, edits: pa.Array) -> pa.Array:
        results = [
            _apply_edits(text.as_py(), text_edits.as_py() or [])
            for text, text_edits in zip(texts, edits)
        ]
        fields = {"text": pa.string(), "replaced": pa.list_(pa.string())}
        return pa.array(results, pa.struct(fields))

    with scratch_folder(spark, "personal-data"), shuffles_released(spark):
        names = materialize(learn_names(documents), "names")
        word_filter = build_word_filter(names)

        @F.arrow_udf(
            "array<struct<start: int, stop: int, kind: string, value: string>>"
        )
        def detect_mentions(texts: pa.Array) -> pa.Array:
            def filter_possible_names(words: Iterable[str]) -> set[str]:
                words = list(words)
                return {words[i] for i in probe_word_filter(words, word_filter)}

            mentions = [
                find_mentions(text.as_py() or "", filter_possible_names)
                for text in texts
            ]
            return pa.array(mentions, pa.list_(_MENTION_TYPE))

        # Mark the UDF nondeterministic, or Spark would run it for both the filter and the column.
        mentions = detect_mentions.asNondeterministic()("text")
        scanned = documents.select(
            F.struct("*").alias("row"), mentions.alias("mentions")
        )
        affected = scanned.where(F.size("mentions") > 0)
        affected = affected.withColumn("number", F.monotonically_increasing_id())
        affected = materialize(affected, "affected", compression="zstd")

        secret = (
            secret
            or spark.conf.get(SECRET_CONF_KEY, "").encode()
            or _compute_texts_digest(affected)
        )
        new_row = F.col("row").withField("text", F.col("new.text"))
        (
            affected.join(_build_edits(affected, names, secret), "number", "left")
            .withColumn("new", rewrite_texts("row.text", "edits"))
            .select(new_row.withField("replaced", F.col("new.replaced")).alias("row"))
            .write.parquet(output_path, compression="zstd")
        )

    unaffected = scanned.where(F.size("mentions") == 0).select("row.*")
    unaffected = unaffected.withColumn("replaced", F.array().cast("array<string>"))
    return spark.read.parquet(output_path).select("row.*").unionByName(unaffected)


def _compute_texts_digest(affected: DataFrame) -> bytes:
    """Compute an order-independent digest of the distinct texts."""
    digests = affected.select(F.sha2("row.text", 256).alias("digest")).distinct()
    chunks = [
        F.conv(F.substring("digest", start, 15), 16, 10) for start in (1, 17, 33, 49)
    ]
    combined = digests.agg(*[F.bit_xor(chunk.cast("long")) for chunk in chunks]).first()
    return hashlib.sha256(repr(tuple(combined)).encode()).digest()


def _build_edits(affected: DataFrame, names: DataFrame, secret: bytes) -> DataFrame:
    """Return ``edits`` (confirmed mentions and their surrogates) per text, keyed by ``number``."""
    salt = F.pmod(F.hash("number"), F.lit(SALT_BUCKETS))
    mentions = affected.select("number", salt.alias("salt"), F.inline("mentions"))
    mentions = mentions.withColumnsRenamed({"kind": "found_as", "value": "word"})

    # Deduplicate so that even a frequently mentioned value has at most one row per kind and salt.
    join_key = ["found_as", "word", "salt"]
    detected_kind = F.col("found_as")
    is_name = detected_kind.isin(*NAME_KINDS, POSSIBLE_NAME)
    entities = materialize(
        mentions.select(join_key)
        .distinct()
        .join(names, "word", "left")
        .where((detected_kind != POSSIBLE_NAME) | F.col("everywhere"))
        .select(
            *join_key,
            F.when(is_name, F.col("kind")).otherwise(detected_kind).alias("kind"),
            F.when(is_name, F.col("stem")).otherwise(F.col("word")).alias("value"),
        ),
        "mentioned-entities",
    )
    assigned = assign_surrogates(entities, secret)
    if n_widened := assigned.where(F.col("widened")).count():
        logger.warning(
            "%d entities got a longer surrogate, as their own shape ran out.", n_widened
        )
    surrogates = materialize(entities.join(assigned, ["kind", "value"]), "surrogates")

    # Replace only the stem of a surname, preserving its gendered suffix.
    stop = F.col("stop") - F.length("word") + F.length("value")
    edit = F.struct("start", stop.alias("stop"), "kind", "surrogate")
    return (
        mentions.join(surrogates, join_key)
        .groupBy("number")
        .agg(F.collect_list(edit).alias("edits"))
    )


def _apply_edits(text: str, edits: list[dict]) -> tuple[str, list[str]]:
    """Return the edited text and the kinds replaced, resolving overlaps leftmost-longest."""
    parts, kinds, cursor = [], [], 0
    for edit in sorted(edits, key=lambda edit: (edit["start"], -edit["stop"])):
        start, stop, kind, surrogate = edit.values()
        if start >= cursor:
            parts += [
                text[cursor:start],
                _apply_original_format(text[start:stop], kind, surrogate),
            ]
            kinds.append(kind)
            cursor = stop
    return "".join([*parts, text[cursor:]]), kinds


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text, with the count and kinds of replaced mentions."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    return replace_personal_data(documents).select(
        "doc_id",
        "text",
        F.size("replaced").cast("long").alias("n_replaced"),
        F.array_join(F.sort_array(F.array_distinct("replaced")), ",").alias("kinds"),
    )
