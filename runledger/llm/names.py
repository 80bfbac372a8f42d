"""Person name detection based on corpus word usage statistics rather than a fixed name list.

1. Extract candidates from each text: two or three consecutive capitalised words, or words next to
   a cue such as a title or "my name is". Chinese and Arabic are caseless, so they require a cue.
2. Validate candidate words against corpus-wide counts. Names rarely appear in lower case or after
   an article, and in caseless scripts they often appear next to a cue.
3. Collect the words of accepted candidates into a lookup table that applies to every text, so a
   surname introduced in one document is also detected where it appears alone in another.

A cued name that is also a common word, as in "Mr. Baker", only matches in the text with the cue.
"""

import re
import string
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.llm.corpus import (
    build_bitmap_filter,
    probe_bitmap_filter,
    chunk_by_text_size,
)
from runledger.sources.storage import materialize

# Maximum ratios of a name's lower-case and after-article occurrences to its capitalised ones.
MAX_LOWER_CASE_RATIO = 0.2
MAX_ARTICLE_RATIO = 0.3
# Minimum share of a name's occurrences that must be next to a cue in caseless scripts.
MIN_CUED_SHARE = 0.05

# POSSIBLE_NAME marks a mention that the name table must confirm. NAME_KINDS is in priority order:
# a word detected as several kinds is assigned the first.
POSSIBLE_NAME = "possible_name"
NAME_KINDS = ["female_name", "male_name", "surname", "given_name"]

# Common given names by gender and script, used as cues for surnames and as surrogate values.
GIVEN_NAMES = {
    (
        "female_name",
        "LATIN",
    ): """Alice Amanda Anna Barbara Camille Carmen Catherine Charlotte Claire
        Claudia Elena Elizabeth Emily Emma Fatima Isabel Jane Jennifer Jessica Julia Karen Laura
        Linda Lisa Lucía Margaret Maria María Marie Mary Monika Nancy Olivia Patricia Petra Priya
        Rachel Sabine Sarah Sofia Sophie Susan Ursula""",
    (
        "male_name",
        "LATIN",
    ): """Ahmed Alejandro Andrew Antonio Bob Brian Carlos Charles Christopher
        Daniel David Diego François Hans Jacques James Javier John José Joseph Juan Jürgen Kevin
        Klaus Luis Matthew Michael Miguel Mohammed Nicolas Pablo Paul Peter Pierre Richard Robert
        Stefan Steven Thomas William Wolfgang""",
    (
        "female_name",
        "CYRILLIC",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "male_name",
        "CYRILLIC",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей",
    ("female_name", "GREEK"): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
    ("male_name", "GREEK"): "Γιώργος Δημήτρης Ιωάννης Κώστας Νίκος Παναγιώτης Χρήστος",
    ("female_name", "ARABIC"): "خديجة زينب سارة عائشة فاطمة ليلى مريم",
    ("male_name", "ARABIC"): "إبراهيم أحمد حسين خالد محمد محمود مصطفى يوسف",
}
TITLES = {
    "female_name": "Mrs Ms Miss Mme Madame Mlle Frau Sra Señora Госпожа Κυρία السيدة الدكتورة",
    "male_name": "Mr Monsieur Herr Señor Господин Κύριος السيد الدكتور الأستاذ",
    "given_name": "Dr Prof اسمي",
}
# Phrases that mark the following capitalised words as a person's name.
INTRODUCTION_PHRASES = (
    "my name is",
    "full name:",
    "je m'appelle",
    "ich heiße",
    "mein name ist",
    "me llamo",
    "зовут",
)
# The most common Chinese surnames, and the cue words that precede or follow a Chinese name.
HAN_SURNAMES = "王李张張刘劉陈陳杨楊黄黃赵趙吴吳周徐孙孫马馬朱胡郭何林高罗郑梁谢宋唐许韩邓冯曹彭曾田董潘袁蔡蒋余杜叶程魏苏吕丁"
HAN_INTRODUCTIONS = "我叫|他叫|她叫|名叫|名字是|姓名[:：]"
HAN_TITLES = "先生|女士|小姐|教授|博士|医生|老师|经理|说|表示"

# Articles and prepositions of place, which precede things or places rather than people.
ARTICLES = """a an the in near der die das dem den des ein eine einem einen einer im nach le la les
    un une à dans el los las una en в во из στη στην στο""".split()
# Stop words that are often capitalised next to a name but are not part of it.
COMMON_ADJACENT_WORDS = """and as ask at but by call dear for from he hello hi how however i if it my no of on
    our please regards she so thanks that then there these they this to today we what when where
    which while who with yes yesterday you monday tuesday wednesday thursday friday saturday sunday
    bonjour et merci danke hallo und gracias hola вчера привет сегодня спасибо χθες""".split()
# Words that mark a capitalised sequence as an organisation, place or other non-person entity.
NON_PERSON_WORDS = """act avenue bank city college company corporation county court east group hospital hotel
    inc institute island lake lane license limited ltd new north park republic river road saint san
    school south station street united university west""".split()

# Groups of gendered surname suffixes. The suffix is preserved, and all variants share one stem.
GENDERED_SUFFIXES = [
    ["ов", "ова"],
    ["ев", "ева"],
    ["ин", "ина"],
    ["ский", "ская"],
    ["ski", "ska"],
    ["ov", "ova", "ová"],
    ["ος", "ου"],
    ["ης"],
]

NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?\b"

_KIND_BY_NAME = {
    name: kind for (kind, _), names in GIVEN_NAMES.items() for name in names.split()
}
_KIND_BY_TITLE = {
    title: kind for kind, titles in TITLES.items() for title in titles.split()
}
_NEVER_NAMES = {*ARTICLES, *COMMON_ADJACENT_WORDS}
_THINGS = set(NON_PERSON_WORDS)
_MAX_BUFFERED_WORDS = 1 << 18
_PUNCTUATION = string.punctuation + "«»„“”‘’—–…¿¡،؛؟"

_TITLE_LOOKBEHIND = rf"(?<=\b(?:{'|'.join(_KIND_BY_TITLE)}))"
_CAPITALISED_SEQUENCE = regex.compile(
    rf"(?=\p{{Lu}})\b{NAME}(?:(?:{_TITLE_LOOKBEHIND}\.)? (?:\p{{Lu}}\. )?{NAME})++"
)
_SURNAME_FIRST = regex.compile(
    r", (?=\p{Lu})(?<=\b(?P<surname>\p{Lu}\p{Ll}+), )(?P<given>\L<names>)\b(?! \p{Lu})",
    names=[*_KIND_BY_NAME],
)
_CAPITALISED = regex.compile(rf"(?=\p{{Lu}})\b(?:{NAME}|\p{{Lu}}{{2,}}+\b)")

_HAN, _ARABIC = "[一-鿿]", "[ء-ي]"
_CASELESS_SCRIPT = re.compile("[ء-ي一-鿿]")
_HAN_NAME = f"[{HAN_SURNAMES}](?:(?!{HAN_TITLES}){_HAN}){{1,2}}"
_HAN_PERSON = regex.compile(
    rf"{_HAN_NAME}(?={HAN_TITLES})|(?<=^|[ \n(]|{HAN_INTRODUCTIONS}){_HAN_NAME}(?!{_HAN})"
)
_HAN_WORD = re.compile(f"(?=([{HAN_SURNAMES}]{_HAN}{{1,2}}))")
_ARABIC_WORD = re.compile(f"{_ARABIC}+")
# Matches a given name that is in GIVEN_NAMES, follows a title or precedes "son of". The optional
# surname must follow "son of", start with the definite article, or end the phrase.
_ARABIC_PERSON = regex.compile(
    rf"\b(?:(?P<title>\L<titles>) |(?=\L<names>\b|{_ARABIC}++ بنت? ))(?P<given>{_ARABIC}++)"
    rf"(?: (?:بنت? |(?=ال|{_ARABIC}++(?! {_ARABIC})))(?P<surname>{_ARABIC}++))?",
    titles=[*_KIND_BY_TITLE],
    names=[*_KIND_BY_NAME],
)

# The lower-cased words of a candidate name, their kinds, and whether it is cued.
PersonCandidate = tuple[list[str], list[str], bool]


def find_person_candidates(text: str) -> list[PersonCandidate]:
    """Return the candidate person names in a text, with one entry per occurrence."""
    candidates = []
    for match in _CAPITALISED_SEQUENCE.finditer(text):
        candidates += _split_person_candidates(
            match[0], text[max(match.start() - 20, 0) : match.start()]
        )
    for match in _SURNAME_FIRST.finditer(text):
        words = [match["given"].lower(), match["surname"].lower()]
        if (
            words[1] not in _NEVER_NAMES | _THINGS
            and match["surname"] not in _KIND_BY_NAME
        ):
            candidates.append(
                (words, [_KIND_BY_NAME[match["given"]], "surname"], False)
            )
    if _CASELESS_SCRIPT.search(text):
        candidates += [
            ([name], ["given_name"], False) for name in _HAN_PERSON.findall(text)
        ]
        for title, given, surname in _ARABIC_PERSON.findall(text):
            candidates.append(([given], [_classify_given_name(given, title)], False))
            if surname:
                candidates.append(([surname], ["surname"], False))
    return candidates


def _split_person_candidates(
    sequence: str, left_context: str
) -> Iterator[PersonCandidate]:
    """Split a sequence of capitalised words on titles and stop words, and yield the candidates."""
    is_introduced = (
        left_context.lower().removesuffix(" ").endswith(INTRODUCTION_PHRASES)
    )
    follows_acronym = regex.fullmatch(r"\p{Lu}{2} ", left_context[-3:])

    # Each segment is a (preceding word, words) pair.
    segments = [("", [])]
    for word in _CAPITALISED.findall(sequence):
        if word in _KIND_BY_TITLE or word.lower() in _NEVER_NAMES:
            segments.append((word, []))
            continue
        current_words = segments[-1][1]
        current_words.append(word)
        # A known given name after other words may either end the current name or start a new one.
        if word in _KIND_BY_NAME and current_words[0] not in _KIND_BY_NAME:
            segments.append((current_words[-2], [word]))

    for previous_word, words in segments:
        lower_words = [word.lower() for word in words]
        has_title = previous_word in _KIND_BY_TITLE
        is_cued = has_title or not previous_word and is_introduced
        if not 2 - is_cued <= len(set(lower_words)) == len(lower_words) <= 3:
            continue
        if not is_cued and not _THINGS.isdisjoint(lower_words):
            continue
        is_cued = is_cued or words[0] in _KIND_BY_NAME
        if is_cued or previous_word or not follows_acronym:
            kinds = [_classify_given_name(word, previous_word) for word in words]
            if (has_title or len(words) > 1) and words[-1] not in _KIND_BY_NAME:
                kinds[-1] = "surname"
            yield lower_words, kinds, is_cued
            if len(words) == 3 and not is_cued:
                # The first word may be capitalised only because it starts the sentence.
                yield lower_words[1:], kinds[1:], False


def _classify_given_name(name: str, title: str) -> str:
    return _KIND_BY_NAME.get(name) or _KIND_BY_TITLE.get(title, "given_name")


def find_caseless_words(text: str) -> list[tuple[int, str]]:
    """Return (offset, word) for Arabic words and Han 2- and 3-grams starting with a surname."""
    if not _CASELESS_SCRIPT.search(text):
        return []
    han_words = [
        (m.start(), word) for m in _HAN_WORD.finditer(text) for word in {m[1], m[1][:2]}
    ]
    return han_words + [
        (match.start(), match[0]) for match in _ARABIC_WORD.finditer(text)
    ]


def find_name_mentions(
    text: str, filter_words: Callable[[Iterable[str]], set[str]]
) -> list[tuple[int, int, str]]:
    """Return (start, stop, kind) for each potential name that passes ``filter_words``.

    Words cued anywhere in the text get the cued kind, and the rest are ``POSSIBLE_NAME``. So is a
    cued surname at the start of a sentence, where capitalisation is ambiguous.
    """
    caseless = find_caseless_words(text)
    words = {word.lower() for word in _CAPITALISED.findall(text)} | {
        word for _, word in caseless
    }
    if not (matched_words := filter_words(words)):
        return []
    cued_names = [
        zip(parts, kinds)
        for parts, kinds, is_cued in find_person_candidates(text)
        if is_cued
    ]
    cued_kinds = {word: kind for name in cued_names for word, kind in name}

    mentions = [
        (start, start + len(word), POSSIBLE_NAME)
        for start, word in caseless
        if word in matched_words
    ]
    for match in _CAPITALISED.finditer(text):
        if (word := match[0].lower()) in matched_words:
            left_context = text[max(match.start() - 12, 0) : match.start()].rstrip(" ")
            previous_word = left_context.rpartition(" ")[2].removesuffix(".")
            starts_sentence = (
                left_context[-1:] in ".!?\n" and previous_word not in _KIND_BY_TITLE
            )
            is_ambiguous = (
                cued_kinds.get(word) == "surname"
                and starts_sentence
                and len(previous_word) != 1
            )
            kind = (
                POSSIBLE_NAME if is_ambiguous else cued_kinds.get(word, POSSIBLE_NAME)
            )
            mentions.append((*match.span(), kind))
    return mentions


def build_word_filter(words: DataFrame) -> Broadcast:
    """Broadcast a bounded-size bitmap filter of the ``word`` column (false positives possible)."""
    checksums = words.select(F.crc32(F.col("word").cast("binary"))).distinct()
    return words.sparkSession.sparkContext.broadcast(build_bitmap_filter(checksums))


def probe_word_filter(words: list[str], word_filter: Broadcast) -> np.ndarray:
    """Return the indices of the words that pass a filter from ``build_word_filter``."""
    checksums = np.fromiter(
        map(zlib.crc32, map(str.encode, words)), np.int64, len(words)
    )
    return np.flatnonzero(probe_bitmap_filter(checksums, word_filter.value))


def learn_names(documents: DataFrame) -> DataFrame:
    """Return each lower-cased ``word`` used as a name in the texts, with its ``kind`` and ``stem``.

    ``everywhere`` is true if the name applies corpus-wide, and false if it needs a cue. Texts are
    read twice and never shuffled. Tasks pre-aggregate counts, so frequent names cause no skew.
    """

    @F.arrow_udf(
        "array<struct<words: array<string>, kinds: array<string>, cued: boolean>>"
    )
    def extract_candidates(texts: pa.Array) -> pa.Array:
        string_list = pa.list_(pa.string())
        fields = {"words": string_list, "kinds": string_list, "cued": pa.bool_()}
        candidates_per_text = [
            find_person_candidates(text.as_py() or "") for text in texts
        ]
        return pa.array(candidates_per_text, pa.list_(pa.struct(fields)))

    candidates = documents.select(
        F.explode_outer(extract_candidates("text")).alias("person")
    ).dropna()
    name_parts = materialize(
        candidates.groupBy("person")
        .count()
        .select("person", "count", F.posexplode("person.words").alias("place", "word")),
        "proposed-names",
    )
    usage_counts = _count_word_usage(
        documents, build_word_filter(name_parts)
    ).unionByName(
        name_parts.select("word", F.col("count").alias("proposed")),
        allowMissingColumns=True,
    )
    n_capitalised = F.zeroifnull(F.sum("capitalised"))
    n_plain = F.zeroifnull(F.sum("plain"))
    is_likely_name = F.when(
        F.upper("word") == F.col("word"), F.sum("proposed") >= MIN_CUED_SHARE * n_plain
    ).otherwise(
        (n_plain <= MAX_LOWER_CASE_RATIO * n_capitalised)
        & (F.zeroifnull(F.sum("after_article")) <= MAX_ARTICLE_RATIO * n_capitalised)
    )
    word_flags = materialize(
        usage_counts.groupBy("word").agg(is_likely_name.alias("everywhere")), "verdicts"
    )

    part = F.struct(
        "word", F.col("person.kinds")[F.col("place")].alias("kind"), "everywhere"
    )
    accepted = (
        name_parts.join(word_flags, "word")
        .groupBy("person")
        .agg(
            F.collect_list(part).alias("parts"),
            F.bool_and("everywhere").alias("passes"),
        )
        .where(F.col("person.cued") | F.col("passes"))
        .select(F.inline("parts"))
    )

    # Expand surnames to all gendered forms. An observed word takes priority over a derived form.
    word = F.col("word")
    stem = F.col("word")
    suffixes = F.lit([""])
    for suffix_group in GENDERED_SUFFIXES:
        suffix_pattern = rf"(?<=..)(?:{'|'.join(suffix_group)})\z"
        has_suffix = (F.col("kind") == "surname") & word.rlike(suffix_pattern)
        stem = F.when(has_suffix, F.regexp_replace(word, suffix_pattern, "")).otherwise(
            stem
        )
        suffixes = F.when(has_suffix, F.lit(suffix_group)).otherwise(suffixes)
    form = F.concat("stem", "ending")
    rank = F.struct(form != word, F.array_position(F.lit(NAME_KINDS), F.col("kind")))
    return (
        accepted.select("*", stem.alias("stem"), F.explode(suffixes).alias("ending"))
        .groupBy(form.alias("form"))
        .agg(
            F.min_by(F.struct("kind", "stem"), rank).alias("entry"),
            F.bool_or("everywhere").alias("everywhere"),
        )
        .select(F.col("form").alias("word"), "entry.*", "everywhere")
    )


def _count_batch_word_usage(texts: pa.Array, word_filter: Broadcast) -> pa.Table:
    """Count ``plain``, ``capitalised`` and ``after_article`` uses of words passing the filter."""
    han_texts = texts.filter(pc.match_substring_regex(texts, _HAN)).to_pylist()
    han_words = [
        word
        for text in han_texts
        for ngram in _HAN_WORD.findall(text)
        for word in {ngram, ngram[:2]}
    ]
    split_tokens = pc.ascii_split_whitespace(texts).flatten()
    tokens = pa.concat_arrays(
        [split_tokens, pa.array(han_words, split_tokens.type)]
    ).dictionary_encode()

    trimmed_tokens = pc.utf8_trim(tokens.dictionary, _PUNCTUATION)
    words = [word.lower() for word in trimmed_tokens.to_numpy(zero_copy_only=False)]
    matched_ids = probe_word_filter(words, word_filter)
    token_ids = tokens.indices.to_numpy()
    is_article = pc.is_in(pc.utf8_lower(tokens.dictionary), pa.array(ARTICLES))
    after_article_ids = token_ids[1:][
        is_article.to_numpy(zero_copy_only=False)[token_ids[:-1]]
    ]
    is_capitalised = pc.match_substring_regex(
        trimmed_tokens.take(matched_ids), r"^\p{Lu}"
    )
    is_capitalised = is_capitalised.to_numpy(zero_copy_only=False)
    totals = np.bincount(token_ids, minlength=len(words))[matched_ids]
    columns = {
        "word": pa.array([words[token_id] for token_id in matched_ids], "string"),
        "plain": totals * ~is_capitalised,
        "capitalised": totals * is_capitalised,
        "after_article": np.bincount(after_article_ids, minlength=len(words))[
            matched_ids
        ],
    }
    return pa.table(columns)


def _count_word_usage(documents: DataFrame, word_filter: Broadcast) -> DataFrame:
    """Pre-aggregate ``_count_batch_word_usage`` per partition, flushing to bound memory use."""
    count_columns = ["plain", "capitalised", "after_article"]

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in chunk_by_text_size(batches, 1 << 21):
            counts = pa.concat_tables(
                [
                    *buffer,
                    _count_batch_word_usage(chunk["text"].drop_null(), word_filter),
                ]
            )
            sums = counts.group_by("word", use_threads=False).aggregate(
                [(n, "sum") for n in count_columns]
            )
            buffer = [
                pa.table(
                    {"word": sums["word"]}
                    | {n: sums[f"{n}_sum"] for n in count_columns}
                )
            ]
            if sums.num_rows > _MAX_BUFFERED_WORDS:
                yield from buffer.pop().to_batches()
        for totals in buffer:
            yield from totals.to_batches()

    schema = ", ".join(["word string", *(f"{name} long" for name in count_columns)])
    return documents.select("text").mapInArrow(count_partition, schema)
