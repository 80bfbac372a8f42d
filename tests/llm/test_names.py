"""Test learning person names from a corpus. Names are built from syllables so no name list has them."""

import random

from runledger.llm import names
from tests.llm.support import EDGE_CASE_DOCUMENTS, make_documents_df

# Per script: name syllables, sentence templates that mention a person, capitalized phrases that
# are not person names (hard negatives), and lowercase prose.
SCRIPTS = {
    "Latin": (
        "ba ko ri tam sin oko lu ven dra mir zel fa",
        [
            "{given} {surname} signed the lease.",
            "The report by {given} {surname} came late. {surname} apologised.",
            "Afterwards {given} {surname} left.",
            "Author: {given} Q. {surname}",
            "We met Dr. {surname}, whom friends call by the name {given} {surname}.",
        ],
        [
            "Annual Report",
            "They moved to a flat in Buenos Aires. Buenos Aires is warm, they say in Buenos Aires.",
            "She works at the Zorbix Vantura, near Lake Quorn.",
            "Es heißt, dass Kinder Spielzeug mögen. Die Kinder teilen das Spielzeug.",
            "How To Bake Fresh Bread At Home",
            "He drives his Alfa Romeo.",
        ],
        "the annual report came afterwards, with fresh bread to bake at home",
    ),
    "Cyrillic": (
        "ба ко ри там син лу вен дра мир зел фа",
        [
            "{given} {surname} подписал договор.",
            "Отчёт написал {given} {surname}. {surname} ушёл.",
        ],
        ["Годовой Отчёт", "Они живут в Нижнем Новгороде."],
        "годовой отчёт готов",
    ),
    "Greek": (
        "βα κο ρι ταμ σιν λου βεν δρα μιρ ζελ φα",
        [
            "Ο {given} {surname} υπέγραψε.",
            "Την έκθεση έγραψε η {given} {surname} σήμερα.",
        ],
        ["Ετήσια Έκθεση", "Μένουν στη Νέα Σμύρνη."],
        "η ετήσια έκθεση είναι έτοιμη",
    ),
}


def test_recall_and_precision_in_three_scripts(spark):
    rng, texts, true_names = random.Random(3), [], {}
    for script, (syllables, templates, hard_negatives, prose) in SCRIPTS.items():
        true_names[script] = set()
        for _ in range(100):
            given, surname = (
                "".join(rng.choices(syllables.split(), k=3)) for _ in range(2)
            )
            true_names[script] |= {given, surname}
            template = rng.choice(templates)
            texts.append(template.format(given=given.title(), surname=surname.title()))
        texts += [*hard_negatives, prose] * 10

    name_rows = names.learn_names(
        make_documents_df(spark, [*enumerate(texts), *EDGE_CASE_DOCUMENTS])
    ).collect()
    vocabulary = {word.strip(".,") for text in texts for word in text.lower().split()}
    detected = {row.word for row in name_rows if row.everywhere} & vocabulary
    recalls = {
        script: len(expected & detected) / len(expected)
        for script, expected in true_names.items()
    }
    false_positives = detected.difference(*true_names.values())
    assert recalls == {"Latin": 1, "Cyrillic": 1, "Greek": 1}
    # A two-word brand that never follows an article is indistinguishable from a person name.
    assert false_positives == {"alfa", "romeo"}


def test_long_capitalized_sequences_are_scanned_in_linear_time():
    assert (
        names.find_person_candidates(
            "Spam " * 200_000 + "A" + "a" * 200_000 + "1, " * 50_000
        )
        == []
    )
