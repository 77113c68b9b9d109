"""Generate synthetic training examples for the PII tagger from an unlabelled corpus.

Templates filled with fake names, addresses and numbers are injected into corpus excerpts. The
tagger learns which phrases introduce PII, with the corpus's own words as negative examples.
"""

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_set,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from loanrisk.llm.batches import select_id_and_text, map_partitions
from loanrisk.llm.skew import hash_sample

# Templates that introduce PII, in English, German, French and Spanish.
PERSONAL_TEMPLATES = """
    Mr. {last}|Mrs. {last}|Ms. {last}|Dr. {last}|Prof. {last}|Mr {full}|Mrs. {full}|Dr. {full}
    Dear {full},|Dear {first},|my name is {full}|My name is {first}.|Name: {full}|Author: {full}
    signed by {full}|written by {full}|Contact {full} at|please contact {full}|Sincerely, {full}
    Regards, {full}|patient {full}|{given} said|with {given}|{given}|{given}|{given}
    Herr {last}|Frau {last}|Herrn {full}|mein Name ist {full}|Monsieur {last}|Madame {full}
    Mme {last}|je m'appelle {full}|Señor {last}|Señora {full}|Sr. {last}|Sra. {last}|me llamo {full}
    lives at {street}|Address: {street}|ship to {street}|at {street}|{street}|{street}
    wohnt in der {strasse}|Adresse: {strasse}|{strasse}|habite au {rue}|{rue}|vive en {calle}
    SSN {ssn}|SSN: {ssn}|social security number {ssn}|{ssn}|passport {code}|passport number {code}
    Passport no. {code}|account number {code}|customer ID {code}|Ausweisnummer {code}
    passeport {code}|DNI {code}|IBAN {iban}|IBAN: {iban}|{calle}
    account {account}|{account}|{account}|{account}|Dr. {last}.|Mrs. {last},|Mr. {last} said
    my name is {plain}|my name is {plain}|mein name ist {plain}|me llamo {plain}|name: {plain}
    je m'appelle {plain}|dr. {quiet}|mr. {quiet}|mrs {quiet}|herr {quiet}|regards, {plain}
"""

# Hard negatives: templates with capitals and digits that contain no PII.
NON_PERSONAL_TEMPLATES = """
    in {word}|from {word}|the {word} {word}|The {word} {word} {word}|{word} {word}|{word}|{word}
    {word} Inc.|{word} GmbH|by {word}|at {word}|is {word}|with {word}|to {word}|{word}: {word}
    Copyright {year} {word} {word}.|All Rights Reserved|the {word} License, Version {number}.0
    in {year}|{number} {word}|{word} {number}|page {number}|{year}-{number}-{number}|{serial}
    {number}.{number}.{number}.{number}|+1 ({number}) {number}-{year}|{year} {year} {year} {year}
    {digest}|{digest}|{shout} {shout} {shout}|Contact Us|Privacy Policy|{word} said
    dear|Dear|the name of|the author|signed|written by the|contact|please contact us|patient|named
    the name is not|regards|sincerely|signed by|written in|name and|Name|then {word}|and {word}
"""

# Templates for repeat mentions of a person, and of a non-person entity.
PERSON_MENTION_TEMPLATES = """
    {last}|{last}|{last} said|{last}'s|{lasts}|{loud}|with {last}|to {last}|. {last}|. {last}
    . {last}|in {last}'s|in {lasts}|from {last}|by {last}|at {last}'s|is {last}|of {last}
    {quiet}|{quiet}|{quiet} said|and {last}|. Then {last}|. Later {last}|{last}.|{last},
"""
NON_PERSON_MENTION_TEMPLATES = """
    {thing}|{thing} said|{thing}'s|{sign}|{sign}!|with {thing}|to {thing}|. {thing}|. {thing}
    {thing} {thing} {thing}|{thing}. {thing}. {thing}.|{thing}, {thing}, {thing},|{sign} {sign}
    and {thing}|. Then {thing}|. Later {thing}
"""

WORDS_PER_EXAMPLE = 100

# Common given names in the same four languages, and English street suffixes.
GIVEN_NAMES = """
    James John Robert Michael William David Richard Thomas Daniel Paul Peter George Mary Patricia
    Jennifer Linda Elizabeth Susan Sarah Alice Emma Jane Laura Anna Hans Klaus Jürgen Stefan Ursula
    Monika Sabine Jean Pierre Jacques François Marie Sophie Camille José Juan Carlos Luis Miguel
    María Maria Carmen Lucía Isabel
""".split()
STREET_WORDS = "Street Road Avenue Lane Drive Boulevard".split()

# Choices for the onset, vowel and coda of a generated syllable.
_SYLLABLE = (
    [*"bcdfghjklmnprstvwxyz", *"br ch gr kr ng qu sch sm st th zh".split()],
    [*"aeiouaeiouéöy", *"au ei ia oo ou".split()],
    [*[""] * 8, *"klmnrt", *"ck ll ng rd th tz".split()],
)


def generate_synthetic_examples(
    docs: DataFrame, *, examples: int = 5000, excerpt_chars: int = 2000, seed: int = 0
) -> DataFrame:
    """Generate ``examples`` labelled rows with ``text`` and ``spans`` for ``fit_tagger``.

    At most that many excerpts of ``excerpt_chars`` characters are sampled by hash. Excerpts are
    reused if the corpus is small. If it is empty, the examples contain only the filled templates.
    """
    sample_hash = xxhash64("doc_id", "text", lit(seed))
    start = pmod(sample_hash, greatest(length("text") - excerpt_chars, lit(1))) + 1
    excerpt = substring("text", start.cast("int"), lit(excerpt_chars))
    candidates = select_id_and_text(docs).select(
        sample_hash.alias("draw"), excerpt.alias("excerpt")
    )
    sorted_excerpts = array_sort(collect_set("excerpt")).alias("excerpts")
    sample = hash_sample(candidates, col("draw"), examples).agg(sorted_excerpts)

    def generate_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            excerpts, rng = batch["excerpts"][0].as_py() or [""], random.Random(seed)
            yield list(
                zip(
                    *(
                        inject_entities(excerpts[n % len(excerpts)], rng)
                        for n in range(examples)
                    )
                )
            )

    schema = (
        "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
    )
    return map_partitions(sample, generate_examples, schema)


def inject_entities(
    excerpt: str, rng: random.Random
) -> tuple[str, list[tuple[str, int, int]]]:
    """Insert filled templates between an excerpt's words and return the text and its PII spans."""
    templates = [
        _choose_template(PERSONAL_TEMPLATES, rng),
        _choose_template(NON_PERSONAL_TEMPLATES, rng),
        _choose_template(NON_PERSONAL_TEMPLATES, rng),
    ]
    if re.search("last|full|given", templates[0]):
        templates += [
            _choose_template(PERSON_MENTION_TEMPLATES, rng)
            for _ in range(rng.choice([0, 1, 2, 3, 5, 8]))
        ]
    # Repeat non-person entities too, so the tagger does not learn that repetition implies a name.
    templates += [_choose_template(NON_PERSON_MENTION_TEMPLATES, rng)] * rng.choice(
        [0, 1, 2, 3, 5, 10]
    )
    slots = _make_slot_generators(rng)
    fragments = [(word, False) for word in _sample_background_words(excerpt, rng)]
    for template in templates:
        fragments.insert(rng.randint(0, len(fragments)), (template, True))
    text, spans = "", []
    for fragment, is_template in fragments:
        text += "" if fragment.startswith(". ") or not text else " "
        for index, part in enumerate(
            re.split(r"\{(\w+)\}", fragment) if is_template else [fragment]
        ):
            if index % 2:
                kind, generate = slots[part]
                part = generate()
                spans += [(kind, len(text), len(text) + len(part))] if kind else []
            text += part
    return text, spans


def _sample_background_words(excerpt: str, rng: random.Random) -> list[str]:
    """Sample consecutive words from the excerpt, occasionally uppercasing or repeating them."""
    words = (excerpt.upper() if rng.random() < 0.03 else excerpt).split(" ")
    repeats = rng.choice([4, 10, 25]) if rng.random() < 0.15 else 1
    start = rng.randint(0, max(len(words) - WORDS_PER_EXAMPLE, 0))
    return words[start : start + WORDS_PER_EXAMPLE // repeats] * repeats


def _make_slot_generators(rng: random.Random) -> dict:
    """Map each template slot to its PII kind (or None) and a function that generates its value."""

    def random_word() -> str:
        return "".join(map(rng.choice, _SYLLABLE * rng.choice([1, 2, 2, 3]))).title()

    def random_digits(min_length: int, max_length: int) -> str:
        return "".join(
            rng.choices(string.digits, k=rng.randint(min_length, max_length))
        )

    def random_letters(count: int) -> str:
        return "".join(rng.choices(string.ascii_uppercase, k=count))

    given_name = rng.choice(GIVEN_NAMES)
    last_name = random_word()
    non_person_name = random_word()
    first_name = rng.choice([given_name, random_word()])
    return {
        "first": ("name", lambda: first_name),
        "last": ("name", lambda: last_name),
        "lasts": ("name", lambda: f"{last_name}s"),
        "loud": ("name", last_name.upper),
        "quiet": ("name", last_name.lower),
        "plain": ("name", f"{first_name} {last_name}".lower),
        "full": ("name", lambda: f"{first_name} {last_name}"),
        "given": ("name", lambda: f"{given_name} {last_name}"),
        "street": (
            "address",
            lambda: f"{random_digits(1, 4)} {random_word()} {rng.choice(STREET_WORDS)}",
        ),
        "strasse": ("address", lambda: f"{random_word()}straße {random_digits(1, 3)}"),
        "rue": ("address", lambda: f"{random_digits(1, 3)} Rue {random_word()}"),
        "calle": ("address", lambda: f"Calle {random_word()} {random_digits(1, 3)}"),
        "ssn": (
            "identifier",
            lambda: f"{random_digits(3, 3)}-{random_digits(2, 2)}-{random_digits(4, 4)}",
        ),
        "code": (
            "identifier",
            lambda: random_letters(rng.randrange(3)) + random_digits(6, 9),
        ),
        "iban": ("identifier", lambda: random_letters(2) + random_digits(18, 22)),
        "account": (
            "identifier",
            lambda: random_digits(*rng.choice([(13, 19), (16, 16)])),
        ),
        "digest": (None, lambda: rng.randbytes(rng.choice([16, 20, 32])).hex()),
        "serial": (
            None,
            lambda: random_letters(rng.randrange(3)) + random_digits(6, 9),
        ),
        "thing": (None, lambda: non_person_name),
        "sign": (None, non_person_name.upper),
        "word": (None, random_word),
        "shout": (None, lambda: random_word().upper()),
        "number": (None, lambda: random_digits(1, 3)),
        "year": (None, lambda: random_digits(4, 4)),
    }


def _choose_template(templates: str, rng: random.Random) -> str:
    return rng.choice(templates.strip().replace("\n", "|").split("|")).strip()
