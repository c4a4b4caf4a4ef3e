"""PII and secret detection with Spark regular expressions.

Addresses, numbers and secrets are matched by format. A person is detected by a title or a listed
given name followed by a capitalised word. Every other occurrence of those names in the same text
also counts as a mention, so "Smith" and "SMITH" match in any text containing "Ms. Smith". All
listed given names in that text match too, so that none is mistaken for another name's surrogate.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

NameLists = Mapping[str, Sequence[str]]

# Common given names by script and gender.
GIVEN_NAMES: NameLists = {
    "Latin female": """Alice Camille Carmen Claire Elizabeth Emily Emma Jane Jennifer Julia Laura
        Linda Lucía Margaret Maria María Marie Mary Monika Olivia Patricia Sarah Sophie Susan
        Ursula""".split(),
    "Latin male": """Antonio Carlos Charles Daniel David François George Hans Jacques James Javier
        John José Joseph Juan Klaus Michael Miguel Paul Peter Pierre Richard Robert Thomas
        William""".split(),
    "Cyrillic female": "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    "Cyrillic male": "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    "Greek female": "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    "Greek male": "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}
# Titles that precede a name: the gender-specific ones, then the full list.
GENDERED_TITLES = {
    "female": ("Frau", "Miss", "Mme", "Mrs", "Ms", "Sra"),
    "male": ("Herr", "Mr", "Sr"),
}
TITLES = ("Dr", "Prof", *GENDERED_TITLES["female"], *GENDERED_TITLES["male"])

# Prefixes of publicly documented access key formats.
KEY_PREFIX = r"(?:AKIA|ASIA|gh[pousr]_|sk-|xox[abp]-)"

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_NAME = r"(?:\p{Lu}')?\p{Lu}\p{Ll}{1,40}+(?:-?\p{Lu}\p{Ll}{1,40}+)?" + _END
_UNCASED_NAME = r"\p{Lo}[\p{Lo}\p{M}]{1,40}+" + _END

_EMAIL = (
    r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}"
)
_IBAN = r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){3,7}(?: \d{1,3})?)"
_NUMBERS = {
    "ip": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "card": r"(?<!\d\.)(?=[2-6])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|\+\d(?:[ .()-]{0,2}\d){7,14}",
}
_ACCESS_KEY = rf"{KEY_PREFIX}[A-Za-z\d][A-Za-z\d-]{{14,}}[A-Za-z\d]"
_ASSIGNED_SECRET = (
    r"""(?<=[=:"']|[=:] )"""
    r"""(?<=(?i:password|passwd|secret|token|key)["']?(?: ?= ?["']?|: ?["'])|(?i:password): ?)"""
    r"""[^\s"']{5,}[\p{L}\p{N}=]"""
)
# Lookaheads reject most words at their first character.
_STRUCTURED_ENTITY_PATTERN = (
    rf"{_EMAIL}|(?=[\d+(])(?:{'|'.join(_NUMBERS.values())})"
    rf"|{_IBAN}|{_ACCESS_KEY}|{_ASSIGNED_SECRET}"
)


def has_entities(text: Column, given_names: NameLists) -> Column:
    """Check whether a text contains any entity. Returns false for null."""
    pattern = (
        f"{_START}(?:{_STRUCTURED_ENTITY_PATTERN}|{_person_pattern(given_names)}){_END}"
    )
    return F.coalesce(text.rlike(pattern), F.lit(False))


def extract_people(text: Column, given_names: NameLists) -> Column:
    """Return the detected people as one string: newline-prefixed, with titles, without periods."""
    matches = F.array_distinct(
        F.regexp_extract_all(text, F.lit(_START + _person_pattern(given_names)), 0)
    )
    return F.replace(F.concat_ws("\n", F.lit(""), matches), F.lit("."), F.lit(""))


def extract_person_candidates(text: Column) -> Column:
    """Extract distinct, possibly overlapping sequences of two to four capitalised words."""
    pattern = f"{_START}(?=({_NAME}(?: {_NAME}){{1,3}}))"
    return F.array_distinct(F.regexp_extract_all(text, F.lit(pattern), 1))


def extract_names(people: Column, given_names: NameLists) -> Column:
    """Return the distinct names to match in a text with these people, each before its prefixes."""
    known_names = F.when(people != "", " ".join(_flatten_given_names(given_names)))
    words = F.split(F.concat_ws(" ", people, known_names), r"\s")
    return F.sort_array(F.array_except(words, F.lit(["", *TITLES])), asc=False)


def mention_pattern(names: Column) -> Column:
    """Build the regex that matches structured entities and ``names``, as is or in uppercase."""
    alternatives = F.concat_ws(
        "|", F.lit(_STRUCTURED_ENTITY_PATTERN), names, _uppercase_names(names)
    )
    return F.concat(F.lit(f"{_START}(?:"), alternatives, F.lit(f"){_END}"))


def canonicalize_mention(mention: Column, names: Column) -> Column:
    """Map an uppercase name to its form in ``names``, leaving other mentions unchanged."""
    is_uppercase = mention.rlike(r"\A[\p{Lu}'-]+\z")
    position = F.when(is_uppercase, F.array_position(_uppercase_names(names), mention))
    return F.coalesce(F.get(names, (position - 1).cast("int")), mention)


def classify_mention(mention: Column, people: Column, given_names: NameLists) -> Column:
    """Classify as ``given_name``, ``surname``, ``email``, ``iban``, a number type, or ``secret``.

    An unlisted name between a gendered title and a surname is a ``female_name`` or ``male_name``.
    """
    kind = F.when(mention.isin(_flatten_given_names(given_names)), "given_name")
    for gender, titles in GENDERED_TITLES.items():
        prefixes = [
            F.concat(F.lit(f"\n{title} "), mention, F.lit(" ")) for title in titles
        ]
        kind = kind.when(
            reduce(operator.or_, map(people.contains, prefixes)), f"{gender}_name"
        )
    patterns = {
        "surname": f"{_NAME}|{_UNCASED_NAME}",
        "email": _EMAIL,
        "iban": _IBAN,
        **_NUMBERS,
    }
    for label, pattern in patterns.items():
        kind = kind.when(mention.rlike(rf"\A(?:{pattern})\z"), label)
    return kind.otherwise("secret")


def normalize_identity(mention: Column, kind: Column) -> Column:
    """Normalize an entity's format variants to one key. Phone country codes stay separated."""
    return (
        F.when(
            kind == "phone",
            F.regexp_replace(mention, r"(?<!\+\d{1,3})[^+\d]|[^+\d ]", ""),
        )
        .when(kind.isin("card", "ssn", "iban"), F.regexp_replace(mention, "[ -]", ""))
        .when(kind == "email", F.lower(mention))
        .otherwise(mention)
    )


def _person_pattern(given_names: NameLists) -> str:
    title = rf"(?:{'|'.join(TITLES)})\.?"
    cased = rf"(?:{'|'.join([title, *_flatten_given_names(given_names)])})(?: {_NAME}){{1,3}}"
    return rf"(?=\p{{Lu}}\p{{L}}{{1,40}}+\.? [\p{{Lu}}\p{{Lo}}])(?:{cased}|{title} {_UNCASED_NAME})"


def _uppercase_names(names: Column) -> Column:
    return F.transform(names, lambda name: F.upper(name))


def _flatten_given_names(given_names: NameLists) -> list[str]:
    names = [name for group in given_names.values() for name in group]
    is_valid = len(set(names)) == len(names) and all(
        n.isalpha() and n.istitle() for n in names
    )
    if not is_valid or any(len(group) < 2 for group in given_names.values()):
        raise ValueError(
            "Given names must be distinct capitalised words, at least two in a list"
        )
    return names
