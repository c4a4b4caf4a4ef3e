"""Pseudonymize PII with realistic surrogate values, entirely in Spark SQL.

Each distinct entity (:mod:`entities`) maps to one surrogate across the corpus, derived from a
secret key. Surrogates preserve the entity's kind, script, letter case and punctuation. Names keep
their gender, card numbers and IBANs have valid check digits, and IP addresses have valid octets.
"""

import hashlib
import hmac
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm import entities
from stationflow.llm.entities import GIVEN_NAMES, NameLists
from stationflow.operators.lookup import BUSIEST_KEYS, Lookup
from stationflow.sources.storage import WorkingTable, materialize

_MAX_ATTEMPTS = 64
_LOOK_ALIKE = "look_alike"

# Prefixes and suffixes preserved in surrogates: card network, country code, key type, top-level
# domain, and the gendered endings of Russian and Greek surnames.
_KEPT_HEADS = {
    "card": r"\d",
    "iban": r"[A-Z]{2}",
    "phone": r"\+(?:\d{1,3} |\d)",
    "secret": entities.KEY_PREFIX,
}
_KEPT_TAILS = {"email": r"\.[^.]+", "surname": "[ое]ва?|ина?|ая|ий|ος|ης|ας|ου"}

# Caseless scripts, each mapped to the first code point of a run of 18 consecutive letters.
_SCRIPTS = {
    "Arabic": 0x0628,
    "Devanagari": 0x0915,
    "Han": 0x4E00,
    "Hangul": 0xAC00,
    "Hebrew": 0x05D0,
    "Hiragana": 0x304B,
    "Katakana": 0x30AB,
    "Thai": 0x0E01,
}
# Replacement alphabet for each lowercase character class. The first match applies.
_REPLACEMENT_ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouà-åè-ïò-öù-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстф",
    "[αεηιουωάέήίόύώ]": "αεηιου",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    **{
        rf"\p{{Is{name}}}": "".join(map(chr, range(n, n + 18)))
        for name, n in _SCRIPTS.items()
    },
    r"\p{L}": "bcdfghklmnprstvz",
}


def replace_entities(
    docs: DataFrame,
    key: str,
    given_names: NameLists = GIVEN_NAMES,
    extra_names: DataFrame | None = None,
) -> DataFrame:
    """Pseudonymize ``text`` and add ``replacements``: each mention's ``kind`` and ``surrogate``.

    Texts without mentions, including null and empty ones, are unchanged and have no replacements.
    Numbers that look like a card or IBAN but fail the checksum are not treated as mentions. All
    rows are preserved, and identical texts produce identical output. ``key`` is exposed in query
    plans, so treat the plans as secrets too.

    ``extra_names`` is a table of any size with a given ``name`` and its ``gender`` (``female``,
    ``male`` or null). If it is omitted, texts with no candidate entities are never shuffled.
    """
    text = F.col("row.text")
    mention = F.col("mention")
    kind = F.col("kind")
    wrapped = _with_people_from_table(
        docs.select(F.struct("*").alias("row")), extra_names
    )
    has_candidates = entities.has_entities(text, given_names) | F.isnotnull("people")
    people = F.concat_ws("", entities.extract_people(text, given_names), "people")
    pattern = entities.mention_pattern(F.col("names"))
    rows = materialize(
        wrapped.filter(has_candidates)
        .withColumns({"row_key": F.monotonically_increasing_id(), "people": people})
        .withColumn("names", entities.extract_names(F.col("people"), given_names))
        .withColumn(
            "mentions",
            _annotate_mentions(F.regexp_extract_all(text, pattern, 0), given_names),
        ),
        "private",
    )

    identity = F.col("identity")
    passes_checksum = _with_check_digits(kind, identity) == identity
    mentions = (
        rows.select("row_key", F.posexplode("mentions").alias("place", "found"))
        .select("row_key", "place", "found.*")
        .withColumn("identity", entities.normalize_identity(F.col("usual"), kind))
        .withColumn("kind", F.when(passes_checksum, kind).otherwise(_LOOK_ALIKE))
    )
    identities = (
        mentions.filter(kind != _LOOK_ALIKE).select("kind", "identity").distinct()
    )
    surrogates = Lookup(
        assign_surrogates(identities, key, given_names),
        identities.columns,
        BUSIEST_KEYS,
    )
    formatted = _match_mention_format(mention, kind, F.col("surrogate"))
    formatted = F.when(mention != F.col("usual"), F.upper("surrogate")).otherwise(
        formatted
    )
    replacement = F.struct("kind", F.coalesce(formatted, mention).alias("surrogate"))
    with_position = F.struct("place", replacement.alias("replacement"))
    sorted_replacements = F.sort_array(F.collect_list(with_position))[
        "replacement"
    ].alias("found")
    # Avoid skew: a hot key, such as an address in every page footer, must not go to a single task.
    per_row = (
        surrogates.attach(mentions, "left").groupBy("row_key").agg(sorted_replacements)
    )

    empty_array = F.array().cast("array<struct<kind: string, surrogate: string>>")
    replacements = F.coalesce("found", empty_array)
    new_text = _interleave(F.split(text, pattern), replacements["surrogate"])
    valid_replacements = F.filter(replacements, lambda x: x.kind != _LOOK_ALIKE)
    new_row = (
        F.col("row")
        .withField("text", new_text)
        .withField("replacements", valid_replacements)
    )
    rewritten = (
        rows.join(per_row, "row_key", "left")
        .select(new_row.alias("row"))
        .select("row.*")
    )
    unchanged = wrapped.filter(~has_candidates).select("row.*")
    return unchanged.withColumn("replacements", empty_array).union(rewritten)


def assign_surrogates(
    identities: DataFrame,
    key: str,
    given_names: NameLists = GIVEN_NAMES,
    widen_after: int = 6,
) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``kind`` and ``identity``.

    Given names are permuted within their list. Other candidates are regenerated if they collide
    with a real entity, an assigned surrogate or another candidate. After ``widen_after``
    collisions, candidates use a longer format to enlarge the value space.
    """
    permutation = _build_name_permutation(key, given_names)
    name_map = F.map_from_arrays(
        F.lit(list(permutation)), F.lit(list(permutation.values()))
    )
    kind, identity = F.col("kind"), F.col("identity")
    initial = identities.withColumn(
        "surrogate", F.when(kind == "given_name", name_map[identity])
    )
    table = WorkingTable(initial, "surrogates")
    for attempt in range(_MAX_ATTEMPTS):
        pending = table.rows.filter("surrogate IS NULL")
        assigned = table.rows.dropna(subset="surrogate")
        if pending.isEmpty():
            return table.rows
        seed = _keyed_digest(key, F.concat_ws(":", F.lit(str(attempt)), kind, identity))
        candidate = _generate_candidate(
            kind, identity, seed, max(attempt + 1 - widen_after, 0)
        )
        candidates = pending.withColumn("surrogate", candidate)
        all_values = candidates.union(assigned).selectExpr(
            "explode(array(identity, surrogate)) AS surrogate"
        )
        collisions = all_values.groupBy("surrogate").count().filter("count > 1")
        validated = candidates.join(collisions, "surrogate", "left").selectExpr(
            "kind", "identity", "if(count IS NULL, surrogate, NULL) AS surrogate"
        )
        table.advance(validated.union(assigned))
    raise RuntimeError(
        "There are too many entities of one format to give each its own surrogate"
    )


def _with_people_from_table(df: DataFrame, names: DataFrame | None) -> DataFrame:
    """Add ``people``: candidates whose first word is in ``names``, prefixed with a title by gender."""
    if names is None:
        return df.withColumn("people", F.lit(None).cast("string"))
    title = "CASE WHEN every(gender <=> 'female') THEN 'Ms' WHEN every(gender <=> 'male') THEN 'Mr'"
    titles = Lookup(
        names.groupBy("name").agg(F.expr(f"{title} ELSE 'Dr' END title")), ["name"]
    )
    keyed = df.withColumn("digest", F.md5(F.coalesce("row.text", F.lit(""))))
    candidates = keyed.select(
        "digest",
        F.explode(entities.extract_person_candidates(keyed.row.text)).alias("run"),
    )
    people = (
        titles.attach(candidates.withColumn("name", F.substring_index("run", " ", 1)))
        .groupBy("digest")
        .agg(
            F.expr(
                r"array_join(collect_set('\n' || title || ' ' || run), '') AS people"
            )
        )
    )
    return Lookup(people, ["digest"]).attach(keyed, "left").drop("digest")


def _annotate_mentions(mentions: Column, given_names: NameLists) -> Column:
    """Add each mention's canonical spelling (``usual``) and ``kind``, using the row's ``people``."""

    def build_struct(mention: Column, canonical: Column) -> Column:
        kind = entities.classify_mention(canonical, F.col("people"), given_names)
        return F.struct(
            mention.alias("mention"), canonical.alias("usual"), kind.alias("kind")
        )

    def annotate(mention: Column) -> Column:
        canonical = entities.canonicalize_mention(mention, F.col("names"))
        return _let(canonical, lambda value: build_struct(mention, value))

    return F.transform(mentions, annotate)


def _build_name_permutation(key: str, given_names: NameLists) -> dict[str, str]:
    """Map each name to the next in its list in cyclic HMAC order, so no name maps to itself."""
    permutation = {}
    for names in given_names.values():
        cycle = sorted(
            names, key=lambda n: hmac.digest(key.encode(), n.encode(), "sha256")
        )
        permutation.update(zip(cycle, cycle[1:] + cycle[:1], strict=True))
    return permutation


def _keyed_digest(key: str, message: Column) -> Column:
    inner, outer = (
        hashlib.sha256(f"{tag}:{key}".encode()).hexdigest() for tag in ("in", "out")
    )
    return F.sha2(
        F.concat(F.lit(outer), F.sha2(F.concat(F.lit(inner), message), 256)), 256
    )


def _generate_candidate(
    kind: Column, identity: Column, seed: Column, extra_pairs: int
) -> Column:
    """Generate a surrogate in the identity's format, padded by ``extra_pairs`` character pairs."""
    prefix = _extract_by_kind(
        kind,
        _KEPT_HEADS,
        lambda pattern: F.regexp_extract(identity, rf"\A(?:{pattern})", 0),
    )
    suffix = _extract_by_kind(
        kind,
        _KEPT_TAILS,
        lambda pattern: F.regexp_extract(identity, rf"(?:{pattern})\z", 0),
    )
    body = F.substr(
        F.left(identity, F.length(identity) - F.length(suffix)), F.length(prefix) + 1
    )
    padding = F.when(kind.isin("surname", "email"), "ta" * extra_pairs).otherwise(
        "00" * extra_pairs
    )

    def generate(seed: Column) -> Column:
        scrambled = F.concat(
            prefix, _scramble_characters(F.concat(body, padding), kind, seed), suffix
        )
        ip_address = _generate_ip_address(identity, seed, keeps_widths=not extra_pairs)
        with_checksum = _let(scrambled, lambda value: _with_check_digits(kind, value))
        name = _generate_compound_name(kind, identity, seed, 2 + extra_pairs)
        return F.coalesce(F.when(kind == "ip", ip_address), name, with_checksum)

    return _let(seed, generate)


def _generate_compound_name(
    kind: Column, identity: Column, seed: Column, n_parts: int
) -> Column:
    """Hyphenate names matching an unlisted given name's gender and script; null if none match."""
    choices = []
    for label, names in GIVEN_NAMES.items():
        script, gender = label.split()
        is_match = (kind == f"{gender}_name") & identity.rlike(rf"\p{{Is{script}}}")
        choices.append(F.when(is_match, F.split(F.lit(" ".join(names)), " ")))

    def generate(names: Column) -> Column:
        parts = [
            names[_seeded_int(F.size(names), seed, F.lit(part))]
            for part in range(n_parts)
        ]
        return F.when(names.isNotNull(), F.concat_ws("-", *parts))

    return _let(F.coalesce(*choices), generate)


def _scramble_characters(text: Column, kind: Column, seed: Column) -> Column:
    """Replace each letter and digit with a pseudorandom one of the same class and case."""

    def replace_char(char: Column, pos: Column, is_hex: Column) -> Column:
        alphabet = F.when(is_hex & char.rlike("[a-fA-F]"), "abcdef")
        for char_class, letters in _REPLACEMENT_ALPHABETS.items():
            alphabet = alphabet.when(F.lower(char).rlike(char_class), letters)
        sampled = _let(
            alphabet,
            lambda a: F.substring(a, _seeded_int(F.length(a), seed, pos) + 1, 1),
        )
        return F.coalesce(_match_case(char, sampled), char)

    def replace_all(is_hex: Column) -> Column:
        return F.array_join(
            F.transform(F.split(text, ""), lambda c, i: replace_char(c, i, is_hex)), ""
        )

    return _let((kind == "secret") & text.rlike(r"\A\p{XDigit}+\z"), replace_all)


def _generate_ip_address(identity: Column, seed: Column, keeps_widths: bool) -> Column:
    def replace_octet(octet: Column, pos: Column) -> Column:
        if not keeps_widths:
            return _seeded_int(F.lit(256), seed, pos)
        low, high = (
            F.lit([0, 10, 100, 256])[F.length(octet) - offset] for offset in (1, 0)
        )
        return low + _seeded_int(high - low, seed, pos)

    return F.array_join(
        F.transform(F.split(identity, r"\."), replace_octet).cast("array<string>"), "."
    )


def _with_check_digits(kind: Column, value: Column) -> Column:
    """Recompute check digits for cards (Luhn) and IBANs (ISO 7064); leave other kinds unchanged."""

    def luhn(digit: Column, pos: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(pos % 2 == 0, doubled).otherwise(digit).cast("int")

    def mod_97(acc: Column, char: Column) -> Column:
        return F.concat(acc.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    payload = F.left(value, F.length(value) - 1)
    weighted = F.transform(F.split(F.reverse(payload), ""), luhn)
    luhn_digit = F.pmod(
        F.aggregate(weighted, F.lit(0), lambda acc, digit: acc - digit), 10
    )
    country = F.substring(value, 1, 2)
    account = F.substr(value, F.lit(5))
    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), mod_97
    )
    return (
        F.when(kind == "card", F.concat(payload, luhn_digit.cast("string")))
        .when(
            kind == "iban",
            F.concat(country, F.format_string("%02d", 98 - remainder), account),
        )
        .otherwise(value)
    )


def _match_mention_format(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Apply the mention's separators or letter case to the surrogate."""
    characters = F.regexp_extract_all(surrogate, F.lit(r"\w"), 0)
    cased = F.zip_with(F.split(mention, ""), F.split(surrogate, ""), _match_case)
    return (
        F.when(kind == "email", F.array_join(cased, ""))
        .when(
            kind.isin("phone", "card", "ssn", "iban"),
            _interleave(F.split(mention, r"\w"), characters),
        )
        .otherwise(surrogate)
    )


def _extract_by_kind(
    kind: Column, patterns: dict[str, str], extract: Callable[[str], Column]
) -> Column:
    return F.concat_ws(
        "",
        *(F.when(kind == name, extract(pattern)) for name, pattern in patterns.items()),
    )


def _seeded_int(limit: Column, seed: Column, pos: Column) -> Column:
    return F.pmod(F.xxhash64(seed, pos), limit).cast("int")


def _match_case(model: Column, char: Column) -> Column:
    return F.when(model != F.lower(model), F.upper(char)).otherwise(char)


def _interleave(separators: Column, parts: Column) -> Column:
    return F.array_join(
        F.zip_with(separators, parts, lambda sep, part: F.concat_ws("", sep, part)), ""
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return F.transform(F.array(value), func)[0]
