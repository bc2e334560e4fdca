"""Synthetic training examples for a corpus without PII labels.

Fake PII values and similar-looking hard negatives are inserted into passages from the corpus.
"""

import json
import random
import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Templates by kind. "#" is a digit, "?" a letter, "~" a hex digit, and "%%" two check digits.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "????.??@????.org",
        "???? [at] ????? [dot] com",
        "???(at)????.net",
        "??? at ?? dot io",
    ),
    "ip": (
        "1##.1#.#.##",
        "2001:~~~:~~~~:~~:~~~~:~:~~~~:~~~~",
        "fe80::~~~~:~~#",
        "2a0#:~~~::~",
    ),
    "card": (
        "4#############%%",
        "5### #### #### ##%%",
        "4###.####.####.##%%",
        "3############%%",
    ),
    "phone": (
        "+1 (###) ###-####",
        "+44 ## #### ####",
        "(###) ###-####",
        "###-###-####",
    ),
    "ssn": ("1##-4#-###7", "5##-#2-3###"),
    "iban": (
        "DE%% #### #### #### #### ##",
        "GB%%ABCD##############",
        "NL%% BANK #### #### ##",
    ),
}
# These count as PII only after a context keyword. The card numbers and IBANs simulate typos.
_AMBIGUOUS_TEMPLATES = {
    "email": ("?????? at ??????.com",),
    "card": ("################", "#### #### #### ####", "#############"),
    "phone": ("0## #### ####", "### ### ####", "0###/### ####"),
    "ssn": ("#########", "### ## ####"),
    "iban": ("FR## #### #### #### ####", "AB##############"),
    "birth_date": ("19##-0#-1#", "1#.0#.19##", "#/2#/200#"),
}
_NON_PII_TEMPLATES = (
    "1#:3#:4#",
    "~~:~~:~~:~~:~~:~~",
    "3##.4##.#.#",
    "#.#.####.##",
    "+# ###",
    "####",
    "## ###",
    "add::face",
    "~~~~~~~#########~~~~",
    "9##-##-####",
    "######################",
)
_PII_PREFIXES = {
    "email": ("E-mail: ", "write to ", "contact "),
    "ip": ("IP ", "client address ", "logged in from "),
    "card": ("card number ", "Visa: ", "paid with "),
    "phone": ("Tel. ", "call me on ", "Mobile: ", "phone number is "),
    "ssn": ("SSN ", "social security number: "),
    "iban": ("IBAN: ", "transfer it to ", "bank account "),
    "birth_date": ("born on ", "Date of birth: ", "DOB "),
}
# (prefix, suffix) pairs that indicate a number is not PII.
_NON_PII_CONTEXTS = (
    ("order ", ""),
    ("Invoice no. ", ""),
    ("serial: ", ""),
    ("tracking id ", ""),
    ("build ", ""),
    ("", " bytes"),
    ("", " USD"),
    ("X", ""),
    ("", "e"),
    ("7-", "-2"),
)
_PASSAGE_CHARS = 48


def generate_synthetic_examples(
    docs: DataFrame, count: int = 6_000, seed: int = 1
) -> DataFrame:
    """Generate `count` rows of short `text` and ground-truth `spans`, with one fake value each.

    The surrounding passages come from a hash-based sample of at most `count` documents. If `docs`
    is empty, the values have no surrounding passage.
    """
    rng = random.Random(seed)
    examples_json = json.dumps([_generate_example(rng) for _ in range(count)])
    schema = "array<struct<lead: string, value: string, trail: string, kind: string>>"
    examples = docs.sparkSession.range(1).select(
        F.posexplode(F.from_json(F.lit(examples_json), schema)).alias("number", "plant")
    )
    passages = (
        _sample_passages(docs, count, seed)
        .agg(F.sort_array(F.collect_list("passage")))
        .scalar()
    )
    passage = F.coalesce(
        F.get(passages, F.try_mod("number", F.array_size(passages))), F.lit("")
    )
    prefix = F.concat(passage, F.lit(" "), "plant.lead")
    span = F.struct(
        F.length(prefix).alias("start"),
        (F.length(prefix) + F.length("plant.value")).alias("end"),
        F.col("plant.kind").alias("kind"),
    )
    return examples.select(
        F.concat(prefix, "plant.value", "plant.trail", F.lit(" "), passage).alias(
            "text"
        ),
        F.array_compact(F.array(F.when(F.isnotnull("plant.kind"), span))).alias(
            "spans"
        ),
    )


def _sample_passages(docs: DataFrame, count: int, seed: int) -> DataFrame:
    """Sample passages at random offsets, stripping digits, "@" and ":" to avoid unlabelled PII."""
    text_hash = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(2**31))
    sampled = docs.filter(text_hash < 2**31 * count / max(docs.count(), 1))
    passage = F.substr(
        "text", (text_hash % (F.length("text") + 1)).cast("int"), F.lit(_PASSAGE_CHARS)
    )
    cleaned = sampled.select(F.regexp_replace(passage, "[0-9@:]", "").alias("passage"))
    return cleaned.orderBy(F.xxhash64("passage")).limit(count)


def _generate_example(rng: random.Random) -> dict[str, str | None]:
    """Generate a value and its context. `kind` is None unless the value is PII in that context."""
    if rng.random() < 0.15:
        kind, templates = None, _NON_PII_TEMPLATES
    else:
        templates_by_kind = rng.choice((_UNAMBIGUOUS_TEMPLATES, _AMBIGUOUS_TEMPLATES))
        kind, templates = rng.choice(list(templates_by_kind.items()))
    value = _fill_template(rng.choice(templates), rng)
    context_type = rng.choice(("announced", "bare", "bare", "other"))
    prefix = suffix = ""
    if context_type == "announced":
        prefix = rng.choice(_PII_PREFIXES[kind or rng.choice(list(_PII_PREFIXES))])
    elif context_type == "other" and kind != "email":
        (prefix, suffix), kind = rng.choice(_NON_PII_CONTEXTS), None
    elif kind and templates_by_kind is _AMBIGUOUS_TEMPLATES:
        kind = None
    return {"lead": prefix, "value": value, "trail": suffix, "kind": kind}


def _fill_template(template: str, rng: random.Random) -> str:
    alphabets = {
        "#": string.digits,
        "?": string.ascii_lowercase,
        "~": "0123456789abcdef",
    }
    value = "".join(rng.choice(alphabets.get(char, char)) for char in template)
    if "%%" not in value:
        return value
    is_valid = _passes_luhn if value[0].isdigit() else _passes_mod_97
    return next(
        filter(
            is_valid, (value.replace("%%", f"{digits:02d}") for digits in range(2, 100))
        )
    )


def _passes_luhn(value: str) -> bool:
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _passes_mod_97(value: str) -> bool:
    rotated = (value[4:] + value[:4]).replace(" ", "")
    return int("".join(str(int(char, 36)) for char in rotated)) % 97 == 1
