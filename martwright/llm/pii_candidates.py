"""High-recall regexes that generate candidate PII spans, and feature extraction for them.

The patterns use possessive quantifiers and lookbehind anchors wherever that does not affect the
matches. Otherwise, Java's regex engine takes quadratic time on long words and overflows the stack
on long numbers.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.llm.spans import find_matches
from martwright.llm.tables import let

BASE_KINDS = ("email", "ip", "card", "phone")

# Context keywords that typically precede each kind of PII.
_CONTEXT_PATTERNS = {
    "email": "mail|contact|write|reach",
    "ip": r"\bip|address|host|client|logged",
    "card": r"card|visa|amex|\bcc\b|paid|payment",
    "phone": r"phone|\btel|call|mobile|cell|fax|contact|reach",
    "ssn": r"ssn|social security|taxpayer",
    "iban": "iban|account|bank|transfer",
    "birth_date": r"birth|born|\bdob\b",
}
KINDS = tuple(_CONTEXT_PATTERNS)
# Leading keywords and trailing units that suggest a number is not PII.
_NON_PII_CONTEXT_PATTERN = (
    r"\b(?:order|invoice|version|build|isbn|sku|serial|ticket|tracking|total|id)\b"
)
_UNIT_PATTERN = r"^ ?(?:%(?!%)|(?:usd|eur|kg|km|ms|bytes|units|items)\b)"
_CONTEXT_CHARS = 32


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda value: F.length(_digits(value)).between(min_digits, max_digits)


def _regex_validator(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


def _is_ipv4(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(F.split(F.reverse(_digits(value)), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return _digit_count_validator(13, 19)(value) & (checksum % 10 == 0)


def _is_iban(value: Column) -> Column:
    """Validate the IBAN mod-97 checksum.

    With the first four characters moved to the end and A-Z read as 10-35, the remainder must be 1.
    """

    def mod_97_step(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    rotated = F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4)))
    return (
        F.aggregate(F.split(F.translate(rotated, " ", ""), ""), F.lit(0), mod_97_step)
        == 1
    )


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex and format validator that generate candidates for one kind of PII.

    Well-formed matches from a `base` generator are always accepted. `needs` is a prefilter for a
    character that every match contains, so texts without it are skipped.
    """

    kind: str
    pattern: str
    well_formed: Callable[[Column], Column]
    base: bool = False
    needs: str = "[0-9]"


_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_DOMAIN_LABEL = "[A-Za-z0-9-]++"

GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART_CHAR})){_LOCAL_PART_CHAR}++@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++",
        _regex_validator("@"),
        base=True,
        needs="@",
    ),
    CandidateGenerator(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4, base=True
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", _is_card, base=True),
    CandidateGenerator(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", _digit_count_validator(9, 15), base=True
    ),
    CandidateGenerator(
        "email",
        rf"(?<!{_LOCAL_PART_CHAR}){_LOCAL_PART_CHAR}++(?i: ?[\[(]at[\])] ?| at | @ ){_DOMAIN_LABEL}"
        rf"(?:(?i: ?[\[(]dot[\])] ?| dot |\.){_DOMAIN_LABEL})++",
        _regex_validator(r"(?i)[\[(@]| dot "),
        needs="[aA@]",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])[0-9A-Fa-f]{0,4}+(?::[0-9A-Fa-f]{0,4}+){2,7}+(?![\w:])",
        _regex_validator(r"^(?:\w+:){7}\w+$|^(?=.*[0-9])\w{4}(?::\w+)*::(?:\w+:)*\w+$"),
        needs=":",
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?<![0-9]{2})[0-9]{3}(?:(?:[ .-][0-9]{4}){3}|[0-9]{9,15})(?![0-9])",
        _is_card,
    ),
    CandidateGenerator(
        "phone",
        r"(?=[+(0-9])(?<![0-9])(?:\+[0-9]{1,3} )?(?:\([0-9]{2,5}\)|[0-9]{2,5})"
        r"[ ./-][0-9]{3,4}[ .-][0-9]{4}(?![0-9])",
        _regex_validator(r"^[+(]|^[0-9]{3}([.-])[0-9]{3}\1"),
    ),
    CandidateGenerator(
        "ssn",
        r"[0-9](?<![0-9]{2})[0-9]{2}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])",
        _regex_validator(r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)"),
    ),
    CandidateGenerator(
        "iban", r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?", _is_iban
    ),
    CandidateGenerator(
        "birth_date",
        r"[0-9](?<![0-9]{2})(?:[0-9]{3}-[0-9]{2}-[0-9]{2}|[0-9]?[./][0-9]{1,2}[./][0-9]{4})",
        _regex_validator(r"(?:19|20)[0-9]{2}"),
    ),
)


def generate_candidates(text: Column) -> Column:
    """Return all candidates as structs of `start`, `end`, `kind`, `base` and integer `features`."""

    def tag_and_flatten(by_generator: Column) -> Column:
        return F.concat(
            *[_tag_matches(by_generator[i], i) for i in range(len(GENERATORS))]
        )

    def search(hits: Column) -> Column:
        searches = [
            (F.when(hits[prefilters.index(g.needs)], text), g.pattern)
            for g in GENERATORS
        ]
        return find_matches(searches, _CONTEXT_CHARS)

    prefilters = sorted({generator.needs for generator in GENERATORS})
    matches = let(F.array(*map(text.rlike, prefilters)), search)
    return F.transform(let(matches, tag_and_flatten), _featurize_candidate)


def _tag_matches(matches: Column, generator_index: int) -> Column:
    """Tag one generator's matches with its metadata and its format and context checks."""
    generator = GENERATORS[generator_index]
    return F.transform(
        matches,
        lambda match: F.struct(
            match.alias("match"),
            F.lit(generator_index).alias("origin"),
            F.lit(generator.kind).alias("kind"),
            F.lit(generator.base).alias("base"),
            generator.well_formed(match.value).alias("well_formed"),
            F.lower(match.before)
            .rlike(_CONTEXT_PATTERNS[generator.kind])
            .alias("announced"),
        ),
    )


def _featurize_candidate(proposal: Column) -> Column:
    match = proposal.match
    value = match.value
    before = F.lower(match.before)
    after = F.lower(match.after)
    flags = F.array(
        proposal.well_formed,
        proposal.announced,
        before.rlike(_NON_PII_CONTEXT_PATTERN),
        after.rlike(_UNIT_PATTERN),
        before.rlike(r"(?:\w|[0-9][ ./:-])\z"),
        after.rlike(r"^(?:\w|[./:-][0-9])"),
        after.rlike("^ [0-9]{1,4}(?![0-9])"),
        *[proposal.origin == i for i in range(len(GENERATORS))],
    )
    sizes = F.array(
        F.length(value), F.length(_digits(value)), F.regexp_count(value, F.lit(r"\w+"))
    )
    return F.struct(
        match.start.alias("start"),
        (match.start + F.length(value)).alias("end"),
        proposal.kind.alias("kind"),
        (proposal.base & proposal.well_formed).alias("base"),
        F.concat(flags.cast("array<int>"), sizes).alias("features"),
    )
