"""PII detection rules: base formats, candidate patterns, and labeling functions."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    conv,
    length,
    lit,
    regexp_replace,
    split,
    struct,
    transform,
    translate,
)

Test = Callable[[Column], Column]

# Common given names in English, German, French and Spanish.
GIVEN_NAMES = """
    Alice Ana Andrea Andrew Anna Anne Antonio Barbara Bob Camille Carlos Carmen Charles Claire
    Daniel David Elena Elizabeth Emily Emma Francisco George Hans Isabel James Jane Javier Jean
    Jennifer Jessica John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lisa Louis Lucía
    Luis Lukas Manuel Maria María Marie Mark Martin Mary Michael Michel Monika Nicolas Olivia
    Patricia Paul Pedro Peter Petra Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas
    Ursula William Wolfgang
""".split()
# Common family names in the same languages.
FAMILY_NAMES = """
    Anderson Becker Bernard Brown Clark Davis Doe Dubois Durand Fernández Fischer Garcia García
    González Harris Hoffmann Jackson Johnson Jones Laurent Lee Lefebvre López Martin Martínez Meyer
    Miller Moore Moreau Müller Pérez Petit Robinson Rodríguez Sánchez Schmidt Schneider Schulz Smith
    Taylor Thompson Wagner Walker Weber White Williams Wilson
""".split()
# Capitalised words that indicate an organisation, a place or a document rather than a person.
NON_NAME_WORDS = """
    Agreement Airport Avenue Bank Church City College Commons Company Corporation County Foundation
    Hospital Inc Institute License Ltd Museum Park Policy Public River Road School Software Street
    The University
""".split()
# Street suffixes.
STREET_WORDS = (
    "Street St Avenue Ave Road Rd Boulevard Blvd Lane Ln Drive Court Place Way".split()
)
# Access key prefixes of well-known services.
KEY_PREFIXES = (
    "AKIA ASIA AIza ghp_ gho_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp- eyJ".split()
)
# Context keywords that typically precede each PII type.
CUE_WORDS = {
    "secret": "token|secret|password|passwd|api.?key|access.?key|private.?key|credentials?|bearer",
    "local_phone": "phone|tel|telephone|telefon|téléphone|teléfono|mobile|fax|call|reach",
    "national_id": "ssn|social security|tax id|national id|passport",
    "iban": "iban|account|konto|compte|cuenta|transfer",
    "spelled_email": "e-?mail|mail|contact|write|reach",
    "address": "address|lives?|living|resides?|ship|deliver|located",
    "person": "mr|mrs|ms|dr|prof|herr|frau|mme|sr|sra|name|dear|signed|contact|patient",
}
# Context keywords that typically precede a non-PII identifier.
NON_PII_CUE_WORDS = (
    r"sha\d*|md5|hash|checksum|digest|commit|version|isbn|order|invoice|serial|ticket"
)


class PiiFormat(NamedTuple):
    """A PII type with its search regex and strict-format validator.

    ``hint`` names a prefilter. Texts that fail it cannot contain a match and are skipped.
    """

    kind: str
    pattern: str
    is_strict: Test
    hint: str = ""


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(14, 19) & call_function(
        "luhn_check", _extract_digits(value)
    )


def _is_iban(value: Column) -> Column:
    """Validate the ISO 13616 checksum: with the first four characters moved last, mod 97 is 1."""
    rearranged = regexp_replace(translate(value, " ", ""), "^(.{4})(.*)$", "$2$1")
    numbers = transform(split(rearranged, ""), lambda char: conv(char, 36, 10))
    digits = split(array_join(numbers, ""), "")
    remainder = aggregate(
        digits, lit(0), lambda acc, digit: (acc * 10 + digit.cast("int")) % 97
    )
    return remainder == 1


def _make_regex_validator(pattern: str) -> Test:
    return lambda value: value.rlike(f"^(?:{pattern})$")


_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_DOMAIN_LABEL = "[A-Za-z0-9-]++"
_CAPITALISED_WORD = r"\p{Lu}\p{Ll}++"
_EMAIL = rf"(?:\G|(?<!{_LOCAL_PART_CHAR})){_LOCAL_PART_CHAR}++@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++"
_DOTTED_QUAD = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_IBAN = r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b"
_PLACEHOLDER = r"(?i)(\w)\1{9}|x{4}|your_"
_KNOWN_KEY_PREFIX = f"^({'|'.join(KEY_PREFIXES)})"

# Strict matches count as PII without voting. Quantifiers are possessive and matches begin only at
# the start of a run, to avoid excessive backtracking and stack growth on very long runs.
BASE_FORMATS = [
    PiiFormat("email", _EMAIL, _make_regex_validator(".*"), "@"),
    PiiFormat(
        "ip",
        _DOTTED_QUAD,
        _make_regex_validator(rf"{_OCTET}(?:\.{_OCTET}){{3}}"),
        "digit",
    ),
    PiiFormat("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number, "digit"),
    PiiFormat(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _make_regex_validator("(?:[^0-9]*+[0-9]){10,15}"),
        "+",
    ),
]

# Matches of these formats are only candidates and still need to be classified.
CANDIDATE_FORMATS = [
    PiiFormat(
        "secret",
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[\w+/-]{16,}+=*+",
        _make_regex_validator(
            r"[0-9a-f]{32,}|(?=.*[a-z])(?=.*[A-Z])[\w+/=-]{24,}|[A-Z0-9]{20}"
        ),
        "digit",
    ),
    PiiFormat(
        "local_phone",
        r"(?<![\w+(.-])(?<![0-9)] )(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{4}"
        r"(?![ .-]?[0-9])",
        _make_regex_validator(
            r"\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}|[2-9][0-9]{2}([.-])[0-9]{3}\1[0-9]{4}"
        ),
        "digit",
    ),
    PiiFormat(
        "national_id",
        r"(?<![\w-])[0-9]{3}-?[0-9]{2}-?[0-9]{4}(?![\w-])",
        _make_regex_validator("(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"),
        "digit",
    ),
    PiiFormat("iban", _IBAN, _is_iban, "digit"),
    PiiFormat(
        "spelled_email",
        rf"(?<!{_LOCAL_PART_CHAR}){_LOCAL_PART_CHAR}++ ?[(\[]at[)\]] ?{_DOMAIN_LABEL}"
        rf"(?:(?: ?[(\[]dot[)\]] ?|\.){_DOMAIN_LABEL})++",
        _make_regex_validator(r".*\W[a-z]{2,6}"),
        "bracket",
    ),
    PiiFormat(
        "address",
        rf"\b[0-9]{{1,5}}(?: {_CAPITALISED_WORD}){{2,4}}",
        _make_regex_validator(rf"[1-9][0-9]*(?: \S+)+ (?:{'|'.join(STREET_WORDS)})"),
        "digit",
    ),
    PiiFormat(
        "person",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?= \p{{Lu}})(?<!\b(?i:{CUE_WORDS['person']}))"
        rf"(?: \p{{Lu}}\.)?(?: {_CAPITALISED_WORD}){{1,2}}",
        _make_regex_validator(r".* \p{Lu}\. .*"),
    ),
]


class LabelingFunction(NamedTuple):
    """A rule that votes PII (1) or non-PII (-1) when ``fires`` is true, and otherwise abstains."""

    name: str
    vote: int
    fires: Callable[[PiiFormat, Column], Column]


def evaluate_hints(text: Column) -> Column:
    """Return a struct of the cheap prefilter checks referenced by ``PiiFormat.hint``."""
    return struct(
        text.contains("@").alias("@"),
        text.contains("+").alias("+"),
        text.rlike("[0-9]").alias("digit"),
        (text.contains("(") | text.contains("[")).alias("bracket"),
    )


def _has_word(words: list[str]) -> Callable[[PiiFormat, Column], Column]:
    pattern = rf"(?:^| )(?:{'|'.join(words)})(?: |$)"
    return lambda fmt, span: (
        span.value.rlike(pattern) if fmt.kind == "person" else lit(False)
    )


def _follows_keyword(span: Column, words: str) -> Column:
    """Check whether a keyword precedes the span on its line, at most two short words away."""
    gap_pattern = r"(?:[^\p{L}\n]++\p{L}{1,6}){0,2}[^\p{L}\n]*+"
    return span.before.rlike(rf"(?iu)(?<!\p{{L}})(?:{words}){gap_pattern}\z")


LABELERS = [
    LabelingFunction(
        "regex: strict form", 1, lambda fmt, span: fmt.is_strict(span.value)
    ),
    LabelingFunction(
        "regex: placeholder", -1, lambda _, span: span.value.rlike(_PLACEHOLDER)
    ),
    LabelingFunction("gazetteer: given name", 1, _has_word(GIVEN_NAMES)),
    LabelingFunction("gazetteer: family name", 1, _has_word(FAMILY_NAMES)),
    LabelingFunction("gazetteer: not a name", -1, _has_word(NON_NAME_WORDS)),
    LabelingFunction(
        "gazetteer: key prefix", 1, lambda _, span: span.value.rlike(_KNOWN_KEY_PREFIX)
    ),
    LabelingFunction(
        "context: announced",
        1,
        lambda fmt, span: _follows_keyword(span, CUE_WORDS[fmt.kind]),
    ),
    LabelingFunction(
        "context: harmless",
        -1,
        lambda _, span: _follows_keyword(span, NON_PII_CUE_WORDS),
    ),
]

# Classifier features in addition to the PII type and the labeling function votes.
SPAN_FEATURES: dict[str, Test] = {
    "assigned": lambda span: span.before.rlike(r"""[:=] ?["']?\z"""),
    "quoted": lambda span: span.before.rlike(r"""["']\z"""),
    "opens a sentence": lambda span: span.before.rlike(r"(?:^|[.!?] |\n)\z"),
    "long": lambda span: length(span.value) >= 32,
}
