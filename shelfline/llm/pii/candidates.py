"""Generate candidate PII spans with high recall, and extract format and context features.

Regex quantifiers are possessive or bounded, and a match is attempted only at the start of a run of matching
characters. This keeps matching linear in the text length and avoids stack overflows.
"""

from dataclasses import dataclass
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    expr,
    get,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from shelfline.llm.spans import let, running

BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "iban", "ssn"]

_CONTEXT_CHARS = 32


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex rule that produces a candidate for each match of ``pattern``.

    ``clue`` is a prefilter regex that occurs in every match, so texts without it are skipped. A match whose ``c.value``
    satisfies the SQL predicate ``certain`` is a *base* span, which is accepted without the model.
    """

    kind: str
    clue: str
    pattern: str
    certain: str = "false"


_DIGITS = "regexp_replace(c.value, '[^0-9]', '')"
_PASSES_LUHN = (
    f"aggregate(transform(split(reverse({_DIGITS}), ''), (digit, i) -> int(digit) * (1 + i % 2)),"
    " 0, (total, term) -> total + term % 10 + int(term > 9)) % 10 = 0"
)
_HAS_VALID_OCTETS = "forall(split(c.value, '[.]'), part -> part RLIKE '^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9]?)$')"

_EMAIL_LOCAL_CHAR = r"[\p{L}\p{N}._%+-]"
_DOMAIN_LABEL = r"[\p{L}\p{N}-]{1,63}+"

GENERATORS = [
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    CandidateGenerator(
        "ip",
        r"\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _HAS_VALID_OCTETS,
    ),
    CandidateGenerator(
        "card",
        "[0-9]",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        f"length({_DIGITS}) <= 19 AND {_PASSES_LUHN}",
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        f"length({_DIGITS}) >= 9 AND length({_DIGITS}) <= 15",
    ),
    # Email addresses that are non-ASCII or obfuscated as "name [at] host [dot] org".
    CandidateGenerator(
        "email",
        r"@|[\[(][Aa][Tt][\])]",
        rf"(?i)(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}{{1,64}}+ ?(?:@|[\[(]at[\])]) ?{_DOMAIN_LABEL}(?:(?:\.| ?[\[(]dot[\])] ?){_DOMAIN_LABEL})++",
    ),
    CandidateGenerator(
        "ip",
        ":[0-9A-Fa-f]",
        r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{0,4}+:){2,7}+[0-9A-Fa-f]{1,4}+",
    ),
    # Card numbers that are mistyped, dot-separated or adjacent to other numbers.
    CandidateGenerator(
        "card",
        "[0-9][0-9]",
        r"(?<![0-9])(?:[0-9]{13,19}+|[0-9]{4}([ .-])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5}))(?![0-9])",
    ),
    # Phone numbers in national formats or adjacent to other numbers.
    CandidateGenerator(
        "phone",
        "[0-9][0-9]",
        r"(?<![0-9])(?:0[0-9](?:[ .][0-9]{2}){4}"
        r"|(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,5}\)|[0-9]{2,5})[ ./-]?[0-9]{3,4}[ .-]?[0-9]{3,4})(?![0-9])",
    ),
    CandidateGenerator(
        "iban",
        "[0-9][0-9]",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4})(?: ?[0-9]{4}){2,6}+(?: ?[0-9]{1,3})?+",
    ),
    CandidateGenerator(
        "ssn", "-[0-9]", r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])"
    ),
]

# Every generator's prefilter requires one of these characters, so most prose is ruled out in a single pass.
_PREFILTER_PATTERN = r"[0-9@:\[(]"

# Context keywords that precede PII or non-PII numbers, in English, German, French and Spanish.
_PII_KEYWORDS = (
    "e-?mail|contact|write|courriel|correo|ip|host|client|login|card|visa|mastercard|amex|karte|carte|tarjeta"
    "|phone|tel|call|mobile|fax|telefon|téléphone|teléfono|iban|account|konto|compte|cuenta|ssn|security"
)
_NON_PII_KEYWORDS = (
    "order|invoice|tracking|serial|isbn|ean|sku|part|ref|version|release|build|section|timestamp|total|id"
    "|bestellung|rechnung|commande|facture|pedido|factura"
)


def _preceded_by_keyword(keywords: str) -> str:
    return rf"lower(c.before) RLIKE r'(?<!\p{{L}})(?:{keywords})(?:\P{{L}}+\p{{L}}+){{0,2}}\P{{L}}*\z'"


FEATURES = [
    *(f"c.kind = '{kind}'" for kind in KINDS),
    "c.generator",
    "length(c.value)",
    *(
        f"regexp_count(c.value, r'{pattern}')"
        for pattern in ("[0-9]", "[0-9]+", r"\p{L}", " ", "-", "[.]", ":", "::", "[(]")
    ),
    "length(regexp_extract(c.value, '[0-9]+', 0))",
    "length(regexp_extract(reverse(c.value), '[0-9]+', 0))",
    "startswith(c.value, '+')",
    "startswith(c.value, '0')",
    r"lower(c.value) RLIKE r'(?:com|org|net|edu|gov|\P{L}[a-z]{2})\z'",
    "c.value RLIKE '^(?:(?:19|20)[0-9]{2}(?:[ -]++|$))++$'",
    "c.is_base",
    _preceded_by_keyword(_PII_KEYWORDS),
    _preceded_by_keyword(_NON_PII_KEYWORDS),
    r"c.before RLIKE r'(?:[\p{L}\p{N}_/]|[0-9][.,-])\z' OR c.after RLIKE r'^(?:[\p{L}\p{N}_]|[.,-][0-9])'",
    r"c.before RLIKE r'[A-Z]{2}[0-9]{2} \z'",
    r"c.before RLIKE r'[0-9] \z'",
    "c.after RLIKE '^ [0-9]'",
    r"c.after RLIKE r'^ ?(?:[€£]|(?:EUR|USD|km|kg|ms|bytes|people)\b)'",
]


def candidates(text: Column) -> Column:
    """Return all candidates as structs with ``kind``, ``start`` and ``end`` (in code points), ``value`` and context."""
    matches = concat(
        *(
            _find_matches(text, generator_id, generator)
            for generator_id, generator in enumerate(GENERATORS)
        )
    )
    return when(text.rlike(_PREFILTER_PATTERN), matches).otherwise(array())


def extract_features(column: str) -> Column:
    """Map each candidate in ``column`` to a struct of ``kind``, ``start``, ``end``, ``is_base`` and ``features``."""
    when_clauses = " ".join(
        f"WHEN {generator_id} THEN {generator.certain}"
        for generator_id, generator in enumerate(GENERATORS)
    )
    fields = "c.generator, c.kind, c.start, c.end, c.value, c.before, c.after"
    with_base_flag = f"transform({column}, c -> struct({fields}, CASE c.generator {when_clauses} END AS is_base))"
    features = ", ".join(f"double({feature})" for feature in FEATURES)
    result = f"struct(c.kind, c.start, c.end, c.is_base, array({features}) AS features)"
    return expr(f"transform({with_base_flag}, c -> {result})")


def _find_matches(
    text: Column, generator_id: int, generator: CandidateGenerator
) -> Column:
    """Return the generator's matches with their offsets and context.

    Spark does not return match offsets, so they are computed as a cumulative sum of match and gap lengths.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            values, lambda value, i: length(get(gaps, i)) + length(value)
        )
        return transform(
            running(segment_lengths, add),
            lambda end, i: struct(
                lit(generator_id).alias("generator"),
                lit(generator.kind).alias("kind"),
                (end - length(get(values, i))).alias("start"),
                end.alias("end"),
                get(values, i).alias("value"),
                right(get(gaps, i), lit(_CONTEXT_CHARS)).alias("before"),
                left(get(gaps, i + 1), lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    def build_spans_if_matched(values: Column) -> Column:
        return when(
            size(values) > 0,
            let(split(text, generator.pattern), lambda gaps: build_spans(values, gaps)),
        )

    spans = let(
        regexp_extract_all(text, lit(generator.pattern), 0), build_spans_if_matched
    )
    return coalesce(when(text.rlike(generator.clue), spans), array())
