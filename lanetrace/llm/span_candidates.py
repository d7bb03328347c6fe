"""Candidate PII span detection and feature extraction, implemented entirely in Spark SQL."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    split,
    when,
)

from lanetrace.functions.literals import text as literal
from lanetrace.llm.documents import evaluate_once

KINDS = tuple(
    "email ip card phone national_id iban birth_date secret name address".split()
)

CONTEXT_CHARS = 32

_MATCHES_SCHEMA = "array<struct<value: string, gap: string, next_gap: string>>"
_LUHN_DOUBLED_DIGITS = "array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)"
_PASSES_LUHN = (
    "length(digits) BETWEEN 13 AND 19 AND aggregate(transform(split(reverse(digits), ''),"
    f" (digit, at) -> IF(at % 2 = 0, int(digit), {_LUHN_DOUBLED_DIGITS}[int(digit)])),"
    " 0, (total, part) -> total + part) % 10 = 0"
)
_HAS_VALID_OCTETS = (
    "forall(split(value, '[.]'), part -> (try_cast(part AS int) <= 255) IS TRUE)"
)


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex whose leftmost, non-overlapping matches are candidates of one ``kind``.

    ``sign`` names a prefilter that every match satisfies, so texts that fail it are skipped. If
    ``check`` is set, matches that pass it are treated as definite PII and the rest are dropped.
    Otherwise the matches are left to the classifier.
    """

    kind: str
    sign: str
    pattern: str
    check: str | None = None


_PREFILTERS = {
    "at": "contains(text, '@')",
    "digit": "text RLIKE '[0-9]'",
    "colon": "contains(text, ':')",
    "assignment": "contains(text, ':') OR contains(text, '=')",
    "dot": r"text RLIKE '[ \\[(](?:dot|DOT)[ \\])]|[\\[(](?:at|AT)[\\])]'",
    "any": "true",
}

# Possessive quantifiers and lookbehinds keep matching linear and stack depth bounded on any input.
_BRACKETED_AT = r" ?[\[(](?:at|AT)[\])] ?"
_AT = f"(?:{_BRACKETED_AT}| (?:at|AT) )"
_DOT = r"(?: ?[\[(](?:dot|DOT)[\])] ?| (?:dot|DOT) )"
_CAPITALISED_WORD = r"\p{Lu}\p{Ll}++"
_NAME_PREFIX = r"(?:\b(?:Mr|Mrs|Ms|Dr|Prof|Mme|Herr|Frau|Dear)[.]?|[Nn]ame(?::| is)) "
_STREET_SUFFIX = "Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd"
GENERATORS = (
    CandidateGenerator(
        "email",
        "at",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    CandidateGenerator(
        "ip",
        "digit",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _HAS_VALID_OCTETS,
    ),
    CandidateGenerator("card", "digit", r"[0-9](?:[ -]?[0-9])++", _PASSES_LUHN),
    CandidateGenerator(
        "phone", "digit", r"\+[0-9][ ().0-9-]+[0-9]", "length(digits) BETWEEN 9 AND 15"
    ),
    CandidateGenerator(
        "email", "dot", rf"(?<![\w.+-])[\w.+-]++{_AT}[\w.-]++(?:{_DOT}[\w-]++)++"
    ),
    CandidateGenerator(
        "email", "dot", rf"(?<![\w.+-])[\w.+-]++{_BRACKETED_AT}[\w-]++(?:\.[\w-]++)++"
    ),
    CandidateGenerator(
        "ip", "colon", r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}+\p{XDigit}{1,4}+(?!\w)"
    ),
    CandidateGenerator(
        "card", "digit", r"(?<![0-9])[0-9]{4}(?:[ .-]?[0-9]{4}){3}(?![0-9])"
    ),
    CandidateGenerator(
        "phone",
        "digit",
        r"(?<![0-9])[+(]?[0-9]{1,12}+(?:[ ()./-]{1,2}[0-9]{2,8}+){1,5}+",
    ),
    CandidateGenerator("phone", "digit", r"(?<![0-9])[0-9]{7,12}+(?![0-9])"),
    CandidateGenerator(
        "national_id", "digit", r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "iban", "digit", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[0-9]{1,3})?+"
    ),
    CandidateGenerator(
        "birth_date", "digit", r"(?<![0-9])[0-9]{1,4}+[./-][0-9]{1,2}+[./-][0-9]{2,4}+"
    ),
    CandidateGenerator(
        "secret",
        "any",
        r"(?<![\w-])(?=[\w-]{16})(?=[A-Z]{16}|[A-Za-z_-]*+[0-9])[\w-]++",
    ),
    CandidateGenerator(
        "secret", "assignment", r"""(?<=[=:]|[=:][ "']|[=:] ["'])[^\s"'=:/,;]{6,}+"""
    ),
    CandidateGenerator(
        "name",
        "any",
        rf"\p{{Lu}}(?<={_NAME_PREFIX}.)\p{{Ll}}++(?:[ -]{_CAPITALISED_WORD}){{0,2}}+",
    ),
    CandidateGenerator(
        "address",
        "digit",
        rf"(?<![0-9])[0-9]{{1,5}}+ (?:{_CAPITALISED_WORD} ){{1,3}}(?:{_STREET_SUFFIX})\b",
    ),
    CandidateGenerator(
        "address",
        "digit",
        rf"(?<![0-9])[0-9]{{1,4}}+,? (?:rue|avenue) (?:de )?{_CAPITALISED_WORD}",
    ),
    CandidateGenerator(
        "address",
        "digit",
        rf"{_CAPITALISED_WORD}(?<=straße|strasse|weg|platz) [0-9]{{1,4}}+",
    ),
    CandidateGenerator(
        "address",
        "digit",
        rf"(?:Calle|Avenida) (?:de )?{_CAPITALISED_WORD},? [0-9]{{1,4}}+",
    ),
)

# Context keywords that indicate each PII kind, followed by those for non-PII numbers and codes.
_CUES = {
    "email": "e?mail|contact|write|reach",
    "ip": "ip|host|server|client|address",
    "card": "card|visa|mastercard|amex|pay",
    "phone": "(?:tele)?phone|tel|call|dial|ring|mobile|cell|fax|contact|(?:my|his|her|our) number",
    "national_id": "ssn|social security|tax id|passport",
    "iban": "iban|account|bank|transfer",
    "birth_date": "born|birth(?:day|date)?|dob",
    "secret": "pass(?:word|wd|phrase)|pwd|secret|token|(?:api)?key|bearer",
    "name": "mrs?|ms|dr|prof|mme|herr|frau|(?:my|his|her|full|first|last) name",
    "address": "live[sd]?|address|ship|deliver|home",
}
_NON_PII_CUES = (
    "order|invoice|isbn|version|serial|commit|checksum|sha|price|total|tracking|part|ref"
    "|file|product|brand|top"
)

# Generic addressees in salutations, which are not personal names.
_GENERIC_ADDRESSEE = (
    r"^(?:Customers?|Readers?|Friends?|Colleagues?|Sirs?|Madam|Team|All)\b"
)

# Prefixes of common access key formats.
_KEY_PREFIX = "^(?:AKIA|ASIA|AIza|gh[pousr]_|sk[-_]|xox[abp]-)"


def _found(column: str, pattern: str) -> str:
    return f"{column} RLIKE {literal(pattern)}"


def _share(pattern: str) -> str:
    return f"regexp_count(value, {literal(pattern)}) / length(value)"


def _words_since(cue: str) -> str:
    """Build SQL that counts the words between the last whole-word ``cue`` and the value.

    The expression evaluates to ``CONTEXT_CHARS`` if the cue is absent.
    """
    pattern = rf"(?is)^.*(?<!\p{{L}})(?:{cue})(?!\p{{L}})"
    text_after_cue = f"regexp_replace(before, {literal(pattern)}, '')"
    word_count = f"regexp_count({text_after_cue}, {literal(r'\p{L}+')})"
    return f"IF({_found('before', pattern)}, {word_count}, {CONTEXT_CHARS})"


_KIND_CUE_DISTANCE_CASES = " ".join(
    f"WHEN '{kind}' THEN {_words_since(cue)}" for kind, cue in _CUES.items()
)

FEATURES = {
    **{f"is_{kind}": f"kind = '{kind}'" for kind in KINDS},
    "n_chars": "length(value)",
    "n_digits": "length(digits)",
    "n_groups": "regexp_count(value, '[A-Za-z0-9]+')",
    "digit_share": "length(digits) / length(value)",
    "upper_share": _share("[A-Z]"),
    "hex_share": _share(r"\p{XDigit}"),
    "passes_luhn": _PASSES_LUHN,
    "has_brackets": _found("value", r"[\[(]"),
    "has_key_prefix": _found("value", _KEY_PREFIX),
    "is_phone_shaped": _found(
        "value", r"^\(?\d{3}(?:\) ?|[.-])\d{3}[.-]\d{4}$|^[0+]\d+[ /]"
    ),
    "is_id_shaped": _found("value", r"^\d{3}-\d{2}-\d{4}$"),
    "ends_in_domain": _found("value", r"\b(?:com|org|net|edu|gov|io|uk|de|fr|es)$"),
    "names_nobody": _found("value", _GENERIC_ADDRESSEE),
    "is_plain_word": _found("value", r"^\p{L}\p{Ll}+[.!?]?$"),
    "words_since_cue": f"CASE kind {_KIND_CUE_DISTANCE_CASES} END",
    "words_since_harmless_cue": _words_since(_NON_PII_CUES),
    "is_assigned": _found("before", r"""[=:] ?["']?$"""),
    "is_embedded": _found("before", r"\w[.-]?$")
    + " OR "
    + _found("after", r"^[.@-]?\w"),
}


def find_candidate_spans(texts: DataFrame) -> DataFrame:
    """Return the candidate spans in each ``text``, with their ``row_key`` and ``FEATURES``.

    ``start`` and the exclusive ``end`` are zero-based code point offsets. Candidates from different
    generators may overlap. Offsets are computed by splitting the text on the pattern to get the
    gaps between matches, then taking a running sum of gap and match lengths.
    """
    prefilter_exprs = [
        f"({condition}) AS has_{name}" for name, condition in _PREFILTERS.items()
    ]
    match_arrays = array(*map(_find_matches, GENERATORS))
    matches = (
        texts.selectExpr("row_key", "text", *prefilter_exprs)
        .select("row_key", posexplode(match_arrays).alias("generator", "matches"))
        .select("row_key", "generator", posexplode("matches").alias("ordinal", "match"))
        .where("match.value IS NOT NULL")
        .selectExpr(
            "row_key",
            "generator",
            "ordinal",
            "match.value",
            "length(match.gap) + length(match.value) AS advance",
            f"right(match.gap, {CONTEXT_CHARS}) AS gap",
            f"left(match.next_gap, {CONTEXT_CHARS}) AS after",
        )
        .distinct()
        .repartition("row_key")
    )
    kinds = ", ".join(f"'{generator.kind}'" for generator in GENERATORS)
    checks = {
        idx: generator.check
        for idx, generator in enumerate(GENERATORS)
        if generator.check
    }
    check_cases = " ".join(f"WHEN {idx} THEN {check}" for idx, check in checks.items())
    window = "OVER (PARTITION BY row_key, generator ORDER BY ordinal)"
    lag_exprs = ", ".join(
        f"lag(concat(gap, value), {offset}) {window}" for offset in (3, 2, 1)
    )
    candidates = matches.selectExpr(
        "*",
        f"right(concat_ws('', {lag_exprs}, gap), {CONTEXT_CHARS}) AS before",
        f"array({kinds})[generator] AS kind",
        f"sum(advance) {window} AS end",
        "regexp_replace(value, '[^0-9]+', '') AS digits",
    )
    return candidates.where(f"CASE generator {check_cases} ELSE true END").selectExpr(
        "row_key",
        "kind",
        "end - length(value) AS start",
        "end",
        f"generator IN {tuple(checks)} AS is_certain",
        *(f"double({feature}) AS {name}" for name, feature in FEATURES.items()),
    )


def _find_matches(generator: CandidateGenerator) -> Column:
    """Build an array of matches with their surrounding gaps, or null if there are no matches.

    The array ends with an extra entry whose value is null.
    """

    def with_gaps(values):
        def zip_with_gaps(gaps):
            next_gaps = F.slice(gaps, 2, size(gaps))
            return arrays_zip(values, gaps, next_gaps).cast(_MATCHES_SCHEMA)

        return when(
            size(values) > 0,
            evaluate_once(split("text", generator.pattern), zip_with_gaps),
        )

    values = regexp_extract_all("text", lit(generator.pattern), 0)
    return when(col(f"has_{generator.sign}"), evaluate_once(values, with_gaps))
