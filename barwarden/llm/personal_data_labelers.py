"""Candidate patterns and labeling functions for personal data (PII), defined as regular expressions and Spark SQL.

A labeler is an expression over a match's ``kind``, ``value``, ``before`` and ``after``. It returns 1 for PII, -1 for
non-PII, and 0 to abstain. Repeated groups are possessive, so that very long runs cannot overflow the JVM stack.
"""

from collections.abc import Mapping

from barwarden.llm.spans import Pattern, sql_literal

# Gazetteers: frequent names, street types, months and mail providers in English, German, French and Spanish.
_GIVEN_NAMES = """Ahmed Alice Andrea Andreas Anna Antonio Barbara Carlos Carmen Catherine Charles Claire Daniel David
    Elena Elizabeth Emily Emma Fatima Francisco François Hans Isabel Jacques James Jane Javier Jean Jennifer John José
    Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lucía Luis Manuel Maria Marie Mary María Michael Michel Mohammed
    Monika Nathalie Nicolas Patricia Paul Peter Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas
    Ursula William Wolfgang"""
_FAMILY_NAMES = """Anderson Becker Bernard Brown Chen Davis Doe Dubois Dupont Durand Fernández Fischer Garcia García
    González Hernández Hoffmann Johnson Jones Khan Kim Laurent Lee Leroy López Martin Martínez Meyer Miller Moore Moreau
    Müller Nguyen Patel Petit Pérez Rodríguez Schmidt Schneider Schulz Singh Smith Sánchez Taylor Thompson Wagner Wang
    Weber Williams Wilson"""
_STREET_TYPES = "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street St Terrace Way"
_STREET_ENDINGS = "allee gasse platz strasse straße weg"
_MONTHS = "January February March April May June July August September October November December"
_MAIL_PROVIDERS = (
    "aol gmail gmx hotmail icloud orange outlook proton protonmail web yahoo yandex"
)
# The most common IBAN country codes.
_IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR HU IE IT LU NL NO PL PT RO SE"
# Capitalised words that often precede a name but are not part of it.
_NAME_PREFIXES = "Ask Call Contact Dear Dr Frau Hello Herr Hi Madame Miss Monsieur Mr Mrs Ms Prof Señor Señora The"

# Context keywords that indicate each kind of personal data, and keywords that suggest a false positive.
_MAIL_CUES = "e-mail email mail contact write courriel correo"
_PHONE_CUES = "phone telephone tel call mobile cell fax telefon téléphone teléfono"
_IP_CUES = "ip ipv6 address client login visitor"
_CUES = {
    "email": _MAIL_CUES,
    "ip": _IP_CUES,
    "ipv6": _IP_CUES,
    "card": "card visa mastercard amex credit karte carte tarjeta",
    "phone": _PHONE_CUES,
    "name": "name named dear mr mrs ms miss dr prof contact signed regards herr frau madame monsieur señor señora",
    "mailbox": _MAIL_CUES,
    "telephone": _PHONE_CUES,
    "local_phone": _PHONE_CUES,
    "ssn": "ssn social taxpayer",
    "iban": "iban account bank transfer konto compte cuenta",
    "birthdate": "born birth birthday dob geboren naissance nacimiento",
    "address": "address lives live living resides ship deliver",
    "street": "address adresse anschrift lives wohnt wohnhaft",
}
_NEGATIVE_CUES = "version release build order invoice isbn serial sku tracking example sample chapter"
_NON_PERSON_WORDS = "Inc Ltd LLC GmbH Corp Company University License Public Foundation Street Avenue Road City River"

_HAS_DIGIT = "text RLIKE '[0-9]'"
_NAME_WORD = r"\p{Lu}\p{Ll}++"


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _whole_word_regex(words: str) -> str:
    return rf"(?<!\p{{L}}){_any_of(words)}(?!\p{{L}})"


def _rlike(column: str, regex: str) -> str:
    return f"({column} RLIKE {sql_literal(regex)})"


def _case_by_kind(cases: Mapping[str, str], otherwise: str) -> str:
    when_clauses = " ".join(
        f"WHEN '{kind}' THEN {result}" for kind, result in cases.items()
    )
    return f"CASE kind {when_clauses} ELSE {otherwise} END"


# Match a capitalised word followed by another, excluding name prefixes and unknown words before a known given name.
_NAME_START = (
    rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?= \p{{Lu}})(?<!{_any_of(_NAME_PREFIXES)})"
    rf"(?:(?! {_any_of(_GIVEN_NAMES)} \p{{Lu}})|(?<={_any_of(_GIVEN_NAMES)}))"
)
_BASE_PATTERNS = {
    "email": Pattern(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "contains(text, '@')",
    ),
    "ip": Pattern(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _HAS_DIGIT),
    "card": Pattern(r"[0-9](?:[\x20-]?[0-9]){12,}+", _HAS_DIGIT),
    "phone": Pattern(r"\+[0-9][\x20().0-9-]+[0-9]", _HAS_DIGIT),
}
PATTERNS = {
    **_BASE_PATTERNS,
    "name": Pattern(
        rf"{_NAME_START}(?: \p{{Lu}}\.)?(?: (?!{_whole_word_regex(_NAME_PREFIXES)}){_NAME_WORD}){{1,2}}"
    ),
    "mailbox": Pattern(
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        "(contains(text, 'at]') OR contains(text, 'at)'))",
    ),
    "telephone": Pattern(
        r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        _HAS_DIGIT,
    ),
    "local_phone": Pattern(
        r"(?<![0-9])(?:\(0[1-9][0-9]{0,4}\)|0[1-9])(?:[ ./-]?[0-9]){6,10}+(?![0-9])",
        _HAS_DIGIT,
    ),
    "ipv6": Pattern(
        r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}+\p{XDigit}{1,4}+(?![\w:])",
        "contains(text, ':')",
    ),
    "ssn": Pattern(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", _HAS_DIGIT),
    "iban": Pattern(
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?", _HAS_DIGIT
    ),
    "birthdate": Pattern(
        rf"(?<![0-9])(?:[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|[0-9]{{1,2}}(?:[./][0-9]{{1,2}}[./]| {_any_of(_MONTHS)} )"
        r"[0-9]{4})(?![0-9])",
        _HAS_DIGIT,
    ),
    "address": Pattern(rf"(?<![0-9])[0-9]{{1,5}}(?: {_NAME_WORD}){{2,4}}", _HAS_DIGIT),
    "street": Pattern(
        rf"{_NAME_WORD}(?<={_any_of(_STREET_ENDINGS)}) [0-9]++", _HAS_DIGIT
    ),
}
BASE_KINDS = tuple(_BASE_PATTERNS)

_DIGITS = "regexp_replace(value, '[^0-9]', '')"
_LUHN_TERMS = f"transform(split(reverse({_DIGITS}), ''), (digit, i) -> IF(i % 2 = 0, int(digit), int(digit) * 11 DIV 5 % 10))"
_PASSES_LUHN = f"aggregate({_LUHN_TERMS}, 0L, (total, term) -> total + term) % 10 = 0"
_PASSES_MOD_97 = (
    "aggregate(split(replace(substring(value, 5) || left(value, 4), ' '), ''), 0, "
    "(rest, sign) -> (rest * IF(sign > '9', 100, 10) + int(conv(sign, 36, 10))) % 97) = 1"
)
_IS_VALID = {
    "email": "true",
    "ip": "forall(split(value, '[.]'), part -> double(part) <= 255)",
    "card": f"length({_DIGITS}) BETWEEN 16 AND 19 AND {_PASSES_LUHN}",
    "phone": f"length({_DIGITS}) BETWEEN 8 AND 15",
}
IS_BASE = _case_by_kind(_IS_VALID, "false")

_IS_WELL_FORMED = {
    **_IS_VALID,
    "card": f"length({_DIGITS}) <= 19 AND {_PASSES_LUHN}",
    "mailbox": _rlike("value", r"[^A-Za-z][A-Za-z]{2,6}$"),
    "telephone": _rlike(_DIGITS, "^[2-9]..[2-9]"),
    "ipv6": "regexp_count(value, '(?=::)') = int(regexp_count(value, '[^:]+') < 8) AND value RLIKE '[0-9]'",
    "street": _rlike("value", " [1-9][0-9]{0,2}$"),
    "ssn": "NOT " + _rlike("value", "^(000|666|9)|-00-|-0000"),
    "iban": _PASSES_MOD_97,
    "birthdate": _rlike(
        "value", "^(19|20)..-(0[1-9]|1[0-2])-[0-3]|^[0-3]?[0-9][ ./].*(19|20)..$"
    ),
}
_HAS_KNOWN_PREFIX = {
    "card": _rlike("value", "^(4|5[1-5]|3[47]|6011)"),
    "phone": _rlike("value", r"^\+(1|33|34|44|49)"),
    "name": _rlike("value", f"^{_any_of(_GIVEN_NAMES)} "),
    "iban": _rlike("value", f"^{_any_of(_IBAN_COUNTRIES)}"),
}
_HAS_KNOWN_SUFFIX = {
    "email": _rlike("value", rf"(?i)@{_any_of(_MAIL_PROVIDERS)}\."),
    "mailbox": _rlike("value", f"(?i){_whole_word_regex(_MAIL_PROVIDERS)}"),
    "name": _rlike("value", f" {_any_of(_FAMILY_NAMES)}$"),
    "address": _rlike("value", f" {_any_of(_STREET_TYPES)}$"),
    "street": _rlike("value", f"{_any_of(_STREET_ENDINGS)} "),
}
_HAS_NEARBY_CUE = {
    kind: _rlike("lower(before)", rf"{_whole_word_regex(cues)}[^\n]{{0,20}}$")
    for kind, cues in _CUES.items()
}
_HAS_ADJACENT_CUE = {
    kind: _rlike(
        "lower(before)", rf"{_whole_word_regex(cues)}(?: (?:at|by|is|on|to))?[.:]? ++\z"
    )
    for kind, cues in _CUES.items()
}
_LACKS_WORD_BOUNDARY = (
    _rlike("before", r"[\p{L}\p{N}_]\z") + " OR " + _rlike("after", r"^[\p{L}\p{N}_]")
)
_IS_PLACEHOLDER = _rlike("left(value, 80)", r"^(\S+) \1( |$)|^([0-9])(?:\W?\3)++$")
_HAS_NEGATIVE_CUE = _rlike(
    "lower(before)", rf"{_whole_word_regex(_NEGATIVE_CUES)}[^\n]{{0,12}}$"
)
_IS_NON_PERSON = "kind = 'name' AND " + _rlike(
    "value || left(after, 12)", _whole_word_regex(_NON_PERSON_WORDS)
)

LABELERS = {
    "regex_format": _case_by_kind(
        {kind: f"IF({check}, 1, -1)" for kind, check in _IS_WELL_FORMED.items()}, "0"
    ),
    "regex_glued": f"-int({_LACKS_WORD_BOUNDARY})",
    "regex_filler": f"-int({_IS_PLACEHOLDER})",
    "gazetteer_start": f"int({_case_by_kind(_HAS_KNOWN_PREFIX, 'false')})",
    "gazetteer_end": f"int({_case_by_kind(_HAS_KNOWN_SUFFIX, 'false')})",
    "gazetteer_thing": f"-int({_IS_NON_PERSON})",
    # A date is rarely a birthdate without a nearby context keyword.
    "context_cue": f"IF({_case_by_kind(_HAS_NEARBY_CUE, 'false')}, 1, -int(kind = 'birthdate'))",
    "context_introduction": f"int({_case_by_kind(_HAS_ADJACENT_CUE, 'false')})",
    "context_counter_cue": f"-int({_HAS_NEGATIVE_CUE})",
}

# Features used by the span classifier in addition to the labeler votes.
SPAN_FEATURES = {
    "is_short": "length(value) < 10",
    "is_long": "length(value) > 24",
    "has_groups": _rlike("value", "[ -].*[ -]"),
    "opens_sentence": _rlike("before", r"(^|[.!?\n])\s*\z"),
    "follows_label": _rlike("before", r"[:=]\s*\z"),
    "closes_clause": _rlike("after", r"^([.,;\n]|\z)"),
}
