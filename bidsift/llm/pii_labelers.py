"""PII detector definitions, each with a candidate pattern and three labeling functions.

Conditions and votes are SQL expressions over a candidate `c`, with matched text `c.value` and lowercased
context `c.before` and `c.after`. A vote is 1 (PII), -1 (not PII) or 0 (abstain).

Regex quantifiers are possessive or bounded, and matches are anchored to the start of a character run,
so long runs match in linear time without growing the stack.
"""

from dataclasses import dataclass

from bidsift.llm.spans import let

# Gazetteers.
_MAIL_PROVIDERS = "aol gmail gmx hotmail icloud mail orange outlook proton protonmail web yahoo yandex"
_ROLE_ACCOUNTS = (
    "abuse admin contact help info no-reply noreply postmaster sales support webmaster"
)
_TOP_LEVEL_DOMAINS = "ca ch co com de edu es eu fr gov info io it net nl org uk us"
_SERVICE_AREA_CODES = "800 833 844 855 866 877 888 900"
_CARD_ISSUER_PREFIXES = "2[2-7] 3[045678] 4 5[1-5] 6011 62 64[4-9] 65"
_IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR HU IE IT LU NL NO PL PT RO SE"
_LOCAL_ADDRESS_PREFIXES = r"0\. 10\. 127\. 169\.254\. 172\.(?:1[6-9]|2[0-9]|3[01])\. 192\.168\. 255\. fe80: f[cd]..:"
_SAMPLE_SOCIAL_SECURITY_NUMBERS = "078-05-1120 123-45-6789 219-09-9999"
_STREET_TYPES = "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Terrace Way"
_GIVEN_NAMES = (
    "Ahmed Alice Ana Andrea Andreas Anna Anne Antonio Barbara Carlos Carmen Charles Chen Claire Daniel David "
    "Elena Elizabeth Emily Emma Fatima Francisco George Hans Isabel Ivan Jacques James Jane Javier Jean Jennifer "
    "Jessica John Jose José Joseph Juan Julia Karen Klaus Laura Linda Louis Lucas Luis Manuel Maria María Marie "
    "Mark Mary Michael Michel Mohammed Monika Nathalie Olivia Patricia Paul Peter Petra Philippe Pierre Priya "
    "Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula Wei William Wolfgang Yuki"
)

# Context words indicating that the following number or code is a non-personal identifier.
_NON_PII_CUES = "article build chapter invoice isbn model order part ref release section serial sku tracking version"

_DIGITS_EXPR = "regexp_replace(c.value, '[^0-9]', '')"


@dataclass(frozen=True)
class PiiDetector:
    """A regex that extracts candidates for one kind of PII, and the SQL expressions that vote on them.

    `hint` is a prefilter that selects the texts to search. Candidates that satisfy `base` are always reported.
    """

    name: str
    kind: str
    hint: str
    pattern: str
    regex_vote: str
    gazetteer_vote: str
    context_vote: str
    base: str = "false"


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _rlike(pattern: str, expr: str = "c.value") -> str:
    return f"{expr} RLIKE r'{pattern}'"


def _vote(yes: str = "false", no: str = "false") -> str:
    return f"CASE WHEN {no} THEN -1 WHEN {yes} THEN 1 ELSE 0 END"


def _binary_vote(condition: str) -> str:
    return f"if({condition}, 1, -1)"


def _context_vote(
    cues: str, against: str = _NON_PII_CUES, words_between: int = 2
) -> str:
    def preceded_by(words: str) -> str:
        return _rlike(
            rf"(?U)\b{_any_of(words)}\b(?:\W+\w+){{0,{words_between}}}\W*$", "c.before"
        )

    return _vote(preceded_by(cues), preceded_by(against))


def _passes_luhn(digits: str) -> str:
    digit = f"(ascii(substr({digits}, -place, 1)) - 48)"
    term = f"if(place % 2 = 1, {digit}, {digit} * 2 % 10 + {digit} div 5)"
    return f"aggregate(sequence(1, length({digits})), 0L, (total, place) -> total + {term}) % 10 = 0"


def _passes_mod_97() -> str:
    rotated_chars = "split(concat(substr(compact, 5), substr(compact, 1, 4)), '')"
    next_remainder = "if(symbol <= '9', rest * 10 + ascii(symbol) - 48, rest * 100 + ascii(symbol) - 55) % 97"
    return let(
        "compact",
        "replace(c.value, ' ', '')",
        f"aggregate({rotated_chars}, 0, (rest, symbol) -> {next_remainder}) = 1",
    )


_IS_IPV4_ADDRESS = _rlike(
    r"^(?:(?:0++|0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9]))(?:\.|$)){4}$"
)
_IS_CARD = let(
    "digits",
    _DIGITS_EXPR,
    f"if(length(digits) < 14 OR length(digits) > 19, false, {_passes_luhn('digits')})",
)
_IS_PHONE = _rlike("^.{10,15}$", _DIGITS_EXPR)

_EMAIL_CONTEXT_VOTE = _context_vote(
    "contact correo courriel e-mail email from kontakt mail mailto reach write"
)
_PHONE_CONTEXT_VOTE = _context_vote(
    "call cell contact fax handy mobile móvil phone tel telefon telephone teléfono téléphone"
)
_IP_CONTEXT_VOTE = _context_vote("address client host ip ipv4 ipv6 login user visitor")

_OBFUSCATED_DOT_PATTERN = r"(?:\.| ?[\[(]dot[\])] ?| dot )"

# The first four detectors define the base kinds. Their order breaks ties between spans with the same start offset.
PII_DETECTORS = (
    PiiDetector(
        name="email",
        kind="email",
        hint="contains(text, '@')",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        regex_vote=_binary_vote(_rlike(r"^[^@]{1,64}@.*\.[A-Za-z]{2,24}$")),
        gazetteer_vote=_vote(
            _rlike(f"(?i)@{_any_of(_MAIL_PROVIDERS)}[.]"),
            _rlike(f"(?i)^{_any_of(_ROLE_ACCOUNTS)}@"),
        ),
        context_vote=_EMAIL_CONTEXT_VOTE,
        base="true",
    ),
    PiiDetector(
        name="IPv4 address",
        kind="ip",
        hint="has_digit",
        pattern=r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        regex_vote=_binary_vote(_IS_IPV4_ADDRESS),
        gazetteer_vote=_vote(no=_rlike(f"^{_any_of(_LOCAL_ADDRESS_PREFIXES)}")),
        context_vote=_IP_CONTEXT_VOTE,
        base=_IS_IPV4_ADDRESS,
    ),
    PiiDetector(
        name="card number",
        kind="card",
        hint="has_digit",
        pattern=r"[0-9](?:[ -]?[0-9]){12,}+",
        regex_vote=_vote(_IS_CARD, f"NOT {_rlike('^.{13,19}$', _DIGITS_EXPR)}"),
        gazetteer_vote=_binary_vote(
            _rlike(f"^{_any_of(_CARD_ISSUER_PREFIXES)}", _DIGITS_EXPR)
        ),
        context_vote=_context_vote(
            "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
        ),
        base=_IS_CARD,
    ),
    PiiDetector(
        name="international phone",
        kind="phone",
        hint="has_digit AND contains(text, '+')",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        regex_vote=_vote(_IS_PHONE, f"NOT {_rlike('^.{8,15}$', _DIGITS_EXPR)}"),
        gazetteer_vote=_vote(
            no=_rlike(f"^(?:0|1{_any_of(_SERVICE_AREA_CODES)})", _DIGITS_EXPR)
        ),
        context_vote=_PHONE_CONTEXT_VOTE,
        base=_IS_PHONE,
    ),
    PiiDetector(
        name="national phone",
        kind="phone",
        hint="has_digit",
        pattern=(
            r"(?=[(0-9])(?<![0-9+(][ .-]?)"
            r"(?:(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|0[0-9]{1,4}(?:[ ./-][0-9]{2,8}){1,4})"
            r"(?![ .-]?[0-9])"
        ),
        regex_vote=_binary_vote(
            _rlike("^(?:[2-9][0-9]{2}[2-9][0-9]{6}|0[1-9][0-9]{8,10})$", _DIGITS_EXPR)
        ),
        gazetteer_vote=_vote(
            no=_rlike(f"^0?{_any_of(_SERVICE_AREA_CODES)}", _DIGITS_EXPR)
        ),
        context_vote=_PHONE_CONTEXT_VOTE,
    ),
    PiiDetector(
        name="spelt-out email",
        kind="email",
        hint="contains(text, '[at]') OR contains(text, '(at)')",
        pattern=rf"(?<![\w.%+-])[\w.%+-]++ ?[\[(]at[\])] ?[\w-]++(?:{_OBFUSCATED_DOT_PATTERN}[\w-]++)++",
        regex_vote=_binary_vote(_rlike(rf"{_OBFUSCATED_DOT_PATTERN}[A-Za-z]{{2,24}}$")),
        gazetteer_vote=_vote(
            _rlike(rf"(?i)\b{_any_of(_TOP_LEVEL_DOMAINS)}$"),
            _rlike(rf"(?i)^{_any_of(_ROLE_ACCOUNTS)}\b"),
        ),
        context_vote=_EMAIL_CONTEXT_VOTE,
    ),
    PiiDetector(
        name="IPv6 address",
        kind="ip",
        hint="has_digit AND contains(text, ':')",
        pattern=r"(?<![\w:])\p{XDigit}{4}(?:::?\p{XDigit}{1,4}){2,7}(?![\w:])",
        regex_vote=_binary_vote(
            _rlike(r"^(?:\w+(?::\w+){7}|\w+(?::\w+)*::\w+(?::\w+)*)$")
        ),
        gazetteer_vote=_vote(
            _rlike("^2"), _rlike(f"(?i)^{_any_of(_LOCAL_ADDRESS_PREFIXES)}")
        ),
        context_vote=_IP_CONTEXT_VOTE,
    ),
    PiiDetector(
        name="social security number",
        kind="ssn",
        hint="has_digit",
        pattern=r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        regex_vote=_binary_vote(_rlike("^(?!000|666|9)...-(?!00)..-(?!0000)")),
        gazetteer_vote=_vote(no=_rlike(_any_of(_SAMPLE_SOCIAL_SECURITY_NUMBERS))),
        context_vote=_context_vote("security social ssn taxpayer"),
    ),
    PiiDetector(
        name="bank account",
        kind="iban",
        hint="has_digit",
        pattern=r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        regex_vote=_binary_vote(_passes_mod_97()),
        gazetteer_vote=_binary_vote(_rlike(f"^{_any_of(_IBAN_COUNTRIES)}")),
        context_vote=_context_vote("account bank compte cuenta iban konto transfer"),
    ),
    PiiDetector(
        name="street address",
        kind="address",
        hint="has_digit",
        pattern=r"[1-9](?<![\w.)-].)[0-9]{0,4}(?: \p{Lu}\p{Ll}++){2,3}+",
        regex_vote=_vote(no=_rlike(r"^(?:19|20)[0-9]{2} ")),
        gazetteer_vote=_binary_vote(_rlike(rf"\S \S+ {_any_of(_STREET_TYPES)}\b")),
        context_vote=_context_vote(
            "address deliver home live lives moved resides ship"
        ),
    ),
    PiiDetector(
        name="full name",
        kind="name",
        hint="true",
        pattern=(
            r"[A-ZÀ-Þ](?<!\p{L}.)(?<!\p{L}-.)(?!(?<=[DM])(?:r|rs|s|ear) )\p{Ll}++"
            r"(?: (?:\p{Lu}\. )?\p{Lu}\p{Ll}++){1,2}+"
        ),
        regex_vote=_vote(_rlike(r" \p{Lu}\. "), _rlike(r"(?:^| )(\S++) \1(?: |$)")),
        gazetteer_vote=_binary_vote(_rlike(f"(?:^| ){_any_of(_GIVEN_NAMES)} ")),
        context_vote=_context_vote(
            "dear dr frau herr madame mme monsieur mr mrs ms name patient regards señor señora signed sincerely",
            against="hotel lake mount university",
            words_between=1,
        ),
    ),
)
BASE_KINDS = tuple(
    detector.kind for detector in PII_DETECTORS if detector.base != "false"
)

# Candidate features that the span classifier uses in addition to the votes.
SPAN_FEATURES = {
    "follows a colon": _rlike(r": *$", "c.before"),
    "is part of a longer word": "("
    + _rlike(r"[\w/]$", "c.before")
    + " OR "
    + _rlike(r"^[\w/]", "c.after")
    + ")",
    "starts a sentence": _rlike(r"(?:^|[.!?]\s|\n)$", "c.before"),
    "is long": "length(c.value) > 24",
}
