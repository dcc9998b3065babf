"""PII kind definitions and the labeling functions (labelers) that vote on candidate spans.

Each labeler uses a span's `kind`, its `value` and the text `before` and `after` it. It votes 1 for
PII, -1 for non-PII, or 0 to abstain.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from opsloom.llm.matches import build_word_pattern

_NEVER, _ALWAYS = "(?!)", ""

# Common given names in English, German, French and Spanish.
_GIVEN_NAMES = build_word_pattern("""
    Adam Alice Amanda Ana Andrea Andreas Andrew Anna Anthony Antonio Barbara Betty Brian Camille
    Carlos Carmen Catherine Charles Christine Christopher Claire Claudia Daniel David Diego Donna
    Elena Elizabeth Emily Emma Eric Francisco François George Hans Helen Isabel Isabelle Jacques
    James Jane Javier Jean Jennifer Jessica John Jorge Joseph José Juan Julia Jürgen Karen Kevin
    Klaus Laura Linda Lisa Lucía Luis Manuel Margaret Maria Marie Martin Mary María Matthew Michael
    Michel Michelle Miguel Monika Nancy Nathalie Nicolas Olivia Pablo Patricia Paul Pedro Peter
    Petra Philippe Pierre Richard Robert Sabine Sandra Sarah Sophie Stefan Steven Susan Thomas
    Ursula William Wolfgang
""")
# Words indicating that a capitalised word pair is not a person's name.
_NON_PERSON_WORDS = build_word_pattern("""
    Airport Avenue Bank Bay City College Company Foundation Group Hall Hospital Inc Institute Island
    License Ltd Museum Park River Road School Square Street University
""")
_STREET_TYPES = build_word_pattern(
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road St Street Way"
)
_ROLE_MAILBOXES = build_word_pattern(
    "abuse admin info no-reply noreply postmaster sales support webmaster"
)
_TOP_LEVEL_DOMAINS = build_word_pattern("au ca com de edu es eu fr gov io net org uk")
_COUNTRY_CODES = build_word_pattern(
    "1 7 27 31 32 33 34 39 41 43 44 46 48 49 52 55 61 64 65 81 82 86 91"
)
# Prefixes of the major card networks and of toll-free numbers.
_CARD_ISSUERS = "(?:4|5[1-5]|2[2-7]|3[04-8]|6011|6[245])"
_TOLL_FREE = build_word_pattern("800 833 844 855 866 877 888")
_RESERVED_IP_PATTERN = r"^(?:0|127|255)\."
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_NUMBER_CUES = "id invoice isbn order part ref reference serial sku ticket tracking"
_PHONE_CUES = "call cell fax mobile phone tel telefon telephone teléfono téléphone"


@dataclass(frozen=True)
class PiiKind:
    """Rules for one kind of PII. `pattern` finds candidates; the other patterns classify them."""

    name: str
    pattern: str
    # Validates the matched value. If `conclusive` is set, spans that pass are marked certain.
    check: Callable[[Column], Column] | None = None
    conclusive: bool = False
    usual_layout: str | None = None
    listed: str = _NEVER
    unlisted: str = _NEVER
    cues: str = ""
    counter_cues: str = _NUMBER_CUES


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    """Check that the value has 14 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    digits = F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0)
    checksum = F.aggregate(
        F.transform(digits, luhn_term), F.lit(0), lambda acc, term: acc + term
    )
    return F.when(
        F.length(_extract_digits(value)).between(14, 19), checksum % 10 == 0
    ).otherwise(False)


# Lookbehinds and possessive quantifiers keep matching linear-time on any input.
PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        check=lambda value: value.isNotNull(),
        conclusive=True,
        usual_layout=r"^[A-Za-z0-9][^@]*@.*\.[A-Za-z]{2,}$",
        listed=rf"(?i)^(?!{_ROLE_MAILBOXES}@).*\.{_TOP_LEVEL_DOMAINS}$",
        unlisted=f"(?i)^{_ROLE_MAILBOXES}@",
        cues="contact correo courriel e-mail email mail write",
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}",
        check=lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        conclusive=True,
        usual_layout=r"^[1-9][0-9]{0,2}(?:\.(?:0|[1-9][0-9]{0,2})){3}$",
        unlisted=_RESERVED_IP_PATTERN,
        cues="address client host ip login server",
        counter_cues="build chapter release section version",
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        check=_is_card_number,
        conclusive=True,
        usual_layout=r"^[0-9]{4}([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})$",
        listed=f"^{_CARD_ISSUERS}",
        unlisted=_ALWAYS,
        cues="amex card carte credit debit karte mastercard tarjeta visa",
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        check=lambda value: F.length(_extract_digits(value)).between(10, 15),
        conclusive=True,
        usual_layout=r"^\+[1-9](?:[ ().-]{0,2}[0-9]){7,14}$",
        listed=rf"^\+{_COUNTRY_CODES}",
        cues=_PHONE_CUES,
    ),
    PiiKind(
        "tel",
        r"[(0-9](?<![0-9+(].)(?<![0-9][ .-].)[0-9]{2,3}\)?[ .-][0-9]{3}[.-][0-9]{4}(?![0-9])",
        check=lambda value: _extract_digits(value).rlike(
            "^[2-9][0-9]{2}[2-9][0-9]{6}$"
        ),
        usual_layout=r"^(?:\([0-9]{3}\) [0-9]{3}-|[0-9]{3}([.-])[0-9]{3}\1)[0-9]{4}$",
        unlisted=rf"^\(?{_TOLL_FREE}",
        cues=_PHONE_CUES,
    ),
    PiiKind(
        "ssn",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9])",
        check=lambda value: value.rlike("^(?!000|666|9)...-(?!00)..-(?!0000)"),
        cues="social ssn taxpayer",
    ),
    PiiKind(
        "address",
        r"[1-9](?<![0-9.,-].)[0-9]{0,4}+(?: \p{Lu}\p{Ll}++){2,3}+",
        listed=rf" {_STREET_TYPES}\b",
        unlisted=_ALWAYS,
        cues="address deliver home lives resides ship",
    ),
    PiiKind(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++ \p{Lu}\p{Ll}++(?!\p{L}| \p{Lu}\p{Ll})",
        listed=f"^{_GIVEN_NAMES} (?!{_NON_PERSON_WORDS}$)",
        unlisted=_ALWAYS,
        cues="author dear dr frau herr madame monsieur mr mrs ms patient señor señora signed",
        counter_cues="fort lake mount saint",
    ),
)


def is_confirmed_pii(kinds: Sequence[PiiKind]) -> Column:
    """Return whether a candidate passes a conclusive check, making it PII regardless of votes."""
    conclusive_kinds = [kind for kind in kinds if kind.conclusive]
    return _dispatch_by_kind(
        conclusive_kinds, lambda kind: kind.check(F.col("value")), False
    )


def build_labeler_votes(kinds: Sequence[PiiKind]) -> dict[str, Column]:
    """Build vote columns by labeler name: two pattern rules, a gazetteer and two context rules."""
    value = F.col("value")
    before = F.col("before")
    after = F.col("after")

    def vote(is_positive: Column, is_negative: Column) -> Column:
        return F.when(is_positive, 1).when(is_negative, -1).otherwise(0)

    def preceded_by(words: str) -> Column:
        return before.rlike(rf"(?iU)\b{build_word_pattern(words)}\W+(?:\w+\W+){{0,2}}$")

    kinds_with_check = [kind for kind in kinds if kind.check]
    kinds_with_layout = [kind for kind in kinds if kind.usual_layout]
    always, never = F.lit(True), F.lit(False)
    # A digits-only value has no layout to validate.
    has_layout = value.rlike("[^0-9]")
    is_embedded = before.rlike(r"[\w/]\z|\w[.-]\z") | after.rlike(r"^[\w/]|^[.-][0-9]")
    return {
        "check": _dispatch_by_kind(
            kinds_with_check, lambda kind: vote(kind.check(value), always)
        ),
        "layout": _dispatch_by_kind(
            kinds_with_layout,
            lambda kind: vote(value.rlike(kind.usual_layout), has_layout),
        ),
        "gazetteer": _dispatch_by_kind(
            kinds,
            lambda kind: vote(value.rlike(kind.listed), value.rlike(kind.unlisted)),
        ),
        "cue": _dispatch_by_kind(
            kinds,
            lambda kind: vote(preceded_by(kind.cues), preceded_by(kind.counter_cues)),
        ),
        "embedded": vote(never, is_embedded),
    }


def _dispatch_by_kind(
    kinds: Sequence[PiiKind], rule: Callable[[PiiKind], Column], default: object = 0
) -> Column:
    cases = [F.when(F.col("kind") == kind.name, rule(kind)) for kind in kinds]
    return F.coalesce(*cases, F.lit(default))
