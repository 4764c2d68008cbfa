"""PII candidate patterns and the labeling functions that vote on the matched spans.

Labeling functions read a candidate's ``kind``, its ``value``, that value's ``digits``, and a short
context ``before`` and ``after`` it. They vote 1 for PII, -1 for non-PII, and 0 to abstain.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "secret", "name")


class CandidatePattern(NamedTuple):
    """A candidate regex for one PII kind. Texts with none of the ``hints`` characters are skipped."""

    kind: str
    pattern: str
    hints: str = ""
    base: bool = False


_DIGITS = "0123456789"

# The possessive quantifiers and lookbehinds do not change what matches. They keep matching time
# linear and stack depth constant on very long runs of letters or digits.
CANDIDATE_PATTERNS = (
    CandidatePattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        base=True,
    ),
    CandidatePattern(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _DIGITS, base=True
    ),
    CandidatePattern("card", r"[0-9](?:[ -]?[0-9])++", _DIGITS, base=True),
    CandidatePattern("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", base=True),
    CandidatePattern(
        "email",
        r"(?<![\w.-])[\w.-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        "[(",
    ),
    CandidatePattern(
        "phone", r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}", _DIGITS
    ),
    CandidatePattern("ssn", r"[0-9]{3}-[0-9]{2}-[0-9]{4}", _DIGITS),
    CandidatePattern("secret", r"""(?<=[=:] ?["']?)\w[\w!@#$%^&*+/-]{5,}+""", "=:"),
    CandidatePattern("secret", r"(?<![\w-])[\w-]{20,}+"),
    CandidatePattern("name", r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?: \p{Lu}\p{Ll}++){1,2}"),
)

# Gazetteers: common given names, and known prefixes or suffixes of real values of each kind.
_GIVEN_NAMES = """
    Ahmed Alice Ana Andreas Anna Barbara Bob Carlos Carmen Charles Claire Daniel David Elizabeth
    Emma Fatima Francisco Hans Isabel James Jane Jean Jennifer John José Juan Julia Karen Klaus
    Laura Linda Lucas Luis Maria María Marie Mark Mary Michael Michel Mohammed Olivia Patricia
    Paul Peter Pierre Richard Robert Sarah Sofia Sophie Stefan Susan Thomas Wei William
""".split()
_KNOWN_VALUE_PATTERNS = {
    "email": r"(?i)(?:com|de|edu|es|eu|fr|gov|info|io|net|org|uk)$",
    "card": r"^(?:2[2-7]|3[4-7]|4|5[1-5]|6011|62|65)",
    "phone": r"^\+(?:1|33|34|39|44|49|52|55|61|81|86|91)",
    "secret": r"^(?:AIza|AKIA|ASIA|ghp_|github_pat_|glpat-|sk-|sk_live_|xox[abp]-)",
    "name": rf"(?:^| )(?:{'|'.join(_GIVEN_NAMES)}) ",
}
_PLACEHOLDERS = (
    "0.0.0.0",
    "127.0.0.1",
    "255.255.255.0",
    "123-45-6789",
    "changeme",
    "password",
)

# Keywords that typically precede each PII kind, and those that precede a non-PII number or code.
_CONTEXT_KEYWORDS = {
    "email": "contact|e-?mail|write",
    "ip": "address|client|host|ip|server",
    "card": "amex|card|credit|debit|mastercard|visa",
    "phone": "call|fax|mobile|phone|tel|telefon",
    "ssn": "social security|ssn",
    "secret": "bearer|key|passwd|password|pwd|secret|token",
    "name": "dear|dr|mr|mrs|ms|name|patient|signed",
}
_NON_PII_KEYWORDS = (
    "build|checksum|commit|invoice|isbn|md5|order|serial|sha1|sha256|version"
)


def _select_by_kind(exprs_by_kind: Mapping[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(F.col("kind") == kind, expr) for kind, expr in exprs_by_kind.items())
    )


def _to_vote(is_pii: Column) -> Column:
    return F.coalesce(2 * is_pii.cast("int") - 1, F.lit(0))


def _passes_luhn(digits: Column) -> Column:
    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        doubled = F.translate(digit, _DIGITS, "0246813579")
        return F.when(index_from_right % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def is_valid() -> Column:
    """Return whether a candidate passes strict validation, or null if its kind has no validator."""
    value = F.col("value")
    n_digits = F.length("digits")
    octets = F.split(value, r"\.")
    return _select_by_kind(
        {
            "email": F.lit(True),
            "ip": F.forall(octets, lambda octet: octet.try_cast("double") <= 255),
            "card": n_digits.between(16, 19) & _passes_luhn(F.col("digits")),
            "phone": n_digits.between(8, 15),
            "ssn": ~value.rlike("^(?:000|666|9)|-00-|-0000$"),
        }
    )


def build_labeler_votes() -> dict[str, Column]:
    """Build vote columns for two regex labelers, a gazetteer labeler and two context labelers."""
    value = F.col("value")
    n_digits = F.length("digits")
    before = F.lower("before")
    format_checks = {
        "email": value.rlike(r"[A-Za-z]{2}$"),
        "ip": value.rlike(r"^(?:[0-9]{1,3}\.){3}[0-9]{1,3}$"),
        "card": n_digits.between(13, 19) & ~value.rlike("[ -][0-9]{1,3}[ -]"),
        "phone": n_digits.between(10, 13),
        "secret": F.when(n_digits > 0, value.rlike("[A-Za-z]")).when(
            value.rlike("[a-z]"), False
        ),
    }
    is_known = _select_by_kind(
        {kind: value.rlike(pattern) for kind, pattern in _KNOWN_VALUE_PATTERNS.items()}
    )
    # Only the name and card issuer lists are complete enough to treat a miss as a negative vote.
    penalize_miss = F.col("kind").isin("name", "card")
    gazetteer_label = F.when(F.lower(value).isin(*_PLACEHOLDERS), False).when(
        is_known | penalize_miss, is_known
    )

    def is_preceded_by(keywords: str) -> Column:
        return before.rlike(
            rf"(?<!\p{{L}})(?:{keywords})(?:\P{{L}}+\p{{L}}+){{0,2}}\P{{L}}*\z"
        )

    has_keyword = _select_by_kind(
        {kind: is_preceded_by(keywords) for kind, keywords in _CONTEXT_KEYWORDS.items()}
    )
    is_partial_token = before.rlike(r"(?:[\p{L}\p{N}]|[0-9][.-])\z")
    is_partial_token |= F.col("after").rlike(r"^(?:[\p{L}\p{N}]|[.-][0-9])")
    return {
        "valid": _to_vote(is_valid()),
        "shape": _to_vote(_select_by_kind(format_checks)),
        "gazetteer": _to_vote(gazetteer_label),
        "cue": _to_vote(
            F.when(has_keyword, True).when(is_preceded_by(_NON_PII_KEYWORDS), False)
        ),
        "boundary": _to_vote(
            F.when(
                is_partial_token | ~F.col("kind").isin("name", "secret"),
                ~is_partial_token,
            )
        ),
    }


def build_span_features() -> dict[str, Column]:
    """Build the binary candidate features that the final classifier uses alongside the votes."""
    value = F.col("value")
    features = {f"is_{kind}": F.col("kind") == kind for kind in KINDS} | {
        "long": F.length(value) >= 16,
        "has_digit": F.length("digits") > 0,
        "has_capital": value.rlike(r"\p{Lu}"),
        "has_separator": value.rlike("[ ()-]"),
        "quoted": F.col("before").rlike(r"""["']\z"""),
    }
    return {name: feature.cast("int") for name, feature in features.items()}
