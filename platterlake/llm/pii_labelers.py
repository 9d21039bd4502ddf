"""PII candidate span extraction, and the weak labelers that vote on each candidate.

Offsets are in code points and end offsets are exclusive. Every pattern runs in time linear in the text length.
"""

import ipaddress
import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban", "secret", "name", "address")

_CONTEXT_CHARS = 40


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class Gazetteer(NamedTuple):
    """Known person names in lowercase. Serialised with every task, so limit it to a few million entries."""

    given_names: frozenset[str]
    surnames: frozenset[str]

    def extended(
        self, given_names: Iterable[str] = (), surnames: Iterable[str] = ()
    ) -> "Gazetteer":
        """Return a copy with the additional names, stripped of surrounding whitespace and lowercased."""
        normalized = (
            frozenset(name.strip().lower() for name in names)
            for names in (given_names, surnames)
        )
        return Gazetteer(
            *(existing | added for existing, added in zip(self, normalized))
        )


class Candidate(NamedTuple):
    """A span matching a candidate pattern, with its text and its lowercased surrounding context."""

    span: Span
    value: str
    before: str
    after: str
    gazetteer: Gazetteer

    @property
    def digits(self) -> str:
        return re.sub("[^0-9]", "", self.value)

    @property
    def words_before(self) -> list[str]:
        return re.findall(r"[^\W\d_]+", self.before)[-3:]


def _contains_any(*literals: str) -> Callable[[str], bool]:
    return lambda text: any(literal in text for literal in literals)


_has_digit = _contains_any(*"0123456789")


def passes_luhn(digits: str) -> bool:
    digit_sums = (
        sum(divmod(int(digit) * (1 + pos % 2), 10))
        for pos, digit in enumerate(reversed(digits))
    )
    return sum(digit_sums) % 10 == 0


def _digit_count(value: str) -> int:
    return sum(map(value.count, "0123456789"))


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    return 13 <= _digit_count(value) <= 19 and passes_luhn(re.sub("[ -]", "", value))


_EMAIL_PATTERN = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_EMAIL_HERE = re.compile(_EMAIL_PATTERN)
_EMAIL_LATER = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL_PATTERN)
_NUMERIC_PATTERNS = {
    "ip": (re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), _is_ipv4),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 9 <= _digit_count(value) <= 15,
    ),
}


def find_base_spans(text: str) -> list[Span]:
    """Return the spans identified as PII by format alone, sorted by kind and start.

    For each kind, take the leftmost non-overlapping matches and drop those that fail validation.
    """
    spans, end = [], 0
    # An email that matches inside a run of local-part characters also matches at the start of the run, unless the
    # previous match ends inside it. Trying only those positions avoids quadratic time on long runs.
    while text.find("@", end) >= 0 and (
        match := _EMAIL_HERE.match(text, end) or _EMAIL_LATER.search(text, end)
    ):
        spans.append(Span("email", *match.span()))
        end = match.end()
    if _has_digit(text):
        for kind, (pattern, is_valid) in _NUMERIC_PATTERNS.items():
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


_AT = r"(?: ?[\[(]at[\])] ?| at )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"
_SECRET_WORDS = ("password", "passwd", "pwd", "secret", "token", "api_key", "apikey")
_UPPER = "[A-ZÀ-ÖØ-Þ]"
_LOWER = "[a-zß-öø-ÿ]"
_CAPITALISED = f"{_UPPER}{_LOWER}{{1,30}}+"
# A single name part, such as Maria, MARIA, McDonald, O'Brien or Smith-Jones, and optional middle initials.
NAME_PART = f"{_UPPER}(?:(?:'{_UPPER})?{_LOWER}{{1,30}}+(?:-?{_CAPITALISED})?|{_UPPER}{{1,30}}+)"
INITIALS = rf"(?:{_UPPER}\. ){{0,2}}"
# Titles and salutations that precede a full name in English, French, German and Spanish.
TITLES = (
    "Dear",
    "Dr",
    "Frau",
    "Herr",
    "Madame",
    "Monsieur",
    "Mr",
    "Mrs",
    "Ms",
    "Prof",
    "Señor",
    "Sra",
)
# Street types that follow the street name, form a compound with it, or precede it.
_STREET_SUFFIXES = (
    "Avenue",
    "Ave",
    "Boulevard",
    "Blvd",
    "Court",
    "Drive",
    "Lane",
    "Road",
    "Rd",
    "Street",
    "St",
    "Way",
)
_STREET_COMPOUND_SUFFIXES = ("allee", "gasse", "platz", "strasse", "straße", "weg")
_STREET_PREFIXES = ("avenida", "avenue", "boulevard", "calle", "rue")
# Entries are (kind, cheap prefilter, regex). If the regex has a "span" group, that group is the candidate span.
_CANDIDATE_PATTERNS = [
    (kind, prefilter, re.compile("".join(pattern)))
    for kind, prefilter, *pattern in [
        (
            "email",
            _contains_any("[at]", "(at)", " dot "),
            rf"\b[\w.+-]{{1,64}}+{_AT}[\w-]{{1,63}}+",
            rf"(?:(?:{_DOT}|\.)[\w-]{{1,63}}+){{1,5}}",
        ),
        (
            "ip",
            _contains_any(":"),
            r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        ),
        (
            "card",
            _has_digit,
            r"[0-9](?<![\w+].)[0-9]{3}[ -]?",
            r"(?:(?:[0-9]{4}[ -]?){2}[0-9]{4}|[0-9]{6}[ -]?[0-9]{5})\b",
        ),
        (
            "phone",
            _has_digit,
            r"(?=[+(0-9])(?<![\w.+-])(?:\+[0-9]{1,3}[ .-]?)?",
            r"(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}\b",
        ),
        ("phone", _has_digit, r"[0-9](?<![\w.+-].)[0-9]{8,11}+(?![\w-]|\.[0-9])"),
        (
            "national_id",
            _has_digit,
            r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        ),
        (
            "iban",
            _has_digit,
            r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        ),
        (
            "secret",
            _has_digit,
            r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{20,}+=*+(?![\w@])",
        ),
        (
            "secret",
            _contains_any("=", ":"),
            f"(?i:{'|'.join(_SECRET_WORDS)})",
            r"""["']? ?[=:] ?["']?(?P<span>[^\s"',;]{6,}+)""",
        ),
        (
            "name",
            bool,
            rf"(?P<first>{NAME_PART}) {INITIALS}(?!(?P=first)\b){NAME_PART}\b",
        ),
        (
            "address",
            _has_digit,
            rf"[0-9](?<!\w.)[0-9]{{0,4}}+,? (?:(?:{_CAPITALISED} ){{1,3}}(?:{'|'.join(_STREET_SUFFIXES)})",
            rf"|(?:{'|'.join(_STREET_PREFIXES)})(?: [a-z]{{2,3}}){{0,2}}(?: {_CAPITALISED}){{1,3}})\b",
        ),
        (
            "address",
            _contains_any(*(f"{street} " for street in _STREET_COMPOUND_SUFFIXES)),
            rf"{_UPPER}{_LOWER}{{2,30}}(?:{'|'.join(_STREET_COMPOUND_SUFFIXES)}) [0-9]{{1,4}}+[a-z]?\b",
        ),
    ]
]


def candidates(text: str, gazetteer: Gazetteer) -> Iterator[Candidate]:
    """Yield every span that matches a candidate pattern. Candidates may overlap each other and the base spans."""
    prefilter_results = {}
    for kind, prefilter, pattern in _CANDIDATE_PATTERNS:
        if prefilter not in prefilter_results:
            prefilter_results[prefilter] = prefilter(text)
        pos = 0
        while prefilter_results[prefilter] and (match := pattern.search(text, pos)):
            start, end = match.span("span" if "span" in pattern.groupindex else 0)
            before = text[max(start - _CONTEXT_CHARS, 0) : start]
            after = text[end : end + _CONTEXT_CHARS]
            yield Candidate(
                Span(kind, start, end),
                text[start:end],
                before.lower(),
                after.lower(),
                gazetteer,
            )
            # Name matches can overlap: in "Dear Maria Garcia", the second word of one match starts the next.
            pos = match.end("first") if kind == "name" else match.end()


# Canonical format for each kind.
_STRICT_FORMATS = {
    "email": re.compile(r".*[\[(]at[\])].*"),
    "phone": re.compile(
        r"\+.*|\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}"
    ),
    "national_id": re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"),
    "secret": re.compile(r"A[KS]IA[A-Z0-9]{16}|gh[opsu]_[A-Za-z0-9]{36}"),
}
# Common prefixes for each kind: card issuers, IBAN country codes and API keys of well-known services.
_PREFIXES = {
    "card": ("4", "34", "37", "51", "52", "53", "54", "55", "6011", "65"),
    "iban": (
        "AT",
        "BE",
        "CH",
        "DE",
        "DK",
        "ES",
        "FI",
        "FR",
        "GB",
        "IE",
        "IT",
        "NL",
        "NO",
        "PL",
        "PT",
        "SE",
    ),
    "secret": (
        "AIza",
        "AKIA",
        "ASIA",
        "ghp_",
        "glpat-",
        "sk-",
        "sk_live_",
        "xoxb-",
        "xoxp-",
    ),
}
_TOP_LEVEL_DOMAINS = ("com", "de", "edu", "es", "fr", "gov", "io", "net", "org", "uk")
# Common given names and surnames from several regions. Fitting extends these with names from the corpus.
_GIVEN_NAMES = frozenset(
    """ahmed aisha ali alice amit ana andrea anna antonio barbara carlos carmen charles claire daniel david elena
    elizabeth emily emma fatima hans hiroshi ivan james jane jean jennifer jing john jose josé joseph juan julia klaus
    laura linda lucia luis maria maría marie mary michael michel mohammed nathalie olga patricia paul peter pierre priya
    rahul richard robert sarah sophie stefan susan thomas wei william yuki""".split()
)
_SURNAMES = frozenset(
    """anderson becker bernard brown chen davis doe dubois dupont durand fernandez fischer garcia garcía gonzalez hassan
    ivanov johnson jones khan kim kumar lopez martin martinez meyer miller moreau müller nguyen patel perez petit
    rodriguez rossi sanchez sato schmidt schneider sharma silva singh smith suzuki taylor wagner wang weber williams
    wilson zhang""".split()
)
COMMON_NAMES = Gazetteer(_GIVEN_NAMES, _SURNAMES)
# Words that are capitalised because they start a sentence or name something other than a person.
NAME_STOPWORDS = (
    frozenset(
        """a an and apache customer der die das el for general in la le les license los madam new of on public saint san
    service sir street support team the this to university valued version""".split()
    )
    | {title.lower() for title in TITLES}
)
# Context keywords that indicate each kind, and negative keywords that indicate a non-PII number or code.
_CONTEXT_KEYWORDS = {
    "email": {"contact", "email", "mail", "write"},
    "ip": {"address", "client", "host", "ip", "server"},
    "card": {"amex", "card", "credit", "mastercard", "visa"},
    "phone": {"call", "cell", "fax", "mobile", "phone", "tel", "telephone"},
    "national_id": {"security", "social", "ssn"},
    "iban": {"account", "bank", "iban"},
    "secret": {"bearer", "key", *_SECRET_WORDS},
    "name": {"name", *(title.lower() for title in TITLES)},
    "address": {"address", "adresse", "deliver", "lives", "ship", "wohnt"},
}
_NEGATIVE_KEYWORDS = {
    "checksum",
    "commit",
    "hash",
    "invoice",
    "isbn",
    "order",
    "part",
    "serial",
    "sha",
    "version",
}
# Verbs that imply their subject is a person.
_PERSONAL_VERBS = re.compile(
    r",? (?:asked|died|dijo|explained|replied|sagte|said|says|told|was born|writes|wrote)\b"
)
# Matches a plain word, a dotted identifier, the start of a call, or a variable or template placeholder.
_CODE_PATTERN = re.compile(
    r"[A-Z]?[a-z]++(?:[._][a-z]++)*+[.!?]?|[A-Za-z_][\w.]*+[(\[].*|[$<{%].*[>})]|\$[A-Z_]++"
)


def _vote_strict_format(candidate: Candidate) -> int:
    pattern = _STRICT_FORMATS.get(candidate.span.kind)
    return int(bool(pattern and pattern.fullmatch(candidate.value)))


def _vote_checksum(candidate: Candidate) -> int:
    kind = candidate.span.kind
    value = candidate.value.replace(" ", "")
    if kind == "card":
        return 1 if passes_luhn(candidate.digits) else -1
    if kind == "iban":
        return (
            1
            if int("".join(str(int(char, 36)) for char in value[4:] + value[:4])) % 97
            == 1
            else -1
        )
    if kind == "ip":
        try:
            return 1 if int(ipaddress.IPv6Address(value)) >> 112 else -1
        except ValueError:
            return -1
    return 0


def _vote_placeholder(candidate: Candidate) -> int:
    return -int(len(set(filter(str.isalnum, candidate.value))) <= 2)


def _vote_entropy(candidate: Candidate) -> int:
    """Vote for high-entropy secrets. Abstain on hex strings, which are just as likely to be checksums."""
    value = candidate.value
    if (
        candidate.span.kind != "secret"
        or len(value) < 12
        or re.fullmatch("[0-9a-fA-F-]+", value)
    ):
        return 0
    entropy = -sum(
        count / len(value) * math.log2(count / len(value))
        for count in Counter(value).values()
    )
    num_runs = sum(1 for _ in re.finditer("[a-z]+|[A-Z]+|[0-9]+", value))
    return int(
        entropy > 0.8 * math.log2(min(len(value), 36)) and 3 * num_runs > len(value)
    )


def _vote_known_prefix(candidate: Candidate) -> int:
    if candidate.span.kind == "name":
        return int(
            candidate.value.split()[0].lower() in candidate.gazetteer.given_names
        )
    prefixes = _PREFIXES.get(candidate.span.kind)
    if candidate.span.kind == "card":
        # Many digit strings match an issuer prefix by chance, so only a mismatch is informative.
        return -int(not candidate.value.startswith(prefixes))
    return int(bool(prefixes and candidate.value.startswith(prefixes)))


def _vote_known_suffix(candidate: Candidate) -> int:
    """Vote for a known surname, top-level domain or street type. Address patterns already require a street type."""
    if candidate.span.kind == "address":
        return 1
    if candidate.span.kind == "email":
        tld = re.split(r"\W", candidate.value.lower())[-1]
        # "Find us at example.com" refers to a website, so a known TLD only counts if "dot" is spelled out.
        return (
            int(bool(re.search(r"\bdot\b", candidate.value)))
            if tld in _TOP_LEVEL_DOMAINS
            else -1
        )
    return int(
        candidate.span.kind == "name"
        and candidate.value.split()[-1].lower() in candidate.gazetteer.surnames
    )


def _vote_stopword(candidate: Candidate) -> int:
    return -int(
        candidate.span.kind == "name"
        and not NAME_STOPWORDS.isdisjoint(candidate.value.lower().split())
    )


def _vote_context_keyword(candidate: Candidate) -> int:
    if candidate.span.kind == "secret" and _CODE_PATTERN.fullmatch(candidate.value):
        # In code such as "token = next(tokens)", the keyword is a variable name and does not indicate a secret.
        return 0
    return int(
        not _CONTEXT_KEYWORDS[candidate.span.kind].isdisjoint(candidate.words_before)
    )


def _vote_negative_keyword(candidate: Candidate) -> int:
    return -int(not _NEGATIVE_KEYWORDS.isdisjoint(candidate.words_before[-2:]))


def _vote_personal_verb(candidate: Candidate) -> int:
    return int(
        candidate.span.kind == "name" and bool(_PERSONAL_VERBS.match(candidate.after))
    )


# Each labeler returns 1 (PII), -1 (not PII) or 0 (abstain). No two labelers use the same evidence.
LABELERS = {
    "regex: strict format": _vote_strict_format,
    "regex: checksum": _vote_checksum,
    "regex: placeholder": _vote_placeholder,
    "regex: entropy": _vote_entropy,
    "gazetteer: known start": _vote_known_prefix,
    "gazetteer: known end": _vote_known_suffix,
    "gazetteer: common word": _vote_stopword,
    "context: cue": _vote_context_keyword,
    "context: counter-cue": _vote_negative_keyword,
    "context: acts": _vote_personal_verb,
}


def votes(candidate: Candidate) -> tuple[int, ...]:
    return tuple(labeler(candidate) for labeler in LABELERS.values())
