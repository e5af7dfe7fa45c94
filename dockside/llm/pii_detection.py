"""Finding personal data and secrets in texts, with SQL expressions alone."""

from pyspark.sql import DataFrame

from dockside.functions.expressions import comma_separated, quoted
from dockside.llm.documents import AS_ROW_KEY, ROW_KEY
from dockside.llm.pii_names import (
    GIVEN_NAMES,
    HAN_SURNAMES,
    HAN_TITLES,
    INTRODUCTIONS,
    PARTICLES,
    TITLES,
)


class Detector:
    """A mention as consecutive parts: `(pattern, kind)`, or a plain pattern for one that stays.

    A part may be empty. `check` is a further SQL condition on the `mention`.
    """

    def __init__(self, *parts: str | tuple[str, str], check: str = "true") -> None:
        self.parts = [(part, None) if isinstance(part, str) else part for part in parts]
        self.check = check

    def pattern(self, group: str = "(?:") -> str:
        """The parts in one pattern, each in a group that opens with `group`."""
        return "".join(f"{group}{pattern})" for pattern, _ in self.parts)


def luhn_remainder(digits: str) -> str:
    """The Luhn sum of a string of digits, modulo 10. It is 0 for a valid card number."""
    weighted = "(d, i) -> if(i % 2 = 0, int(d), int(d) * 2 % 10 + int(d) div 5)"
    terms = f"transform(split(reverse({digits}), ''), {weighted})"
    return f"aggregate({terms}, 0L, (a, b) -> a + b) % 10"


def iban_remainder(iban: str) -> str:
    """An account number without spaces, rearranged and taken modulo 97. It is 1 for a valid one."""
    step = "(r, c) -> (r * if(c > '9', 100, 10) + int(conv(c, 36, 10))) % 97"
    return f"aggregate(split(substr({iban}, 5) || left({iban}, 4), ''), 0, {step})"


# Formats of personal data and secrets.
_EMAIL_LOCAL_PART = r"[\p{LC}\d](?:'(?=\p{LC}))?[\p{LC}\d._%+-]{0,127}+"
_CASELESS_LOCAL_PART = r"(?<![\p{Lo}\p{M}])[\p{Lo}\p{M}][\p{Lo}\p{Lm}\p{M}\d._-]{0,63}+"
_DOMAIN = r"(?:[\p{L}\p{M}\d-]{1,63}+\.){1,8}"
_MAILBOX = f"(?:{_EMAIL_LOCAL_PART}(?:{_CASELESS_LOCAL_PART})?|{_CASELESS_LOCAL_PART})@{_DOMAIN}"
_SECRET_NAME = (
    r"(?:\p{Ll}{1,16}+(?=\p{Lu}))?"
    r"(?i:passw(?:or)?d|pwd|secret|token|(?:access|api|private|secret)[_-]?key)"
)
_KEY_PREFIX = "gh[opsu]_|github_pat_|glpat-|sk-|sk_live_|xox[abp]-"
_KEY_BLOCK = r"(?=[\s\\]{0,16}+[\w+/]{16})[\w\s+/=\\]{16,16384}+"
_ASSIGNMENT = r"""["']?(?: ?= ?["']?|: ?["']|: ?(?=[^\s\d]{0,64}+\d))"""
_IBAN = r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)"
_CARD = r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_SHORTENED_IPV6 = rf"(?=[a-fA-F]{{0,3}}\d)(?:{_HEXTET}:){{1,6}}(?::{_HEXTET}){{1,6}}"
_NORTH_AMERICAN_PHONE = r"\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4}"
_PHONE_LABELS = (
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "telephone",
    "téléphone",
    "teléfono",
)
_STREET_TYPE = "Ave|Avenue|Blvd|Boulevard|Lane|Rd|Road|Street"
_NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+)?"
_KNOWN_GIVEN_NAMES = "|".join(
    name for names in GIVEN_NAMES.values() for name in names.split()
)
_TITLE = r"(?:{})\.? ".format(
    "|".join(title for titles in TITLES.values() for title in titles)
)
_INTRODUCTION = "(?iu:{}) (?!{})".format("|".join(INTRODUCTIONS), _TITLE)
_PARTICLES = "(?:(?:{}) ){{0,2}}".format("|".join(PARTICLES))
_GIVEN_NAME = (
    rf"(?=\p{{Lu}}\p{{Ll}}{{1,30}}+ {_PARTICLES}\p{{Lu}})(?:{_KNOWN_GIVEN_NAMES})"
)
_REST_OF_NAME = (
    r" (?:\p{Lu}\. )?",
    (f"(?:(?:{_KNOWN_GIVEN_NAMES})(?= ))?", "given_name"),
    f" ?{_PARTICLES}",
    (_NAME, "surname"),
)

# Where several detectors match at one place, the first counts.
DETECTORS = (
    Detector((_MAILBOX, "email"), r"\p{L}{2,24}"),
    Detector(_SECRET_NAME + _ASSIGNMENT, (r"""[^\s"',;]{5,}[^\s"',;.]""", "secret")),
    Detector(r"AKIA|ASIA(?=[A-Z]{0,15}\d)", ("[0-9A-Z]{16}", "secret")),
    Detector(_KEY_PREFIX, (r"(?=[\w-]{0,64}\d)[\w-]{20,255}", "secret")),
    Detector("AIza", (r"[\w-]{35}", "secret")),
    Detector(
        r"(?:Bearer )?eyJ[\w-]{8,2048}+\.eyJ",
        (r"[\w-]{8,8192}+\.[\w-]{16,}+", "secret"),
    ),
    Detector("Bearer ", (r"(?=[\w.~+/-]{0,64}\d)[\w.~+/-]{19,8192}\w", "secret")),
    Detector("BEGIN [A-Z ]{0,16}PRIVATE KEY-----", (_KEY_BLOCK, "secret"), "-----END"),
    Detector(
        r"[a-z]{2,16}+://[^\s:/@]{0,64}+:",
        (r"[^\s/@<{]{3,128}+", "secret"),
        r"@[\w.-]++",
    ),
    Detector((_IBAN, "iban"), check=iban_remainder("replace(mention, ' ')") + " = 1"),
    Detector(
        (_CARD, "card"), check=luhn_remainder("translate(mention, ' -', '')") + " = 0"
    ),
    Detector((r"\d{3}-\d\d-\d{4}", "ssn")),
    Detector((rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)", "ipv4")),
    Detector((rf"(?:{_HEXTET}:){{7}}{_HEXTET}|{_SHORTENED_IPV6}", "ipv6")),
    Detector(r"(?:\+?1[ .-]?)?", (_NORTH_AMERICAN_PHONE, "phone")),
    Detector(r"\+1[ .-]?", (r"\d{3} ?\d{3}[ -]?\d{4}", "phone")),
    Detector(r"\+\d{1,3}[ .-]?", (r"\(?\d(?:[ ().-]{0,2}\d){6,11}", "phone")),
    Detector(
        r"(?iu:{})\.?:? (?:1[ .-])?".format("|".join(_PHONE_LABELS)),
        (
            _NORTH_AMERICAN_PHONE
            + r"|(?!\d{4}-\d\d-\d\d)\(?\d(?:[ ()./-]{0,2}\d){8,11}",
            "phone",
        ),
    ),
    Detector((rf"[1-9]\d{{0,4}}(?: {_NAME}){{1,2}}", "street"), f" (?:{_STREET_TYPE})"),
    Detector(
        f"(?:{_INTRODUCTION})?",
        (_GIVEN_NAME, "given_name"),
        " ",
        (r"\p{Lu}\p{Ll}{2,30}", "patronymic"),
        r"[ое]в(?:ич|на)(?: (?=\p{Lu}))?",
        (f"(?:{_NAME})?", "surname"),
    ),
    Detector(f"{_TITLE}|{_INTRODUCTION}", (_NAME, "given_name"), *_REST_OF_NAME),
    Detector(_TITLE + _PARTICLES, (_NAME, "surname")),
    Detector(_INTRODUCTION, (_NAME, "given_name")),
    Detector((_GIVEN_NAME, "given_name"), *_REST_OF_NAME),
    Detector(
        (f"[{HAN_SURNAMES}]", "surname"),
        (r"\p{IsHan}{0,2}?", "given_name"),
        "|".join(title for titles in HAN_TITLES.values() for title in titles),
    ),
)

_NAME_KINDS = ("given_name", "surname")

# In a text that names someone, every capitalised word may be that name on its own.
_STANDALONE_NAME_DETECTOR = Detector((_NAME, "word"))

# Few mentions start with a plain word in lower case, which spares the detectors most of a text.
_LOWER_CASE_STARTS = "|".join((*INTRODUCTIONS, *_PHONE_LABELS))
_NOT_PLAIN_WORD = rf"(?>(?!\p{{Ll}}{{1,64}}+[,.]?\s[^=])|(?={_LOWER_CASE_STARTS}))"


def find_entities(docs: DataFrame) -> DataFrame:
    """One row per place where a text holds personal data or a secret.

    Returns the document's `ROW_KEY`, the `kind`, the `surface` as written, its `start` in UTF-8
    bytes from 0, and the `gender` that a title gives a name. Once a text gives a name in full,
    with a title or in an introduction, its parts are also found where they stand alone. Repeated
    rows count once.
    """
    ordinary = _build_combined_pattern(*DETECTORS)
    with_lone_names = _build_combined_pattern(*DETECTORS, _STANDALONE_NAME_DETECTOR)
    naming = (d for d in DETECTORS if any(kind in _NAME_KINDS for _, kind in d.parts))
    names_someone = _build_combined_pattern(*naming)
    pattern = f"if(text RLIKE {names_someone}, {with_lone_names}, {ordinary})"
    mentions = (
        docs.filter(f"text RLIKE {ordinary}")
        .selectExpr(*AS_ROW_KEY, "text", f"{pattern} AS p")
        .selectExpr(
            *ROW_KEY,
            """posexplode(zip_with(split(text, p), regexp_extract_all(text, p, 0),
                (gap, mention) -> struct(octet_length(gap) AS gap, mention AS mention)))
            AS (mention_no, found)""",
        )
        .selectExpr(*ROW_KEY, "mention_no", "found.*")
        .filter("mention IS NOT NULL")
        .distinct()
    )
    in_text = f"PARTITION BY {comma_separated(ROW_KEY)}"
    parts = mentions.selectExpr(
        "*", f"posexplode({_mention_parts_expr()}) AS (part_no, part)"
    )
    step = "octet_length(part.surface) + if(part_no = 0, gap, 0)"
    end = f"sum({step}) OVER ({in_text} ORDER BY mention_no, part_no)"
    as_name = f"if(part.kind IN ({quoted(*_NAME_KINDS)}), part.kind, NULL)"
    named_elsewhere = f"max({as_name}) OVER ({in_text}, part.surface)"
    genders = (
        f"WHEN regexp_extract(mention, '^[^. ]*', 0) IN ({quoted(*TITLES[gender])})"
        f" OR right(mention, 2) IN ({quoted(*HAN_TITLES[gender])}) THEN '{gender}'"
        for gender in ("female", "male")
    )
    return parts.selectExpr(
        *ROW_KEY,
        f"if(part.kind = 'word', {named_elsewhere}, part.kind) AS kind",
        "part.surface",
        f"{end} - octet_length(part.surface) AS start",
        f"CASE {' '.join(genders)} END AS gender",
    ).filter("kind IS NOT NULL AND surface != ''")


def _build_combined_pattern(*detectors: Detector) -> str:
    choices = "|".join(detector.pattern() for detector in detectors)
    # Only cased letters continue a word: Chinese or Thai text has no spaces around a mention.
    return quoted(rf"(?<![\p{{LC}}\d]){_NOT_PLAIN_WORD}(?:{choices})(?![\p{{LC}}\d])")


def _mention_parts_expr() -> str:
    def part(surface: str, kind: str | None) -> str:
        return f"struct({surface} AS surface, string({quoted(kind) if kind else 'NULL'}) AS kind)"

    cases = []
    unchanged = f"array({part('mention', None)})"
    for detector in (*DETECTORS, _STANDALONE_NAME_DETECTOR):
        whole = quoted(f"^{detector.pattern(group='(')}$")
        parts = (
            part(f"regexp_extract(mention, {whole}, {number})", kind)
            for number, (_, kind) in enumerate(detector.parts, 1)
        )
        checked = f"if({detector.check}, array({comma_separated(parts)}), {unchanged})"
        cases.append(f"WHEN mention RLIKE {whole} THEN {checked}")
    return f"CASE {' '.join(cases)} ELSE {unchanged} END"
