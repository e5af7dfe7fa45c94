"""Keyed, type-consistent stand-ins for entities, made with SQL expressions alone."""

import hmac
from hashlib import sha256
from itertools import chain, count
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame

from dockside.functions.expressions import comma_separated, alias_exprs, quoted
from dockside.llm.pii_detection import iban_remainder, luhn_remainder
from dockside.llm.pii_names import (
    FEMALE_ENDING,
    GIVEN_NAMES,
    HAN_GIVEN,
    HAN_SURNAMES,
    PHONEMES_BY_SCRIPT,
    VOWELS,
)
from dockside.operators.joins import union_all
from dockside.sources.scratch import stage, stage_with_metrics

# A character is replaced from the first alphabet whose pattern it matches, or else stays.
_ALPHABETS = {
    r"\p{N}": digits,
    r"[\p{IsCyrillic}&&\p{Lu}]": "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШ",
    r"\p{IsCyrillic}": "абвгдежзиклмнопрстуфхцчш",
    r"[\p{IsGreek}&&\p{Lu}]": "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
    r"\p{IsGreek}": "αβγδεζηθικλμνξοπρστυφχψω",
    r"[\p{IsArabic}&&\p{L}]": "ابتثجحخدذرزسشصضطظعغفقكلمنهوي",
    r"[\p{IsHebrew}&&\p{L}]": "אבגדהוזחטיכלמנסעפצקרשת",
    r"[\p{IsDevanagari}&&\p{L}]": "कखगघचछजझटठडतथदधनपफबभमयरलवशसह",
    r"[\p{IsThai}&&\p{L}]": "กขคงจฉชซดตถทนบปผพฟมยรลวสหอ",
    r"\p{IsHiragana}": "あいうえおかきくけこさしすせそたちつてとなにぬねの",
    r"\p{IsKatakana}": "アイウエオカキクケコサシスセソタチツテトナニヌネノ",
    r"\p{IsHangul}": "가나다라마바사아자차카타파하",
    r"\p{IsHan}": HAN_SURNAMES + "".join(HAN_GIVEN.values()),
    r"\p{Lu}": ascii_uppercase,
    r"\p{L}": ascii_lowercase,
}

# By kind, the lists whose names are swapped among themselves.
_SUBSTITUTION_LISTS = {
    "given_name": [names.split() for names in GIVEN_NAMES.values()],
    "surname": [list(HAN_SURNAMES)],
}

# After so many collisions a format counts as used up, and its surrogates grow by a digit a time.
_MAX_FORMAT_PRESERVING_ATTEMPTS = 12


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Give each distinct `(kind, value)`, which may have a `gender`, its `surrogate`.

    A surrogate depends only on the key, the entity and the number of its attempt. An attempt fails
    if it equals another entity's surrogate or any real value, so different entities stay different
    and nobody's real data is handed to someone else. Listed names are the exception to the
    latter: they are swapped among themselves, within their script and gender.
    """
    real, assigned = stage(entities), []
    is_listed = " OR ".join(
        f"kind = '{kind}' AND value IN ({quoted(*chain(*lists))})"
        for kind, lists in _SUBSTITUTION_LISTS.items()
    )
    reserved = real.filter(f"NOT ({is_listed})").selectExpr(
        "kind", "value AS surrogate"
    )
    pending = real
    for attempt in count():
        proposed = _generate_candidate_surrogates(pending, key, attempt)
        in_use = [reserved, *(done.select("kind", "surrogate") for done in assigned)]
        free = proposed.join(union_all(in_use), ["kind", "surrogate"], "left_anti")
        assigned.append(
            stage(
                free.groupBy("kind", "surrogate").agg(*alias_exprs(value="min(value)"))
            )
        )
        pending, left = stage_with_metrics(
            pending.join(assigned[-1], ["kind", "value"], "left_anti"),
            entities="count(*)",
        )
        if not left["entities"]:
            break
    return union_all(assigned)


def _generate_candidate_surrogates(
    entities: DataFrame, key: bytes, attempt: int
) -> DataFrame:
    drafts = entities.selectExpr(
        "*", f"""{_hmac(key, f"concat_ws(':', kind, {attempt}, value)")} AS noise"""
    ).selectExpr("*", f"{_substitute_characters()} AS draft")
    card_body = "left(value, 1) || substr(draft, 3)"
    card_sum = luhn_remainder(f"{card_body} || '0'")
    iban_check = "98 - " + iban_remainder("left(value, 2) || '00' || substr(draft, 5)")
    by_kind = {
        "card": f"{card_body} || (10 - {card_sum}) % 10",
        "iban": f"left(value, 2) || lpad({iban_check}, 2, '0') || substr(draft, 5)",
        "phone": f"if(value LIKE '0%', 0, 2 + {_pseudorandom_index(-1, 8)}) || substr(draft, 2, 2)"
        f" || (2 + {_pseudorandom_index(-2, 8)}) || substr(draft, 5)",
        "ssn": f"(100 + {_pseudorandom_index(-1, 566)}) || substr(draft, 4)",
        "ipv4": _ipv4_surrogate(
            same_widths=attempt < _MAX_FORMAT_PRESERVING_ATTEMPTS // 2
        ),
        "street": f"(1 + {_pseudorandom_index(-1, 9)}) || substr({_pronounceable_surrogate()}, 2)",
        "patronymic": _pronounceable_surrogate(),
        "given_name": _generate_synthetic_name("given_endings", attempt),
        "surname": _generate_synthetic_name("surname_endings", attempt),
    }
    if attempt == 0:
        for kind, lists in _SUBSTITUTION_LISTS.items():
            by_kind[kind] = (
                f"coalesce({_substitute_known_name(lists, key)}, {by_kind[kind]})"
            )
    cases = " ".join(
        f"WHEN '{kind}' THEN {surrogate}" for kind, surrogate in by_kind.items()
    )
    extra = (
        f"string({_pseudorandom_index(-3 - n, 10)})"
        for n in range(attempt + 1 - _MAX_FORMAT_PRESERVING_ATTEMPTS)
    )
    surrogate = (
        f"concat({comma_separated([f'CASE kind {cases} ELSE draft END', *extra])})"
    )
    return drafts.selectExpr("kind", "value", f"{surrogate} AS surrogate")


def _hmac(key: bytes, message: str) -> str:
    """HMAC-SHA256 of a string expression, in hex."""
    block = (sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (bytes(byte ^ pad for byte in block).hex() for pad in (0x36, 0x5C))
    return f"sha2(X'{outer}' || unhex(sha2(X'{inner}' || binary({message}), 256)), 256)"


def _pseudorandom_index(place: int | str, choices: int | str) -> str:
    """A number below `choices`, fixed by the entity's `noise` and the place."""
    return f"int(pmod(xxhash64(noise, {place}), {choices}))"


def _pseudorandom_char(alphabet: str, place: int | str) -> str:
    return f"substr('{alphabet}', 1 + {_pseudorandom_index(place, len(alphabet))}, 1)"


def _substitute_characters() -> str:
    is_hex = (
        "(kind = 'ipv6' OR value RLIKE '^[0-9a-f]{16,}$') AND c BETWEEN 'a' AND 'f'"
    )
    cases = (
        f"WHEN c RLIKE r'{test}' THEN {_pseudorandom_char(to, 'i')}"
        for test, to in _ALPHABETS.items()
    )
    each = f"CASE WHEN {is_hex} THEN {_pseudorandom_char('abcdef', 'i')} {' '.join(cases)} ELSE c END"
    return f"array_join(transform(split(value, ''), (c, i) -> {each}), '')"


def _pronounceable_surrogate() -> str:
    """The value with other vowels for its vowels, and other consonants for its consonants."""
    is_vowel = f"contains('{VOWELS}', lower(c))"
    cases = (
        rf"WHEN c RLIKE r'\p{{Is{script}}}'"
        f" THEN if({is_vowel}, {_pseudorandom_char(sounds.vowels, 'i')}, {_pseudorandom_char(sounds.consonants, 'i')})"
        for script, sounds in PHONEMES_BY_SCRIPT.items()
    )
    each = f"CASE {' '.join(cases)} ELSE substr(draft, i + 1, 1) END"
    return f"initcap(array_join(transform(split(value, ''), (c, i) -> {each}), ''))"


def _ipv4_surrogate(same_widths: bool) -> str:
    width = "length(octet) - 1"
    as_wide = f"array(1, 10, 100)[{width}] + {_pseudorandom_index('i', f'array(9, 90, 124)[{width}]')}"
    octet = as_wide if same_widths else f"1 + {_pseudorandom_index('i', 223)}"
    return f"array_join(transform(split(value, '[.]'), (octet, i) -> string({octet})), '.')"


def _substitute_known_name(lists: list[list[str]], key: bytes) -> str:
    """The next name of the same list in a keyed order; null for a name that is not listed."""
    pairs = []
    for names in lists:
        ring = sorted(names, key=lambda name: hmac.digest(key, name.encode(), "sha256"))
        pairs += map(quoted, ring, [*ring[1:], ring[0]])
    return f"try_element_at(map({comma_separated(pairs)}), value)"


def _generate_synthetic_name(endings: str, attempt: int) -> str:
    is_female = f"coalesce(gender = 'female', value RLIKE {quoted(FEMALE_ENDING)})"
    by_script = {}
    for script, sounds in PHONEMES_BY_SCRIPT.items():
        letters = (sounds.consonants, sounds.vowels) * (2 + attempt)
        ending = f"if({is_female}, {quoted(*getattr(sounds, endings))})"
        by_script[script] = (
            f"concat({comma_separated(map(_pseudorandom_char, letters, count()))}, {ending})"
        )
    character = f"if({is_female}, {comma_separated(_pseudorandom_char(some, 'i') for some in HAN_GIVEN.values())})"
    places = f"sequence(1, length(value) + {attempt // 2})"
    by_script["Han"] = f"array_join(transform({places}, i -> {character}), '')"
    cases = (
        rf"WHEN value RLIKE r'^\p{{Is{s}}}' THEN {name}"
        for s, name in by_script.items()
    )
    return f"initcap(CASE {' '.join(cases)} ELSE {by_script['Latin']} END)"
