"""Tests for replacing PII with surrogates. All names, numbers and credentials are synthetic."""

import re

import pytest

from dockside.llm import queries
from dockside.llm.pii import replace_pii
from dockside.llm.pii_names import GIVEN_NAMES, HAN_GIVEN, HAN_SURNAMES
from tests.llm.corpus import make_documents_df, get_physical_plan
from tests.rows import values

PRIVATE_KEY_TEMPLATE = (
    "-----BEGIN RSA PRIVATE KEY-----\n{}\n-----END RSA PRIVATE KEY-----"
)

# Maps each PII mention to the regex its surrogate must match.
FORMATS = {
    "Jo.81@mail7.example.com": r"[A-Z][a-z]\.\d\d@[a-z]{4}\d\.[a-z]{7}\.com",
    "почта@example.org": r"[а-я]{5}@[a-z]{7}\.org",
    "+1 (702) 555-0742": r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}",
    "+49 30 1234567": r"\+49 \d\d \d{7}",
    "4111 1111 1111 1111": r"4\d{3}( \d{4}){3}",
    "DE89 3704 0044 0532 0130 00": r"DE\d\d( \d{4}){4} \d\d",
    "078-05-1120": r"\d{3}-\d\d-\d{4}",
    "192.0.2.44": r"[12]\d\d\.\d\.\d\.\d\d",
    "2001:db8::ff00:42": r"\d{4}:[a-f]{2}\d::[a-f]{2}\d\d:\d\d",
    'token = "0123456789abcdef00"': r'token = "[0-9a-f]{18}"',
    "password=hunter22": r"password=[a-z]{6}\d\d",
    "AKIA" + "EXAMPLE0" * 2: r"AKIA([A-Z]{7}\d){2}",
    "Mrs. Zorblat Quuxley": r"Mrs\. [A-Z][a-z]+a [A-Z][a-z]+",
    "Ольга Петрова": "("
    + GIVEN_NAMES["Cyrillic", "female"].replace(" ", "|")
    + ") [А-Я][а-я]+ова",
    "Иван Петрович Сидоров": r"(?!Иван )[А-Я][а-я]+ (?!Петр)[А-Я][а-я]{3}ович (?!Сид)[А-Яа-я]+ов",
    "Ms. Anna Maria Jones": r"Ms\. (?!Anna )\w+ (?!Maria )\w+ (?!Jones)\w+",
    "Mr. van der Berg": r"Mr\. van der [A-Z][a-z]+",
    "Hans von Blorb": r"(?!Hans)\w+ von (?!Blorb)\w+",
    "my name is Quuxel": r"my name is [A-Z][a-z]+",
    "请找王小红女士": f"请找(?!王)[{HAN_SURNAMES}][{HAN_GIVEN['female']}]{{2}}女士",
    "张伟@例子.com": r"[一-龥]{2}@[一-龥]{2}\.com",
    "محمد@example.com": r"[ء-ي]{4}@[a-z]{7}\.com",
    "li.张@example.com": r"[a-z]{2}\.[一-龥]@[a-z]{7}\.com",
    "请联系jo@example.com谢谢": r"请联系[a-z]{2}@[a-z]{7}\.com谢谢",
    "电话(702) 555-0743谢谢": r"电话\(\d{3}\) \d{3}-\d{4}谢谢",
    "Tel. 030 1234567": r"Tel\. 0\d\d \d{7}",
    "phone 702 555 0744": r"phone \d{3} \d{3} \d{4}",
    "221 Quuxer Street": r"[1-9]\d\d [^AEIOU][aeiou]{2}[^aeiou][aeiou][^aeiou] Street",
    "clientSecret=madeup12": r"clientSecret=[a-z]{6}\d\d",
    "secret_access_key = Made/Up+12": r"secret_access_key = \w{4}/\w\w\+\d\d",
    "Bearer " + "madeup1" * 3: r"Bearer ([a-z]{6}\d){3}",
    "AIza" + "MadeUp1" * 5: r"AIza\w{35}",
    "eyJmadeupheader.eyJmadeupclaims."
    + "madeup" * 3: r"eyJmadeupheader\.eyJ\w{12}\.\w{18}",
    "postgres://admin:made!up@db:5432/app": r"postgres://admin:[a-z]{4}![a-z]{2}@db:5432/app",
    PRIVATE_KEY_TEMPLATE.format("MadeUp12" * 8 + "\nab=="): PRIVATE_KEY_TEMPLATE.format(
        r"\w{64}\n[a-z]{2}=="
    ),
}
PII_FREE_TEXTS = [
    "Order 4111111111111112 of 2024-03-04, version 1.2.3.4.5, at 12:30:45, costs 1,299.00.",
    "Released under the Apache License. The token: a small coin. 999.1.1.1 is no address.",
    "my name is not known. The phone 2024-03-04 12 was a Bearer of news at http://host:80/a@b.",
    PRIVATE_KEY_TEMPLATE.format("is how a key starts, and it ends with"),
    "",
]


def run_pii_replacement(spark, texts, key=b"test key"):
    result_df = replace_pii(make_documents_df(spark, list(enumerate(texts))), key)
    return [text for _, text in values(result_df, "doc_id", "text")]


@pytest.fixture(scope="module")
def surrogates(spark):
    texts = run_pii_replacement(
        spark, [f"é {mention}, 小" for mention in FORMATS] + PII_FREE_TEXTS
    )
    assert texts[len(FORMATS) :] == PII_FREE_TEXTS
    return {
        m: re.fullmatch("(?s)é (.*), 小", t)[1]
        for m, t in zip(FORMATS, texts, strict=False)
    }


@pytest.mark.parametrize("mention", FORMATS)
def test_surrogate_preserves_format_script_and_gender(surrogates, mention):
    assert surrogates[mention] != mention and re.fullmatch(
        FORMATS[mention], surrogates[mention]
    )


def test_check_digits_are_valid(surrogates):
    card_number = surrogates["4111 1111 1111 1111"].replace(" ", "")
    assert (
        sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(card_number))
        % 10
        == 0
    )
    iban = surrogates["DE89 3704 0044 0532 0130 00"].replace(" ", "")
    assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def test_surrogates_depend_on_key_but_not_other_documents(spark, surrogates):
    mention = "+1 (702) 555-0742"
    assert (
        run_pii_replacement(spark, [mention])
        == [surrogates[mention]]
        != run_pii_replacement(spark, [mention], b"other")
    )


def test_surrogate_is_consistent_across_entity_variants(spark):
    names_text = (
        "John Smith met Mary Smith. Later Smith thanked Mary, and Mr. Smith left."
    )
    texts = [
        names_text,
        "Smith is a trade.",
        "(702) 555-0742 jo@example.com",
        "702.555.0742 JO@EXAMPLE.COM",
    ]
    names_text, pii_free_text, lowercase_contact, uppercase_contact = (
        run_pii_replacement(spark, texts)
    )
    pattern = r"(\w+) (\w+) met (\w+) \2\. Later \2 thanked \3, and Mr\. \2 left\."
    male_name, surname, female_name = re.fullmatch(pattern, names_text).groups()
    assert (
        male_name in set(GIVEN_NAMES["Latin", "male"].split()) - {"John"}
        and surname != "Smith"
    )
    assert female_name in set(GIVEN_NAMES["Latin", "female"].split()) - {"Mary"}
    assert pii_free_text == "Smith is a trade."
    assert re.sub(r"\W", "", lowercase_contact).upper() == re.sub(
        r"\W", "", uppercase_contact
    )


def test_replaces_standalone_mentions_of_introduced_name(spark):
    (text,) = run_pii_replacement(spark, ["My name is Quuxel. Later Quuxel left."])
    assert re.fullmatch(r"My name is (?!Quuxel)(\w+)\. Later \1 left\.", text)


def test_surrogates_are_unique_and_disjoint_from_originals_in_small_value_space(spark):
    original_ips = [
        f"1.{a}.{b}.{c}"
        for a in range(1, 10)
        for b in range(1, 10)
        for c in range(1, 10)
    ]
    surrogates = run_pii_replacement(spark, original_ips + [original_ips[0]] * 600)
    assert len(set(surrogates)) == len(original_ips) and set(surrogates).isdisjoint(
        original_ips
    )


def test_handles_edge_case_rows(spark):
    long_text = "a" * 300_000 + " jo@example.com" * 5000
    rows = [
        (1, None),
        (None, "jo@example.com"),
        (3, long_text),
        (3, long_text),
        (3, "same id"),
    ]
    result_df = replace_pii(make_documents_df(spark, rows), b"k" * 100)
    summary_df = result_df.selectExpr(
        "doc_id", "n_replaced", "length(text)", "text LIKE '%example%'", "edits"
    )
    assert values(summary_df) == [
        (None, 1, 14, False, "extra"),
        (1, 0, None, None, "extra"),
        (3, 0, 7, False, "extra"),
        *[(3, 5000, len(long_text), False, "extra")] * 2,
    ]
    assert not re.search("Python|Arrow", get_physical_plan(result_df))


def test_handles_empty_input(spark):
    assert run_pii_replacement(spark, []) == []


def test_replaces_pii_in_sample_and_leaves_other_texts_unchanged(spark, sample_dir):
    pii_pattern = re.compile(
        r"\S+@\S+|(?:\d+\.){3}\d+|\(\d+\) \d+-\d+|AKIA\w+|password=\w+|\"\w{40}"
    )
    originals = dict(
        values(queries.read_table(spark, sample_dir, "documents"), "doc_id", "text")
    )
    for doc_id, text in values(
        queries.pii_surrogates(spark, sample_dir), "doc_id", "text"
    ):
        assert not any(
            mention in text for mention in pii_pattern.findall(originals[doc_id])
        )
        assert text == originals[doc_id] or re.search(r"\d|AKIA", originals[doc_id])
