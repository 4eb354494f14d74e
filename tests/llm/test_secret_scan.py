"""Test secret detection and redaction. All credentials here are fake test data."""

import hashlib
import random
import string

import pytest

from tests.helpers import to_multiset
from tests.llm.corpora import DOCUMENTS_SCHEMA, LONG, apply_to_texts
from vitrine.llm.secret_scan import SecretScanner, redact_secrets
from vitrine.storage import create_small_dataframe


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner()


def random_string(seed, length=32, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def test_patterns_use_code_point_offsets_and_ignore_short_matches(spark, scanner):
    cases = {
        '\U0001f600 API_Key" = "correct-horse"': [("assign", 14, 27)],
        "token: short, secret=elevenchars": [],
        "to\u212aen=correct-horse": [],
        "AKIA" + "EXAMPLE" * 2 + " AKIA" + "EXAMPLE": [("access", 0, 18)],
        "abcdef012345678 abcdef0123456789": [("hex", 16, 32)],
        "passwd=" + "ab" * 8: [("assign", 7, 23), ("hex", 7, 23)],
        LONG + " " + "0" * 16: [("hex", len(LONG) + 1, len(LONG) + 17)],
        "": [],
        None: [],
    }
    assert apply_to_texts(spark, cases, scanner.spans) == list(cases.values())


def test_random_strings_are_detected_by_tokenization(spark, scanner):
    results = apply_to_texts(
        spark, [f"use {random_string(n)} here" for n in range(300)], scanner.spans
    )
    assert sum(spans == [("random", 4, 36)] for spans in results) >= 0.95 * len(results)


@pytest.mark.parametrize(
    "alphabet",
    [string.ascii_uppercase + "234567", string.ascii_lowercase + string.digits],
    ids=["base 32", "base 36"],
)
def test_single_case_keys_are_not_misclassified_as_identifiers(
    spark, scanner, alphabet
):
    results = apply_to_texts(
        spark, [random_string(n, 32, alphabet) for n in range(300)], scanner.spans
    )
    assert sum(("random", 0, 32) in spans for spans in results) >= 0.95 * len(results)


def test_digests_and_identifiers_are_not_flagged_as_random(spark, scanner):
    non_secrets = [
        hashlib.sha256(b"file").hexdigest().upper(),
        hashlib.sha1(b"file").hexdigest(),
        "sha384-" + random_string(1, 64),
        "123e4567-e89b-12d3-a456-426614174000",
        "AbstractSingletonProxyFactoryBean",
        "MAX_UTF8_BUFFER_SIZE_2048",
        "glTexImage2DMultisample",
        "PBKDF2WithHmacSHA256",
        "x86_64-unknown-linux-gnu",
        "usr/local/lib/python3/site-packages",
        "Donaudampfschifffahrt",
        "+1-555-0100-555-0199",
    ]
    results = apply_to_texts(spark, non_secrets, scanner.spans)
    assert [span.kind for spans in results for span in spans] == ["hex"]


def test_redaction_masks_values_and_updates_length(spark, scanner):
    text = f'{random_string(3)} \xe9 token = "{"ab" * 10}", then {"1" * 16}'
    masked_text = '[SECRET] \xe9 token = "[SECRET]", then [SECRET]'
    docs = create_small_dataframe(
        spark, [(1, text, "en", "a", len(text))], DOCUMENTS_SCHEMA
    )
    redacted_df = redact_secrets(docs, scanner)

    assert to_multiset(redacted_df) == to_multiset(
        [(1, masked_text, "en", "a", len(masked_text))]
    )
    assert to_multiset(redact_secrets(redacted_df, scanner)) == to_multiset(redacted_df)


def test_edge_case_rows_without_secrets_are_unchanged(odd_docs, no_docs, scanner):
    assert to_multiset(redact_secrets(odd_docs, scanner)) == to_multiset(odd_docs)
    assert redact_secrets(no_docs, scanner).isEmpty()
