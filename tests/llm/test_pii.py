"""All names, addresses, numbers and credentials in these tests are synthetic."""

import random
import re

from casework.llm.pii import find_personal_data, redact
from tests.llm.samples import (
    collect_by_id,
    documents,
    assign_doc_ids,
    random_text,
    make_dirty_documents,
    with_edge_case_texts,
)
from tests.support import make_df, rows


def _digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _is_card(value: str) -> bool:
    digits = _digits(value)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and checksum % 10 == 0


BASELINE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(float, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 8 <= len(_digits(value)) <= 15),
}


def find_baseline_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASELINE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_base_spans_match_baseline_regexes(spark):
    rng = random.Random(0)
    fragments = [
        "a@b.co",
        "4111 1111-1111 1111",
        "10.0.000255.7",
        "1.2.3.256",
        "+1 (555) 010-0000",
    ]
    fragments += [*"@.+-_ 😀é\n", " ", " ", "7", "x", "x@y", "1.2.3.4.5.6.7.8"]
    texts = assign_doc_ids(
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(400)
    )
    texts = with_edge_case_texts(
        texts | {500: "a@b.c_d@e.f+g@h.i", 501: "9" * 400 + ".1.1.1"}
    )
    spans_df = find_personal_data(make_dirty_documents(spark, texts)).filter("base")
    expected = sorted(
        (doc_id, *span)
        for doc_id, text in texts.items()
        for span in find_baseline_spans(text)
    )
    assert {kind for _, kind, *_ in expected} == set(BASELINE_RULES)
    assert rows(spans_df, "doc_id", "kind", "start", "end") == expected


def test_long_repetitive_input_does_not_hang_or_overflow(spark):
    prefixes = [
        "a" * 300_000,
        "1" * 300_000,
        "1 " * 150_000,
        "1." * 150_000 + "x",
        "Aa " * 100_000,
    ]
    texts = assign_doc_ids(f"{prefix} and x@y.org" for prefix in prefixes) | {
        9: "x@y" + ".z" * 100_000
    }
    spans_df = find_personal_data(documents(spark, texts)).filter("kind = 'email'")
    assert collect_by_id(spans_df, "end") == {
        doc_id: (len(text),) for doc_id, text in texts.items()
    }


def test_classifier_detects_likely_pii_without_false_positives(spark):
    pii_cases = [
        ("call me on ", "(555) 010-4477", "phone"),
        ("Her SSN is ", "219-09-9999", "ssn"),
        ("signed by Dr. ", "Maria Quillfeather", "name"),
        ("write to ", "jo.doe [at] mail [dot] org", "email"),
        ("credit card ", "4111 1111 1111 1112", "card"),
        ("with password=", "hunter2hunter2", "secret"),
        ('token = "', "0123456789abcdef0123456789abcdef01234567", "secret"),
        ("reach ", "+1 (555) 010-4477", "phone"),
    ]
    non_pii_texts = [
        "General Public License, version 3.",
        "see commit 89abcdef0123456789abcdef0123456789abcdef",
        "ISBN 978-0-00-000000-2 of 2021-03-04",
        "build 10.0.19041.1288",
        "order 9807915762804491",
        "a donaudampfschifffahrtsgesellschaft in New Zealand: wonderful",
    ]
    texts = [
        f"{random_text(1, 9)} {prefix}{value} {random_text(2, 9)}"
        for prefix, value, _ in pii_cases
    ]
    texts = assign_doc_ids(
        texts + non_pii_texts + [random_text(seed, 200) for seed in range(20)]
    )
    spans = rows(
        find_personal_data(documents(spark, texts)), "doc_id", "start", "end", "kind"
    )
    actual = [(texts[doc_id][start:end], kind) for doc_id, start, end, kind in spans]
    assert actual == [(value, kind) for _, value, kind in pii_cases]


def test_redact_replaces_overlapping_spans(spark):
    docs_df = documents(spark, {1: "😀 a@b.co, 1.2.3.4@x.io!", 2: "nothing", 3: None})
    spans = [(1, "email", 2, 8), (1, "email", 10, 22), (1, "ip", 10, 17)]
    spans_df = make_df(spark, "doc_id long, kind string, start long, end long", spans)
    assert rows(redact(docs_df, spans_df)) == [
        (1, "😀 [email], [ip][email]!"),
        (2, "nothing"),
        (3, ""),
    ]


def test_redact_handles_long_text_with_many_spans(spark):
    docs_df = documents(spark, {1: "é😀 a@b.co\n" * 100_000})
    spans_df = spark.range(100_000).selectExpr(
        "1L", "'email'", "10 * id + 3", "10 * id + 9"
    )
    redacted_df = redact(docs_df, spans_df.toDF("doc_id", "kind", "start", "end"))
    assert rows(redacted_df) == [(1, "é😀 [email]\n" * 100_000)]
