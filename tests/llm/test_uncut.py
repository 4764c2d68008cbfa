import random
from itertools import accumulate

from casework.llm.uncut import OriginalTextMatcher
from tests.llm.samples import (
    documents,
    assign_doc_ids,
    random_text,
    make_dirty_documents,
    with_edge_case_texts,
    words_of,
)
from tests.support import make_df, rows

SPANS_SCHEMA = "doc_id long, byte_start long, byte_end long"


def retained_byte_mask(original: str, trimmed: str) -> list[bool]:
    """Flag each byte of the original that is in a non-blank line also present in the trimmed text."""
    retained_lines = set(filter(words_of, trimmed.split("\n")))
    mask = []
    for line in original.split("\n"):
        mask += [line in retained_lines] * len(line.encode()) + [False]
    return mask


def test_partly_kept_spans_match_byte_mask_reference(spark):
    rng = random.Random(0)
    line_pool = ["", " ", "é😀", *(random_text(seed, 2) for seed in range(12))]
    lines_per_doc = [
        ["first", *rng.choices(line_pool, k=10), "last"] for _ in range(20)
    ]
    originals = assign_doc_ids("\n".join(lines) for lines in lines_per_doc)
    trimmed = assign_doc_ids("\n".join(lines[::4]) for lines in lines_per_doc)
    masks = {
        doc_id: retained_byte_mask(originals[doc_id], trimmed[doc_id])
        for doc_id in trimmed
    }
    spans = [
        (doc_id, start, start + length)
        for doc_id in trimmed
        for start in range(len(masks[doc_id]))
        for length in (1, 2, 9)
    ]
    expected = [
        (doc_id, start, end)
        for doc_id, start, end in spans
        if any(masks[doc_id][start:end])
    ]

    # Unchanged documents and those without words do not count as trimmed. Duplicate spans are allowed.
    untrimmed = with_edge_case_texts({20: "not cut"})
    spans += [(doc_id, 0, 1) for doc_id in (*untrimmed, None, 0)]
    matcher = OriginalTextMatcher(
        *(
            make_dirty_documents(spark, texts | untrimmed)
            for texts in (trimmed, originals)
        )
    )
    assert rows(matcher.texts) == list(originals.items())
    assert rows(matcher.partly_kept(make_df(spark, SPANS_SCHEMA, spans))) == [
        (0, 0, 1),
        *expected,
    ]
    assert rows(matcher.partly_kept(make_df(spark, SPANS_SCHEMA, []))) == []


def test_handles_long_text_with_span_on_every_line(spark):
    lines = [f"{n} {random_text(n % 10, 15)}" for n in range(30_000)]
    line_offsets = list(
        accumulate((len(line.encode()) + 1 for line in lines), initial=0)
    )
    spans = [(1, start + 2, start + 30) for start in line_offsets[:-1]]
    matcher = OriginalTextMatcher(
        *(
            documents(spark, {1: "\n".join(doc_lines)})
            for doc_lines in (lines[::3], lines)
        )
    )
    assert rows(matcher.partly_kept(make_df(spark, SPANS_SCHEMA, spans))) == spans[::3]
