import os
import random
from collections import Counter

import pytest

from casework.llm import line_dedup
from casework.llm.line_dedup import (
    remove_repeated_lines,
    find_repeated_line_runs,
    deduplicate_lines,
)
from casework.llm.suffix_array import SUFFIX_ORDER_COLUMNS, sort_suffixes, with_lcp
from casework.sources.scratch import ScratchSpace
from tests.llm.samples import (
    collect_by_id,
    documents,
    assign_doc_ids,
    make_dirty_documents,
    with_edge_case_texts,
    words_of,
)
from tests.support import LARGE_DATA_SETTINGS, make_df, rows, settings


def is_phrase(line: str) -> bool:
    is_code = (
        line[:1] in " \t" or set(line) & set("{};=") or line.rstrip().endswith(":")
    )
    return (
        not is_code and sum(any(map(str.isalpha, word)) for word in words_of(line)) >= 3
    )


def split_line_units(text: str | None) -> list[list[str]]:
    """Split the text into units of one line plus any blank lines that follow it."""
    units = []
    for line in (text or "").split("\n"):
        if words_of(line) or not units:
            units.append([])
        units[-1].append(line)
    return units


def find_boilerplate(texts: dict, many_documents: int, edge_lines: int) -> set[str]:
    doc_freq = Counter()
    observed_interior = Counter()
    expected_interior = Counter()
    for text in texts.values():
        lines = [unit[0] for unit in split_line_units(text)]
        interior_counts = Counter(lines[edge_lines:-edge_lines])
        interior_permille = 1000 * interior_counts.total() // len(lines)
        for line, count in Counter(lines).items():
            doc_freq[line] += 1
            observed_interior[line] += 1000 * interior_counts[line] // count
            expected_interior[line] += interior_permille
    frequent_phrases = (
        line
        for line in doc_freq
        if is_phrase(line) and doc_freq[line] >= many_documents
    )
    return {
        line
        for line in frequent_phrases
        if 2 * observed_interior[line] <= expected_interior[line]
    }


def brute_force_line_dedup(
    texts: dict,
    min_lines: int,
    long_line: int,
    many_documents: int = 20,
    edge_lines: int = 3,
) -> dict[int, tuple]:
    boilerplate = find_boilerplate(texts, many_documents, edge_lines)
    seen = set()
    result = {}
    for doc_id in sorted(texts):
        units = split_line_units(texts[doc_id])
        lines, removed = [unit[0] for unit in units], set()
        alnum_indices = [
            i for i, line in enumerate(lines) if any(map(str.isalnum, line))
        ]
        for rank, i in enumerate(alnum_indices):
            line, run_ends = lines[i], set(alnum_indices[rank + min_lines - 1 :][:1])
            if line in boilerplate or len(line.strip()) >= long_line:
                run_ends.add(i)
            for run in (tuple(lines[i : end + 1]) for end in run_ends):
                removed.update(range(i, i + len(run)) if run in seen else ())
                seen.add(run)
        retained_lines = [
            line for i, unit in enumerate(units) if i not in removed for line in unit
        ]
        result[doc_id] = (
            "\n".join(retained_lines),
            len(removed),
            sum(i - 1 not in removed for i in removed),
        )
    return result


def test_suffix_array_and_lcp_match_brute_force(spark):
    rng = random.Random(0)
    sequences = [
        "".join(rng.choices("aab ", (9, 9, 9, 1), k=rng.randrange(30)))
        for _ in range(25)
    ]
    sequences += ["a" * 30, "ab" * 15, "ab" * 15, "a" * 17 + "b"]
    suffixes = sorted(
        (sequence[position:].split()[0], doc_id, position)
        for doc_id, sequence in enumerate(sequences)
        for position, letter in enumerate(sequence)
        if letter != " "
    )
    prev_suffixes = ["", *(suffix for suffix, _, _ in suffixes)]
    expected = [
        (doc_id, position, len(os.path.commonprefix([suffix, prev_suffix])))
        for (suffix, doc_id, position), prev_suffix in zip(
            suffixes, prev_suffixes, strict=False
        )
    ]
    records = [
        (doc_id, position, ord(suffix[0])) for suffix, doc_id, position in suffixes
    ]
    symbols = make_df(spark, "doc_id long, position int, symbol long", records)
    with settings(spark, LARGE_DATA_SETTINGS), ScratchSpace(spark) as scratch:
        actual = with_lcp(sort_suffixes(symbols, scratch), scratch).orderBy(
            *SUFFIX_ORDER_COLUMNS
        )
        assert actual.select("doc_id", "position", "lcp").collect() == expected


@pytest.mark.parametrize(
    ("min_lines", "many_documents", "edge_lines"),
    [(1, 1000, 3), (3, 1000, 3), (3, 28, 8), (3, 10, 1)],
)
def test_remove_repeated_lines_matches_brute_force(
    spark, min_lines, many_documents, edge_lines
):
    rng = random.Random(min_lines)
    pool = ["a", "b", "a b c", "d e f\r", " d e f", "}", "", " \t"]
    pool += ["a rather long line", "x" * 200_000]
    weights = [10] * 8 + [3, 0.5]
    texts = assign_doc_ids(
        "\n".join(rng.choices(pool, weights, k=rng.randrange(16))) for _ in range(50)
    )
    texts = with_edge_case_texts(
        texts | assign_doc_ids(["f\n" * 8, texts[3], texts[4]], 100)
    )
    options = {"min_lines": min_lines, "long_line": 15}
    options |= {"many_documents": many_documents, "edge_lines": edge_lines}
    deduped = remove_repeated_lines(make_dirty_documents(spark, texts), **options)
    assert collect_by_id(
        deduped, "text", "n_removed", "n_runs"
    ) == brute_force_line_dedup(texts, **options)


def test_duplicate_segments_are_excluded_from_suffix_array(spark, monkeypatch):
    symbol_counts = []

    def spy_sort_suffixes(symbols, scratch):
        symbol_counts.append(symbols.count())
        return sort_suffixes(symbols, scratch)

    monkeypatch.setattr(line_dedup, "sort_suffixes", spy_sort_suffixes)
    lines = [f"line {n}" for n in range(100)]
    excerpts = [
        lines[10:14],
        ["a", "b"],
        ["a", "b", "new", "a", "b"],
        ["}", *lines, "}"],
    ]
    texts = assign_doc_ids(map("\n".join, excerpts + excerpts[-1:] * 300))
    with settings(spark, LARGE_DATA_SETTINGS):
        deduped = remove_repeated_lines(documents(spark, texts))
    assert collect_by_id(
        deduped, "text", "n_removed", "n_runs"
    ) == brute_force_line_dedup(texts, 3, 40)
    # Four lines and the brace each occur twice across the distinct segments.
    assert symbol_counts == [10]


def test_removes_short_phrases_with_high_document_frequency(spark):
    # The page texts are synthetic.
    bodies = assign_doc_ids(
        f"story {doc_id}\nSo it goes.\nend {doc_id}" for doc_id in range(19)
    )
    bodies[19] = "story 19"
    bodies[1] += "".join(f"\nverse {verse}\nla la la" for verse in range(25))
    page_template = "Skip to content\n{}\nShare this page\nBack to top"
    texts = {doc_id: page_template.format(body) for doc_id, body in bodies.items()}
    actual = collect_by_id(deduplicate_lines(documents(spark, texts)), "text")
    assert actual == {
        doc_id: (text,) for doc_id, text in (bodies | {0: texts[0]}).items()
    }


def test_keeps_common_body_sentence_and_removes_rare_footer(spark):
    # The stories are synthetic.
    def make_story(n: int) -> str:
        rng = random.Random(n)
        lines = [f"story {n} part {part}" for part in range(rng.randint(1, 20))]
        lines.insert(rng.randint(0, len(lines)), "I do not know.")
        return "\n".join(lines)

    stories = assign_doc_ids(map(make_story, range(1000)))
    footer = "Tell your friends"
    texts = stories | {doc_id: f"{stories[doc_id]}\n{footer}" for doc_id in range(25)}
    # A document counts only once, no matter how often the footer appears in its body.
    verses = [f"verse {n}" for n in range(500)]
    repeated_footer_doc = {1000: f"\n{footer}\n".join(verses)}
    actual = collect_by_id(
        deduplicate_lines(documents(spark, texts | repeated_footer_doc)), "text"
    )
    expected = stories | {0: texts[0], 1000: "\n".join(verses)}
    assert actual == {doc_id: (text,) for doc_id, text in expected.items()}


def test_preserves_code_structure_and_removes_footer(spark):
    def make_source_file(n: int) -> str:
        blocks = [
            f"if x == {n}:",
            f"    y = {n}",
            "else:",
            f"    y = -{n}",
            "Yes.",
            f"f{n}() {{",
        ]
        blocks += [
            "  if (x > y) {",
            f"    g({n});",
            "  } else if (x) {",
            f"    for (;{n};) {{",
        ]
        return "\n".join([*blocks, "    }", "  }", "}"])

    files = assign_doc_ids(map(make_source_file, range(1000)))
    texts = {doc_id: f"{text}\nAll rights reserved" for doc_id, text in files.items()}
    actual = collect_by_id(
        deduplicate_lines(documents(spark, texts | {1000: files[7]})), "text"
    )
    assert actual == {
        doc_id: (text,) for doc_id, text in (files | {0: texts[0]}).items()
    }


def test_finds_maximal_runs_and_ignores_short_repeats(spark):
    texts = {1: "a\nb\nc\nd\n}", 2: "new\na\n\nb\nc\nd\nother\n}", 3: "b\nc\nmore"}
    assert rows(find_repeated_line_runs(documents(spark, texts))) == [(2, 1, 5)]
