import random
import re
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from casework.llm.kernels.diagonals import find_shared_ends
from casework.llm.kernels.spelling import TokenizerAdapter, split_into_words
from casework.llm.queries import ALIGNED_TOKENIZERS
from casework.llm.token_alignment import (
    align_tokens,
    count_links,
    describe_alignments,
    explode_token_groups,
)
from tests.llm.samples import (
    documents,
    assign_doc_ids,
    random_text,
    make_dirty_documents,
    with_edge_case_texts,
)
from tests.llm.test_packing import tokenizer_file
from tests.support import rows

TEXT_FRAGMENTS = [
    *"aaSé İß1.,' \n\t\r\x00\x1c\x85\xa0\xad\u0301\u2003\u3000漢😀",
    " ",
    " ",
    " the",
    "'s",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<s>", "<0x41>", "Ġ"]


def tokenizer_paths() -> list[str]:
    return [tokenizer_file(name) for name in ALIGNED_TOKENIZERS]


def random_texts(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 30))) for _ in range(count)
    ]


@cache
def tokenizers() -> tuple[Tokenizer, SentencePieceProcessor]:
    tokenizer_a = Tokenizer.from_file(tokenizer_paths()[0])
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(model_file=tokenizer_paths()[1])


def brute_force_token_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    if not text:
        return []
    tokenizer_a, tokenizer_b = tokenizers()
    encoded_a, encoded_b = tokenizer_a.encode(
        f" {text}", add_special_tokens=False
    ), tokenizer_b.encode(text)
    pieces = [
        bytes.fromhex(piece[3:5]) if re.fullmatch("<0x..>", piece) else piece.encode()
        for piece in (
            raw_piece.replace("▁", " ")
            for raw_piece in tokenizer_b.id_to_piece(encoded_b)
        )
    ]
    if b"".join(pieces) != f" {text}".encode():
        return []
    # Tokenizer A's vocabulary uses one character per byte, so len() gives a token's byte length.
    ends_a, ends_b = (
        {
            end: count
            for count, end in enumerate(accumulate(map(len, tokens), initial=0))
        }
        for tokens in (encoded_a.tokens, pieces)
    )
    boundaries, encoded_a = sorted(ends_a.keys() & ends_b.keys()), encoded_a.ids
    return [
        (encoded_a[ends_a[start] : ends_a[end]], encoded_b[ends_b[start] : ends_b[end]])
        for start, end in pairwise(boundaries)
    ]


def brute_force_alignment_stats(texts: dict) -> list[tuple]:
    groups_by_doc = {
        doc_id: brute_force_token_groups(text) for doc_id, text in sorted(texts.items())
    }
    link_counts = Counter(
        (a[-1], b[-1]) for groups in groups_by_doc.values() for a, b in groups
    )
    max_counts = Counter()
    for (_, b), count in link_counts.items():
        max_counts[b] = max(max_counts[b], count)

    def summarize_groups(groups: list) -> tuple:
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        token_counts = (sum(len(group[side]) for group in groups) for side in (0, 1))
        n_best = sum(link_counts[a[-1], b[-1]] == max_counts[b[-1]] for a, b in groups)
        count_sum = sum(link_counts[a[-1], b[-1]] for a, b in groups)
        digest = sha256(serialized.encode()).hexdigest() if groups else ""
        return *token_counts, len(groups), len(groups), n_best, count_sum, digest

    return [
        (doc_id, *summarize_groups(groups)) for doc_id, groups in groups_by_doc.items()
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.text("ab=", min_size=1, max_size=5), st.integers(1, 150)),
        max_size=9,
    )
)
def test_diagonal_skipping_finds_exactly_the_shared_end_offsets(segments):
    boundary_labels = np.array(
        list("".join(pattern * repeats for pattern, repeats in segments) + "=")
    )
    ends_a = np.flatnonzero(boundary_labels != "b")
    ends_b = np.flatnonzero(boundary_labels != "a")
    for ends, shared_mask in zip(
        (ends_a, ends_b), find_shared_ends(ends_a, ends_b), strict=True
    ):
        assert (
            ends[shared_mask].tolist()
            == np.flatnonzero(boundary_labels == "=").tolist()
        )


def test_per_word_encoding_matches_full_text_encoding():
    texts = pa.array([f" {text}" for text in random_texts(4000, seed=0)])
    for path in tokenizer_paths():
        adapter = TokenizerAdapter(Path(path).read_bytes())
        full_encoding = adapter.encode(texts)
        assert adapter.encode(split_into_words(texts)).equals(full_encoding)
        assert adapter.spell(full_encoding).cast(pa.string()).equals(texts)


def test_alignment_stats_match_brute_force_with_dirty_rows(spark):
    texts = [
        *random_texts(300, seed=1),
        random_text(0, 40_000, line_words=9),
        "ab" * 3000,
        " " * 500,
    ]
    texts = with_edge_case_texts(
        assign_doc_ids([*texts, *texts[:5], "a ▁ is read as a space", " "])
    )
    aligned_df = align_tokens(
        make_dirty_documents(spark, texts), *tokenizer_paths(), by_word=True
    )
    actual = rows(describe_alignments(aligned_df, count_links(aligned_df)))
    assert actual == brute_force_alignment_stats(texts)
    assert sum(row[1:] == (0, 0, 0, 0, 0, 0, "") for row in actual) == 5


def test_token_groups_are_ordered_and_tied_links_are_all_marked_best(spark):
    texts = {1: "Tokenizers disagree 12345 times", 2: None, 3: "😀 9, 19"}
    aligned_df = align_tokens(documents(spark, texts).coalesce(1), *tokenizer_paths())
    assert rows(explode_token_groups(aligned_df)) == [
        (doc_id, position, *group)
        for doc_id, text in texts.items()
        for position, group in enumerate(brute_force_token_groups(text))
    ]
    links_df = count_links(aligned_df)
    nine_token_id = tokenizers()[1].piece_to_id("9")
    assert rows(links_df.filter(f"id_b = {nine_token_id}"), "count", "best") == [
        (1, True),
        (1, True),
    ]
    assert (
        rows(describe_alignments(aligned_df, links_df.limit(0)), "n_best", "count_sum")
        == [(0, 0)] * 3
    )
