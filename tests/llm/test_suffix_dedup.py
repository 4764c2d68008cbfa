import random
from collections import Counter

import pytest

from casework.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.samples import (
    collect_by_id,
    documents,
    replace_words,
    assign_doc_ids,
    random_text,
    make_dirty_documents,
    with_edge_case_texts,
)
from tests.support import LARGE_DATA_SETTINGS, settings

COLUMNS = ("kept", "n_bytes", "n_removed", "n_spans")


def brute_force_suffix_dedup(texts: dict, depth: int) -> dict[int, tuple]:
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    window_hashes = {
        doc_id: [hash(data[i : i + depth]) for i in range(len(data) - depth + 1)]
        for doc_id, data in encoded.items()
    }
    counts = Counter(
        window_hash for hashes in window_hashes.values() for window_hash in hashes
    )
    result = {}
    for doc_id, data in encoded.items():
        removed_mask = bytearray(len(data))
        for i, window_hash in enumerate(window_hashes[doc_id]):
            if counts[window_hash] > 1:
                removed_mask[i : i + depth] = b"\x01" * depth
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removed_mask, strict=True)
            if not is_removed
        )
        result[doc_id] = (
            kept_bytes,
            len(data),
            sum(removed_mask),
            (b"\x00" + removed_mask).count(b"\x00\x01"),
        )
    return result


@pytest.mark.parametrize(
    ("depth", "task_suffixes"), [(1, 10**6), (11, 10**6), (17, 40)]
)
def test_handles_dense_repeats_over_small_alphabet(spark, depth, task_suffixes):
    rng = random.Random(depth)
    texts = assign_doc_ids(
        "".join(rng.choices("aaé", k=rng.randrange(90))) for _ in range(40)
    )
    texts = with_edge_case_texts(
        texts | assign_doc_ids(["z" * depth, "y" * (depth + 1), "xw" * 900], 100)
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        deduplicated_df = remove_repeated_bytes(
            make_dirty_documents(spark, texts), depth, task_suffixes
        )
        assert collect_by_id(deduplicated_df, *COLUMNS) == brute_force_suffix_dedup(
            texts, depth
        )


@pytest.mark.parametrize("task_suffixes", [10**6, 300])
def test_handles_duplicates_shared_passages_and_long_texts(spark, task_suffixes):
    base_text = random_text(1, 200)
    long_text = random_text(3, 40_000)
    passage = random_text(2, 60).encode("ascii", "ignore").decode()
    texts = [
        f"{random_text(seed, 30)}\n{passage}{random_text(-seed, 5)}"
        for seed in range(10, 60)
    ]
    texts += (
        [base_text] * 20
        + [replace_words(base_text, 7 * i) for i in range(20)]
        + [long_text, long_text[90_000:]]
    )
    for size, delimiters in ((199, "12"), (200, "34")):
        shared_text = random_text(size, 90).encode("ascii", "ignore").decode()[:size]
        texts += [f"{delimiter}{shared_text}{delimiter}" for delimiter in delimiters]
    texts = assign_doc_ids(texts)
    actual = collect_by_id(
        remove_repeated_bytes(documents(spark, texts), 200, task_suffixes), *COLUMNS
    )
    assert actual == brute_force_suffix_dedup(texts, 200)
    assert [actual[doc_id][2] for doc_id in list(texts)[-4:]] == [0, 0, 200, 200]
