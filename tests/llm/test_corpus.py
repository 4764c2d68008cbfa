from itertools import permutations

from casework.llm.corpus import deduplicate_by_key
from tests.support import make_df


def test_deduplicate_by_key_is_independent_of_row_order(spark):
    duplicates = [
        ("b", "web", {"n": 1}),
        ("b", "web", {"n": 2}),
        ("b", "book", None),
        ("a", "zz", {}),
    ]
    records = [
        (doc_id, *row)
        for doc_id, order in enumerate(permutations(duplicates))
        for row in order
    ]
    docs = make_df(
        spark, "doc_id long, text string, source string, tags map<string, int>", records
    )
    actual = deduplicate_by_key(docs).orderBy("doc_id").collect()
    assert actual == [(doc_id, "b", "web", {"n": 2}) for doc_id in range(24)]
