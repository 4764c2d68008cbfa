"""Tests that approximate aggregations stay within their documented error bounds."""

from math import ceil, floor

from casework.analytics import estimates
from casework.statements import load_statement
from tests.records import link
from tests.support import query_duckdb, rows
from tests.tangle import generate_fuzz_records


def test_closure_percentiles_are_within_rank_error(spark, data_dir, exports):
    for source in (
        str(data_dir / "sf0.1"),
        exports(**generate_fuzz_records(seed=3)),
        exports(),
    ):
        _, exact_rows = query_duckdb(
            source,
            f"""SELECT crime_type, list_sort(list(close_date - open_date))
                FROM case_record JOIN ({load_statement("case_crimes")}) USING (case_id)
                WHERE close_date - open_date IS NOT NULL GROUP BY crime_type""",
        )
        approx_rows = rows(estimates.approx_closure_percentiles(spark, source))
        for (crime_type, durations), (label, count, *percentiles) in zip(
            exact_rows, approx_rows, strict=True
        ):
            assert (label, count) == (crime_type, len(durations))
            for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles, strict=True):
                min_rank = max(floor((quantile - 0.005) * count), 1)
                assert (
                    estimate
                    in durations[min_rank - 1 : ceil((quantile + 0.005) * count)]
                )


def test_department_reach_is_within_five_percent(spark, data_dir, exports):
    for source in (
        str(data_dir / "sf0.1"),
        exports(**generate_fuzz_records(seed=3)),
        exports(),
    ):
        _, exact_rows = query_duckdb(
            source,
            """SELECT did, year(scanned_at), count(DISTINCT evidence_id)
               FROM staff_link JOIN personnel USING (personnel_id)
               JOIN chain_of_custody USING (custody_id)
               WHERE link_type = 'part_of' AND evidence_id IS NOT NULL
               GROUP BY did, ROLLUP (year(scanned_at))""",
        )
        approx_rows = rows(estimates.approx_department_reach(spark, source))
        for (*expected_key, exact_count), (*actual_key, estimate) in zip(
            exact_rows, approx_rows, strict=True
        ):
            assert actual_key == expected_key
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_heavy_handlers_counts_duplicates_and_uses_inclusive_threshold(spark, exports):
    links = [link("other", 1)] * 6 + [link("other", 2)] * 3 + [link("other", 3)]
    result_df = estimates.approx_heavy_handlers(
        spark, exports(staff_link=links), min_share=0.3
    )
    assert rows(result_df) == [("other", 1, 10, 6), ("other", 2, 10, 3)]
