"""Tests for the ML models on held-out rows, injected anomalies and empty training data."""

from collections import Counter
from math import isfinite, log2
from random import Random
from statistics import mean, median

import pyarrow.parquet as pq
import pytest

from casework.learning.anomalies import unusual_custody_chains
from casework.learning.closure import predict_closure_days
from casework.learning.handlers import recommend_case_handlers
from casework.learning.technique import infer_missing_technique
from casework.model.vocabulary import TECHNIQUES
from tests.records import analysis, case, day, hour, item, link, transfer
from tests.support import LARGE_DATA_SETTINGS, rows, settings, values
from tests.tangle import generate_fuzz_records


def test_closure_predictions_beat_median_baseline_on_held_out_cases(spark, data_dir):
    cases = predict_closure_days(spark, str(data_dir / "sf0.01")).collect()
    median_days = median(row.actual_days for row in cases if row.subset == "train")
    held_out = [row for row in cases if row.subset == "test"]
    mae = mean(abs(row.predicted_days - row.actual_days) for row in held_out)
    assert mae < 0.7 * mean(abs(median_days - row.actual_days) for row in held_out)


def test_held_out_durations_do_not_leak_into_predictions(spark, exports):
    labels = [
        None,
        [],
        [None],
        ["arson"],
        ["Arson", "fraud"],
        ["fraud", "FRAUD"],
        ["theft"],
    ]

    def predict(held_out_days):
        cases = [
            case(
                n,
                close_date=day(held_out_days if n % 5 == 0 else n * n % 97),
                crime_types=labels[n % 7],
                investigation_tid=n % 3,
            )
            for n in range(-20, 40)
        ]
        result_df = predict_closure_days(spark, exports(case_record=cases))
        return values(result_df.orderBy("case_id"), "predicted_days")

    predictions = predict(held_out_days=0)
    assert predictions == predict(held_out_days=999)
    assert len(set(predictions)) > 1 and all(
        isfinite(days) and days >= 0 for days in predictions
    )


@pytest.mark.parametrize(("durations", "estimate"), [([], 0), ([7], 7), ([0, 8], 2)])
def test_closure_predictions_with_minimal_training_data(
    spark, exports, durations, estimate
):
    cases = [case(n + 1, close_date=day(days)) for n, days in enumerate(durations)]
    cases += [
        case(5, close_date=day(50)),
        case(6, crime_types=["new"], investigation_tid=9),
    ]
    cases += [case(7, close_date=day(-1)), case(8, open_date=None)]
    actual = rows(predict_closure_days(spark, exports(case_record=cases)))
    assert actual[len(durations) :] == [
        (5, "test", 50, estimate),
        (6, "score", None, estimate),
    ]


def test_technique_accuracy_on_held_out_analyses(spark, data_dir):
    analyses = infer_missing_technique(spark, str(data_dir / "sf0.01")).collect()
    held_out = [row for row in analyses if row.subset == "test"]
    assert (
        mean(row.predicted_technique == row.known_technique for row in held_out) > 0.65
    )
    assert {row.predicted_technique for row in analyses} <= {
        name.lower() for name in TECHNIQUES
    }


@pytest.mark.parametrize("held_out_technique", ["Drug testing", "Blood typing"])
def test_technique_model_is_fit_on_training_rows_only(
    spark, exports, held_out_technique
):
    # The findings are synthetic test data.
    examples = {
        1: ("white powder", "Drug testing"),
        2: ("POWDER residue", "drug testing"),
        3: ("packet capture", "Network analysis"),
        5: ("packet log", held_out_technique),
        6: ("filler " * 5_000 + "Packet capture", "Network analysis "),
        7: (None, None),
    }
    records = [
        analysis(n, 1, 1, findings=f, technique_used=t)
        for n, (f, t) in examples.items()
    ]
    result_df = infer_missing_technique(spark, exports(lab_analysis=records))
    assert rows(result_df, "analysis_id", "subset", "predicted_technique")[3:] == [
        (5, "test", "network analysis"),
        (6, "score", "network analysis"),
        (7, "score", "drug testing"),
    ]


def test_falls_back_to_a_known_technique_without_training_rows(spark, exports):
    result_df = infer_missing_technique(
        spark, exports(lab_analysis=[analysis(1, 1, 1)])
    )
    assert rows(result_df) == [(1, "score", None, TECHNIQUES[0].lower())]


def test_injected_anomalies_rank_first_and_report_their_main_aspect(spark, exports):
    normal_chain = [("stored", 9), ("sent to lab", 33), ("destroyed", 57)]
    chains = dict.fromkeys(range(64), normal_chain) | {
        1: [*normal_chain[:2], ("mislaid", 57)],
        2: [*normal_chain[:2], ("destroyed", 57 + 24 * 400)],
        5: [*normal_chain, ("stored", 81)],
    }
    transfers = [
        transfer(
            10 * n + step, n, 1, transfer_reason=reason, scanned_at=hour(scan_hour)
        )
        for n, chain in chains.items()
        for step, (reason, scan_hour) in enumerate(chain)
    ]
    signers = {row["custody_id"]: 1 for row in transfers} | {31: None, 41: 2}
    links = [
        link("part_of", signer, custody_id=n) for n, signer in signers.items() if signer
    ]
    source = exports(
        evidence_items=[item(n, 1) for n in range(70)],
        chain_of_custody=[
            *transfers,
            *transfers[:9],
            transfer(999, None, None),
            transfer(998, 99, 1),
        ],
        staff_link=links + links[:9],
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        scored = unusual_custody_chains(spark, source).collect()
    assert {
        (row.evidence_id, row.main_aspect, row.oddest_custody_id) for row in scored[:5]
    } == {
        (1, "order", 12),
        (2, "timing", 22),
        (3, "handlers", 31),
        (4, "handlers", 41),
        (5, "order", 53),
    }
    scores = [row.anomaly_score for row in scored]
    assert scores == pytest.approx([log2(64)] * 5 + [0] * 59, abs=0.1)


def test_outlier_signer_count_ranks_first(spark, exports):
    signers = {n: range(400 if n == 7 else 4) for n in range(32)}
    # Give all signers equal experience, so the transfers differ only in signature count.
    signers |= {n: range(4, 400) for n in range(100, 131)}
    source = exports(
        evidence_items=[item(n, 1) for n in range(32)],
        chain_of_custody=[transfer(n, n, 1) for n in range(32)],
        staff_link=[
            link("part_of", signer, custody_id=n)
            for n in signers
            for signer in signers[n]
        ],
    )
    first, second = unusual_custody_chains(spark, source).take(2)
    assert (first.evidence_id, first.main_aspect) == (7, "handlers")
    assert (first.anomaly_score, second.anomaly_score) == (
        log2(32),
        round(log2(32 / 31), 4),
    )


def test_recommendations_match_brute_force_scoring(spark, exports):
    records = generate_fuzz_records(seed=8)
    cases = {row["case_id"]: row for row in records["case_record"]}
    links = (row for row in records["staff_link"] if row["link_type"] == "handle")
    history = {
        (row["personnel_id"], row["case_id"])
        for row in links
        if row["case_id"] in cases
    }

    def get_features(case_id):
        labels = filter(
            lambda label: label is not None, cases[case_id]["crime_types"] or []
        )
        return {cases[case_id]["investigation_tid"], *map(str.lower, labels)}

    pair_counts = Counter(
        (pid, feature) for pid, n in history for feature in get_features(n)
    )
    totals = Counter(feature for _, n in history for feature in get_features(n))
    caseloads = Counter(
        pid
        for pid, n in history
        if cases[n]["open_date"] and not cases[n]["close_date"]
    )
    active_personnel = (row for row in records["personnel"] if not row["end_date"])
    detectives = [
        row["personnel_id"] for row in active_personnel if row["handler_id"] is not None
    ]

    def rank_detectives(case_id):
        def sort_key(pid):
            share = max(
                1e-12,
                *(pair_counts[pid, f] / (totals[f] + 2) for f in get_features(case_id)),
            )
            return -share / (1 + caseloads[pid] / 20), pid

        return sorted(detectives, key=sort_key)

    unassigned = {n for n in cases if not cases[n]["close_date"]} - {
        n for _, n in history
    }
    expected = [
        (n, rank, pid)
        for n in unassigned
        for rank, pid in enumerate(rank_detectives(n)[:4], 1)
    ]
    result_df = recommend_case_handlers(spark, exports(**records), top=4)
    assert expected
    assert rows(result_df, "case_id", "rank", "personnel_id") == sorted(expected)


def test_recommendations_beat_popularity_baseline_on_held_out_cases(
    spark, data_dir, exports
):
    records = {
        table: pq.read_table(data_dir / "sf0.01" / f"{table}.parquet").to_pylist()
        for table in ("case_record", "personnel", "staff_link")
    }
    links = [row for row in records["staff_link"] if row["link_type"] == "handle"]
    open_cases = {
        row["case_id"] for row in records["case_record"] if not row["close_date"]
    }
    held_out = set(
        Random(9).sample(sorted(open_cases & {row["case_id"] for row in links}), 200)
    )
    ground_truth = {
        (row["case_id"], row["personnel_id"])
        for row in links
        if row["case_id"] in held_out
    }
    records["staff_link"] = [row for row in links if row["case_id"] not in held_out]

    recommended = rows(
        recommend_case_handlers(spark, exports(**records)), "case_id", "personnel_id"
    )
    top_handlers = Counter(
        row["personnel_id"] for row in records["staff_link"]
    ).most_common(3)
    baseline = {
        (case_id, personnel_id)
        for case_id in held_out
        for personnel_id, _ in top_handlers
    }
    assert len(ground_truth & set(recommended)) > 2 * len(ground_truth & baseline)


@pytest.mark.parametrize(
    "job",
    [
        predict_closure_days,
        infer_missing_technique,
        unusual_custody_chains,
        recommend_case_handlers,
    ],
)
def test_empty_input_returns_no_rows(spark, exports, job):
    assert job(spark, exports()).isEmpty()
