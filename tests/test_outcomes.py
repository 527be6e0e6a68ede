from cutline.plans.outcomes import attach_outcomes
from cutline.sources.schemas import SCORE_LOG
from tests.builders import day, frame, line, log
from tests.compare import list_files, collect_sorted_tuples


def test_outcomes_wait_for_label_horizon_and_update_on_late_data(spark, folder):
    score_rows = [(1, 1, 0), (2, 2, 0), (3, 1, 5), (4, 3, 0)]
    predictions = frame(
        spark,
        SCORE_LOG,
        [
            (score_id, "a", customer_id, day(t), 0.5)
            for score_id, customer_id, t in score_rows
        ],
    )
    lines = [line(1, "1", day(10)), line(3, "2", day(30))]

    def run(run_no):
        outcomes = attach_outcomes(predictions, log(spark, lines), folder, run_no)
        return [row[-3:] for row in collect_sorted_tuples(outcomes)]

    assert run(1) == [(1, 1, False), (0, 1, False), (None, None, False), (0, 1, False)]
    lines += [line(2, "late", day(29), loaded=day(40)), line(9, "C3", day(35))]
    expected = [(1, 1, False), (1, 1, True), (1, 2, False), (0, 1, False)]
    assert run(2) == expected
    files_before_rerun = list_files(folder)
    assert run(2) == expected and list_files(folder) == files_before_rerun
    assert run(3) == expected
