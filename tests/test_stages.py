"""Jobs that read an ingested text log, stored splits or stored vectors."""

import pytest

from clickloom import Descent
from clickloom.plans import ingest, onehot, scoring
from clickloom.plans.experiment import run_experiment
from clickloom.sources.memory import create_local_df
from tests import by_hand
from tests.support import assert_same_rows, collect_rows

SHORT_DESCENT = Descent(iterations=3)
LINES = [f"{n % 3 // 2}\t{n % 6}\t{n % 5}" for n in range(60)] + ["label\ta\tb"]


def test_experiment_rejects_resume_with_different_input(spark, tmp_path):
    log_df = create_local_df(spark, enumerate(LINES), "row_id long, line string")
    report = collect_rows(run_experiment(spark, log_df, tmp_path, SHORT_DESCENT))
    assert_same_rows(
        run_experiment(spark, log_df.repartition(3), tmp_path, SHORT_DESCENT), report
    )
    with pytest.raises(ValueError, match="holds results for"):
        run_experiment(
            spark, log_df.replace(LINES[0], LINES[1]), tmp_path, SHORT_DESCENT
        )


def test_scores_every_line_of_raw_or_ingested_text_log(spark, odd, tmp_path):
    (tmp_path / "text").mkdir()
    (tmp_path / "text" / "a.txt").write_text("1\ta,b\n\n?,a\n")
    (tmp_path / "text" / "b.txt").write_text("0.0\n1\ta,b")
    parsed = [(1.0, "ab"), (None, ""), (None, "a"), (0.0, ""), (1.0, "ab")]
    rows = [
        by_hand.Impression(0, None, None, label, (*enumerate(v),))
        for label, v in parsed
    ]
    probabilities = (
        by_hand.read_stored_model(odd).probabilities(by_hand.hashed(rows)).tolist()
    )
    expected = [
        (row_id, row.label, probabilities[row_id]) for row_id, row in enumerate(rows)
    ]
    ingest.ingest_text_log(spark, tmp_path / "text", tmp_path / "ingested")
    for location in ("text", "ingested", "ingested/lines"):
        assert_same_rows(
            scoring.score_text_log(spark, tmp_path / location, catalog=odd), expected
        )
    single_file_df = scoring.score_text_log(
        spark, tmp_path / "text" / "a.txt", catalog=odd
    )
    assert_same_rows(single_file_df, expected[:3])
