import pytest

from farpoint.cli import main
from farpoint.jobs.datasets import Dataset, quarantine_bad_rows
from tests import brute_force
from tests.frames import make_df, collect_sorted_tuples

POINTS = {
    str(key): vector for key, vector in brute_force.make_edge_case_points(150).items()
}
OUTLIERS = {key for key in POINTS if int(key) % 47 == 1}


def write_points_csv(path, points, id_column="id"):
    rows = (
        f"{x},{key},{y},{z},{int(key in OUTLIERS)}" for key, (x, y, z) in points.items()
    )
    # The last line is intentionally invalid.
    path.write_text("\n".join([f"x,{id_column},y,z,label", *rows, "1,broken,n/a,1,0"]))
    return str(path)


def parse_printed_rows(capsys):
    lines = (
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    )
    return [line.replace("|", " ").split() for line in lines]


@pytest.fixture
def dataset(tmp_path):
    return write_points_csv(tmp_path / "data.csv", POINTS)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "result")


@pytest.mark.parametrize("command", ["online --batches 2", "samples --fractions 0.5 1"])
def test_report_commands_print_a_line_per_run(spark, dataset, folder, capsys, command):
    name, *options = command.split()
    main([name, dataset, folder, *options])
    lines = parse_printed_rows(capsys)
    assert len(lines) == 3 and "specificity" in lines[0]


def test_evaluate_command_reads_a_saved_result(spark, dataset, folder, capsys):
    main(["pivot", dataset, folder, "--pivot-fraction", "0"])
    main(["evaluate", dataset, folder])
    flagged = brute_force.find_anomalies(
        brute_force.scores(brute_force.neighbor_lists(POINTS, 5))
    )
    tp, tn, fp, fn = map(int, parse_printed_rows(capsys)[-1][:4])
    assert (tp, fp) == (len(flagged & OUTLIERS), len(flagged - OUTLIERS))
    assert tp + tn + fp + fn == len(POINTS)


def test_quarantine_command_counts_by_reason(spark, dataset, folder, capsys):
    main(["quarantine", dataset, folder])
    assert parse_printed_rows(capsys) == [["reason", "n_rows"], ["bad_number", "1"]]
    assert spark.read.parquet(f"{folder}/clean").count() == len(POINTS)


def test_stream_command_resumes_from_previous_run(spark, tmp_path, folder, capsys):
    input_dir = str(tmp_path / "inbox")
    schema = "arrival_no long, batch_no int, id long"
    for batch_no in (1, 2):
        batch_df = make_df(
            spark, [(key, batch_no, key) for key in range(batch_no * 4)], schema
        )
        batch_df.selectExpr("*", "array(DOUBLE(id)) AS features").write.parquet(
            f"{input_dir}/{batch_no}"
        )
        main(["stream", input_dir, folder, "--width", "1"])
        assert parse_printed_rows(capsys)[1:] == [["normal", str(batch_no * 4)]]


def test_quarantine_writes_every_row_to_exactly_one_table(spark, tmp_path):
    rows = [
        (" a", "1", "0"),
        ("a", "1.0", "0"),
        ("b", "?", "0"),
        (None, "1", "0"),
        ("", "1", "0"),
    ]
    raw_df = make_df(spark, rows, "id string, x string, label string")
    clean_path = str(tmp_path / "clean")
    quarantine_path = str(tmp_path / "quarantine")
    summary_df = quarantine_bad_rows(raw_df, clean_path, quarantine_path)
    assert collect_sorted_tuples(summary_df) == [
        ("", "missing_id", 2),
        ("a", "repeat", 1),
        ("b", "bad_number", 1),
    ]
    written_df = spark.read.parquet(clean_path).union(
        spark.read.parquet(quarantine_path).drop("reason")
    )
    assert collect_sorted_tuples(written_df) == collect_sorted_tuples(raw_df)


@pytest.mark.parametrize("multi_line", [False, True])
def test_quarantine_captures_lines_with_wrong_field_count(spark, tmp_path, multi_line):
    # Every data row except the first is intentionally invalid.
    (tmp_path / "data.csv").write_text("id,x,label\n1,2,0\n2,?,0\n3,4\n4,5,0,9\n")
    clean_path = str(tmp_path / "clean")
    quarantine_path = str(tmp_path / "quarantine")
    Dataset(str(tmp_path / "data.csv"), multi_line=multi_line).quarantine(
        spark, clean_path, quarantine_path
    )
    assert collect_sorted_tuples(spark.read.parquet(clean_path)) == [("1", "2", "0")]
    assert collect_sorted_tuples(
        spark.read.parquet(quarantine_path).select("id", "reason", "malformed_line")
    ) == [
        ("2", "bad_number", None),
        ("3", "malformed", "3,4"),
        ("4", "malformed", "4,5,0,9"),
    ]
