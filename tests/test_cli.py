import inspect
import re

import pytest

from edgewise.cli import COMMANDS, PARAMETERS, main
from edgewise.queries.catalog import QUERIES
from tests import odd_tables
from tests.support import (
    MULTIGRAPH_EDGES,
    write_edge_file,
    read_text_lines,
    write_parquet,
    write_tables,
    write_text,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize("command", COMMANDS)
def test_command_has_help_and_covers_required_job_parameters(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0 and command in capsys.readouterr().out
    parameters = inspect.signature(COMMANDS[command]).parameters.values()
    required = {
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    }
    assert required <= {"spark", "feed", *PARAMETERS}


def test_queries_command_lists_all_queries(capsys):
    main(["queries"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)


def test_count_followers_writes_counts_and_quarantines_bad_lines(spark, tmp_path):
    source = write_text(tmp_path / "in.txt", ["1,2 3,2 x"])
    output = tmp_path / "out"
    quarantine = tmp_path / "bad"
    options = [
        "--tokenized",
        "--output-format",
        "tuples",
        "--quarantine",
        str(quarantine),
    ]
    main(["count-followers", source, str(output), *options])
    assert read_text_lines(output) == ["(2,2)"]
    assert spark.read.parquet(str(quarantine)).first().line_text == "x"


def test_strict_mode_exits_with_error_on_bad_line(tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(
            [
                "count-walks",
                write_text(tmp_path / "in.txt", ["x"]),
                str(tmp_path / "out"),
                "--strict",
            ]
        )
    assert exc_info.value.code == 1 and "in.txt: short: 'x'" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("preview-csv /no/such/files", "does not exist"),
        ("rank-chains 2 --iterations -1", "at least 0"),
    ],
)
def test_invalid_arguments_exit_with_error(capsys, command, message):
    with pytest.raises(SystemExit) as exc_info:
        main(command.split())
    assert exc_info.value.code == 1 and message in capsys.readouterr().err


def test_commands_print_results_to_stdout(tmp_path, capsys):
    main(
        [
            "count-triangles",
            write_edge_file(tmp_path, MULTIGRAPH_EDGES),
            "--rule",
            "set_probe",
            "--strategy",
            "shuffle",
        ]
    )
    main(["rank-chains", "2", "--iterations", "1"])
    main(["preview-csv", write_edge_file(tmp_path, [(n, "x") for n in range(30)])])
    stdout = capsys.readouterr().out
    assert "triangles: 4" in stdout
    assert float(re.search("lowest page ids: (.*)", stdout)[1]) == pytest.approx(
        4, rel=1e-12
    )
    assert stdout.count("x|") == 20


def test_query_command_writes_parquet(spark, tmp_path):
    main(
        [
            "query",
            "mutual_follows",
            write_tables(tmp_path, {"follows": MULTIGRAPH_EDGES}),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).collect() == [(4, 5)]


def test_stream_processes_available_data_and_stops(tmp_path, capsys):
    write_edge_file(tmp_path / "feed", [(1, "star"), (2, "star")])
    main(["stream", "follower-counts", str(tmp_path / "feed"), str(tmp_path / "job")])
    assert "|star|        2|" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "written"),
    [
        ("export-adjacency {data} {out}", "_SUCCESS"),
        ("rank-links {data} {out} 1 --from-scores", "1/_SUCCESS"),
        ("load-lines page_lines {data} {out}", "quarantine/batches/0/_SUCCESS"),
        ("apply-changes follows {data} {out}", "table/batches/1/_SUCCESS"),
    ],
)
def test_table_jobs_write_to_output_directory(tmp_path, command, written):
    data_dir = write_tables(tmp_path / "data", odd_tables.TABLES)
    main([arg.format(data=data_dir, out=tmp_path / "out") for arg in command.split()])
    assert (tmp_path / "out" / written).exists()


def test_stream_grades_uses_model_saved_by_grade_answers(tmp_path, capsys):
    data_dir = write_tables(tmp_path / "data", odd_tables.TABLES)
    model_path = str(tmp_path / "tree")
    main(["grade-answers", data_dir, model_path, str(tmp_path / "grades")])
    write_parquet(
        tmp_path / "feed/new.parquet", "answers", [(777, None, 2020, 1, 4, 0, 1)]
    )
    main(
        [
            "stream-grades",
            model_path,
            str(tmp_path / "feed"),
            str(tmp_path / "job"),
            "--files-per-batch",
            "1",
        ]
    )
    assert re.search(r"777\| +true\| +2\|", capsys.readouterr().out)
