import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from edgewise.functions import parsing
from edgewise.plans.frames import create_local_df
from edgewise.plans.sizing import session_settings
from edgewise.sources import readers, writers
from edgewise.sources.quarantine import STRICT, BadLineError, BadLinePolicy
from tests.support import assert_rows, read_text_lines, read_text_parts, write_text

few_examples = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
edge_case_text = st.text(alphabet=" \t\f\v,\"'\\#+-.eE019aNULé  \U0001f331", max_size=8)


@few_examples
@given(st.lists(edge_case_text, min_size=60, max_size=60))
def test_parsers_match_python_reference(spark, lines):
    text = col("text")
    parsed_df = create_local_df(
        spark, [(line,) for line in lines], "text string"
    ).select(
        text,
        *(parsing.comma_field(text, index) for index in range(3)),
        parsing.has_comma_fields(text, 3),
        parsing.tokenize(text),
        parsing.to_long(text),
    )
    assert_rows(
        parsed_df,
        [
            (
                line,
                *(line + ",,").split(",")[:3],
                line.count(",") >= 2,
                re.findall("[^ \t\f]+", line),
                int(line) if re.fullmatch("[-+]?[0-9]+", line) else None,
            )
            for line in lines
        ],
    )


@few_examples
@given(st.lists(edge_case_text.filter(bool), min_size=60, max_size=60))
def test_csv_round_trip_preserves_non_empty_text(spark, tmp_path_factory, texts):
    path = str(tmp_path_factory.mktemp("csv") / "out")
    rows = [(text, n) for n, text in enumerate(texts)]
    writers.write_csv(create_local_df(spark, rows, "id string, n bigint"), path)
    assert_rows(readers.read_csv(spark, path, "id string, n bigint"), rows)


def test_read_edges_with_string_and_numeric_ids(spark, tmp_path):
    source = write_text(
        tmp_path / "edges.csv", ["1,2", "007,3,extra", "1,22a", "4", ""]
    )
    assert_rows(
        readers.read_edges(spark, source), [("1", "2"), ("007", "3"), ("1", "22a")]
    )
    quarantine_path = str(tmp_path / "bad")
    assert_rows(
        readers.read_edges(
            spark, source, BadLinePolicy(quarantine_path), id_type="bigint"
        ),
        [(1, 2), (7, 3)],
    )
    assert_rows(
        spark.read.parquet(quarantine_path),
        [
            ("edges.csv", "1,22a", "not_numeric"),
            ("edges.csv", "4", "short"),
            ("edges.csv", "", "blank"),
        ],
    )


def test_strict_mode_error_reports_bad_line(spark, tmp_path):
    with pytest.raises(BadLineError, match="edges.csv: short: '1,'"):
        readers.read_edges(
            spark, write_text(tmp_path / "edges.csv", ["1,2", "1,"]), STRICT
        )


def test_read_edges_with_multiple_edges_per_line(spark, tmp_path):
    source = write_text(tmp_path / "edges.csv", [" 1,2  3,4\t5,6\f7,8 ", "", "  "])
    edges = readers.read_edges(spark, source, STRICT, id_type="bigint", tokenized=True)
    assert_rows(edges, [(1, 2), (3, 4), (5, 6), (7, 8)])


def test_read_csv_without_schema_returns_string_columns(spark, tmp_path):
    df = readers.read_csv(
        spark, write_text(tmp_path / "rows.csv", ['01,"a,b",3', "2,,NULL"])
    )
    assert df.columns == ["_c0", "_c1", "_c2"]
    assert_rows(df, [("01", "a,b", "3"), ("2", None, "NULL")])


def test_read_csv_handles_very_wide_rows(spark, tmp_path):
    source = write_text(tmp_path / "rows.csv", ["a,b" + ",more" * 50_000])
    assert_rows(readers.read_csv(spark, source, "c0 string, c1 string"), [("a", "b")])


def test_adjacency_round_trip(spark, tmp_path):
    pages = [("1", 1.0, ["2", "2", "é"]), ("2", 8.38e-5, []), ("é", 0.1 + 0.2, ["é"])]
    pages_df = create_local_df(
        spark, pages, "id string, score double, links array<string>"
    )
    writers.write_adjacency(pages_df, str(tmp_path / "out"))
    assert read_text_lines(tmp_path / "out") == [
        "1 1.0 2 2 é",
        "2 8.38E-5 ",
        "é 0.30000000000000004 é",
    ]
    assert (
        sorted(
            map(
                tuple,
                readers.read_adjacency(spark, str(tmp_path / "out"), STRICT).collect(),
            )
        )
        == pages
    )


def test_read_adjacency_keeps_last_valid_line_across_files_and_splits(spark, tmp_path):
    write_text(tmp_path / "a.txt", ["both 1.0", *(f"long {n} x" for n in range(500))])
    write_text(tmp_path / "b.txt", ["both 2.0", "both broken"])
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 700}):
        assert_rows(
            readers.read_adjacency(spark, str(tmp_path)),
            [("both", 2.0, []), ("long", 499.0, ["x"])],
        )


def test_paths_round_trip(spark, tmp_path):
    paths = [(' "1"', "2 ", "NULL")] * 2
    writers.write_paths(
        create_local_df(spark, paths, "src string, mid string, dst string"),
        str(tmp_path / "out"),
    )
    assert read_text_lines(tmp_path / "out") == [' "1",2 ,NULL'] * 2
    assert_rows(readers.read_paths(spark, str(tmp_path / "out")), paths)


def test_read_labeled_with_custom_class_and_feature_counts(spark, tmp_path):
    source = write_text(tmp_path / "rows.txt", ["a,4,1.5 -2", "b,5,1 2", "c,0,1 2 3"])
    assert_rows(
        readers.read_labeled(spark, source, classes=5, features=2),
        [("a", 4, [1.5, -2.0])],
    )


def test_write_delimited_sorts_rows_lexicographically(spark, tmp_path):
    counts_df = create_local_df(
        spark, [(22, 3), (6, 1), (12852, None)], "id bigint, n bigint"
    ).coalesce(1)
    writers.write_delimited(counts_df, str(tmp_path / "out"), sort_by="id")
    assert read_text_parts(tmp_path / "out") == [["12852\t", "22\t3", "6\t1"]]


@pytest.mark.parametrize(
    "write", [writers.write_delimited, writers.write_tuples, writers.write_csv]
)
def test_writers_raise_if_output_path_exists(spark, tmp_path, write):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write(spark.range(1), str(tmp_path))
