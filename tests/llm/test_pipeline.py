import pytest

import corpus_pipeline
from edgewise.llm.tables import SCHEMAS
from edgewise.plans.frames import create_local_df
from edgewise.plans.workspace import materialize
from tests.llm.support import (
    conflicting_columns_intact,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import simulate_executor_loss

ITEM = prose(100, 30, 30)
FOOTER = "This footer stands under many pages."


def write_data_folder(spark, path, **tables):
    for name, schema in SCHEMAS.items():
        create_local_df(spark, tables.get(name, []), schema).write.parquet(
            str(path / f"{name}.parquet")
        )
    return str(path)


@pytest.fixture(scope="module")
def after(spark, tmp_path_factory):
    """Return each stage's output on a small corpus, simulating the loss of all shuffle output before each write."""
    single_line = prose(5, 200, 200)
    rows = [
        (1, f"{prose(1, 60)}\n{FOOTER}", "a"),
        (2, f"{prose(2, 60)}\n{FOOTER}", "b"),
        # Synthetic toxic example.
        (3, f"{prose(3, 30)} You idiot, you moron.", "a"),
        (4, f"{prose(1, 60)}\n{FOOTER}", "a"),
        (5, single_line, None),
        (6, f"{single_line} Thanks", "b"),
        (7, f"{prose(7, 60)} {ITEM}", "b"),
        (8, None, "a"),
        (9, "", None),
        (10, prose(10, 60), "c"),
        (10, prose(10, 60), "c"),
        (None, prose(11, 50_000), "d"),
    ]
    data_dir = write_data_folder(
        spark, tmp_path_factory.mktemp("corpus"), benchmark=[(1, ITEM)]
    )
    docs = with_conflicting_columns(documents(spark, rows))
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, data_dir)
        simulate_executor_loss(spark)
        docs = results[name] = materialize(result)
    return results


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("toxicity", [None, 1, 2, 4, 5, 6, 7, 8, 9, 10, 10]),
        ("line_dedup", [None, 1, 2, 5, 6, 7, 8, 9, 10, 10]),
        ("jaccard_join", [None, 1, 2, 5, 7, 8, 9, 10]),
        ("decontamination", [None, 1, 2, 5, 8, 9, 10]),
    ],
)
def test_each_stage_drops_expected_rows_and_preserves_schema(after, stage, kept):
    assert [
        row.doc_id for row in after[stage].select("doc_id").orderBy("doc_id").collect()
    ] == kept
    assert after[stage].dtypes == after[
        "toxicity"
    ].dtypes and conflicting_columns_intact(after[stage])


def test_source_mixing_outputs_cleaned_texts(after):
    rows = {row.doc_id: row for row in after["source_mixing"].collect()}
    assert rows.keys() == {None, 1, 2, 5, 10}
    assert FOOTER in rows[1].text and (rows[2].text, rows[2].n_chars) == (
        prose(2, 60),
        len(prose(2, 60)),
    )


def test_drops_benchmark_leak_after_line_dedup_removes_its_middle_line(spark, tmp_path):
    item = prose(101, 45, 15)
    short_item = prose(102, 8)
    texts = {
        seed: f"{prose(seed, 60)} {item} {prose(seed + 10, 60)}" for seed in (1, 2)
    }
    texts |= {
        3: f"{prose(3, 60)} {' '.join(item.split()[:12])}",
        4: f"{prose(4, 60)} {short_item}",
    }
    data_dir = write_data_folder(
        spark, tmp_path, benchmark=[(1, item), (2, short_item)]
    )
    docs = materialize(
        corpus_pipeline.remove_repeated_lines(spark, documents(spark, texts), data_dir)
    )
    deduplicated_text = docs.filter("doc_id = 2").first().text
    assert [line in deduplicated_text for line in item.splitlines()] == [
        True,
        False,
        True,
    ]
    assert [
        row.doc_id
        for row in corpus_pipeline.remove_benchmark_leaks(
            spark, docs, data_dir
        ).collect()
    ] == [3]


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(spark, tmp_path)).collect() == []
    )
