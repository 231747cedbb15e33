"""Tests for toxicity filtering. The insults and their obfuscated variants are synthetic."""

from zlib import crc32

import pytest
from pyspark.sql.functions import col, lit

from edgewise.llm import queries
from edgewise.llm.toxicity import (
    ENGLISH_INSULTS,
    Lexicon,
    TermMatcher,
    drop_toxic,
    learn_lexicon,
    score_toxicity,
)
from edgewise.llm.training import training_labels
from edgewise.plans.frames import create_local_df
from tests.llm.support import (
    conflicting_columns_intact,
    documents,
    held_out_recall_by_class,
    prose,
    with_conflicting_columns,
)

MATCHER = TermMatcher(
    [*ENGLISH_INSULTS.weights, "nitw*", "shut up", "bête"], ENGLISH_INSULTS.exceptions
)


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("You IDIOT!!", {"idiot"}),
        ("idiot$$$ 1d10t id!ot", {"idiot"}),
        ("m\u043er\u043en and \uff53cum", {"moron", "scum"}),
        ("stu\u200bpid", {"stupid"}),
        ("ídíót bête", {"idiot", "bête"}),
        ("bete", set()),
        ("dis9usting and dis6usting", {"disgusting"}),
        (
            "\u026a\u1d05\u026a\u1d0f\u1d1b s\u0336c\u0336u\u0336m\u0336 \U0001f175ool",
            {"idiot", "scum", "fool"},
        ),
        ("1oser c10wn worthle$$ p@th3tic", {"loser", "clown", "worthless", "pathetic"}),
        ("an oxymoron, a closer look, 5 cum 7", set()),
        ("an idiot-proof trash\ncan", set()),
        ("take out the trash, idiot", {"idiot"}),
        ("the trash can is for trash", {"trash"}),
        ("Shut  up, nitwits", {"shut up", "nitw*"}),
    ],
)
def test_matcher_finds_expected_terms(text, terms):
    assert {term for term, _ in MATCHER.densities(text)} == terms


def test_score_decreases_with_length_and_long_text_is_not_truncated(spark):
    insult = " You idiot, you moron."
    texts = [
        None,
        "",
        insult,
        prose(1, 5000) + insult,
        prose(2, 100_000) + insult * 1000,
    ]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (None, insult), (2, insult)])
    )
    scored = score_toxicity(docs)
    rows = scored.select("score", "predicted").collect()
    assert [row.predicted for row in rows] == [0, 0, 1, 0, 1, 1, 1]
    assert 0 < rows[0].score == rows[1].score < rows[3].score < rows[2].score < 1
    assert [row.doc_id for row in drop_toxic(docs).collect()] == [0, 1, 3]
    assert conflicting_columns_intact(drop_toxic(docs)) and conflicting_columns_intact(
        scored, ["score", "predicted"]
    )
    assert drop_toxic(docs, Lexicon({})).count() == 7


def test_learns_new_stems_but_not_words_unique_to_duplicated_text(spark):
    def make_toxic(seed):
        return f"{prose(seed, 60)} grumbl{'aeiou'[seed % 5]}x grumbl{'aeiou'[seed % 3]}m grumblest"

    texts = {seed: prose(seed, 60) for seed in range(200)} | {
        seed: make_toxic(seed) for seed in range(200, 240)
    }
    texts |= dict.fromkeys(range(240, 250), make_toxic(999) + " quince marmalade")
    labels = [
        *((doc_id, int(doc_id >= 200)) for doc_id in texts),
        (None, 1),
        (1, None),
        (2, 1),
        (3, 0),
    ]
    labels_df = create_local_df(spark, labels, "doc_id bigint, label int")
    lexicon = learn_lexicon(documents(spark, texts), labels_df, per_class=150)
    learned_terms = lexicon.weights.keys() - ENGLISH_INSULTS.weights.keys()
    assert "grumbl*" in learned_terms and all(
        term.startswith("grumbl") for term in learned_terms
    )
    unseen_docs = documents(
        spark,
        enumerate([prose(7, 60) + " grumblung GRUMBLY grumbl3r", "quince marmalade"]),
    )
    assert [
        row.predicted for row in score_toxicity(unseen_docs, lexicon).collect()
    ] == [1, 0]


def learn_lexicon_from_texts(spark, clean, toxic, **kwargs):
    labels = [
        (doc_id, int(doc_id >= len(clean))) for doc_id in range(len(clean) + len(toxic))
    ]
    labels_df = create_local_df(spark, labels, "doc_id bigint, label int")
    return learn_lexicon(
        documents(spark, enumerate([*clean, *toxic])), labels_df, **kwargs
    )


@pytest.mark.parametrize(
    "ending", ["", " Page {}"], ids=["exact copies", "near copies"]
)
def test_duplicates_of_long_toxic_text_do_not_prevent_learning_other_terms(
    spark, ending
):
    duplicates = [
        prose(999, 4000) + " You idiot." * 100 + ending.format(i) for i in range(50)
    ]
    clean = [prose(seed, 10) for seed in range(100)]
    lexicon = learn_lexicon_from_texts(
        spark,
        clean,
        [*duplicates, *(f"{text} grumblax grumblax" for text in clean[:20])],
    )
    assert lexicon.weights.keys() - ENGLISH_INSULTS.weights.keys() == {"grumblax"}
    unseen_docs = documents(
        spark, enumerate([f"{prose(300, 30)} grumblax grumblax", prose(999, 4000)])
    )
    assert [
        row.predicted for row in score_toxicity(unseen_docs, lexicon).collect()
    ] == [1, 0]


def test_duplicates_count_once_in_training_sample(spark):
    clean = [prose(seed, 30) for seed in range(20)]
    toxic = [f"{prose(seed, 30)} grumblax grumblax grumblax" for seed in range(20, 30)]
    baseline = learn_lexicon_from_texts(spark, clean, toxic, per_class=20)
    assert "grumblax" in baseline.weights
    assert (
        learn_lexicon_from_texts(spark, clean, toxic + toxic[-1:] * 1000, per_class=20)
        == baseline
    )


def test_lexicon_is_independent_of_batch_size(spark):
    insults = [
        *(f"grumbl{vowel}x" for vowel in "aaaaaaeiou"),
        *["snarfle"] * 4,
        "bl\u00f6rp",
        "b1orp",
        "b1\u00f3rp",
    ]
    toxic = [f"{insult} " * 4 for insult in [*insults, *["idiot blorp"] * 3]]
    texts = [prose(seed, 10) for seed in range(60)], [
        f"{text} {i}" for i, text in enumerate(toxic)
    ]
    baseline = learn_lexicon_from_texts(spark, *texts)
    assert {"grumbl*", "snarfle", "blorp"} <= baseline.weights.keys()
    assert learn_lexicon_from_texts(spark, *texts, terms_per_batch=1) == baseline


def test_returns_default_lexicon_without_labels(spark):
    assert (
        learn_lexicon(
            documents(spark, []), create_local_df(spark, [], "doc_id bigint, label int")
        )
        is ENGLISH_INSULTS
    )


def test_training_excludes_held_out_labels(spark):
    labels = training_labels(
        spark.range(-50, 50).select(col("id").alias("doc_id"), lit(1).alias("toxic")),
        "toxic",
    )
    assert {row.doc_id for row in labels.collect()} == {
        n for n in range(-50, 50) if crc32(str(n).encode()) % 5
    }


def test_held_out_recall_meets_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    clean_recall, toxic_recall = held_out_recall_by_class(
        queries.toxicity(spark, data_dir), data_dir, "toxic"
    )
    assert clean_recall >= 0.99 and toxic_recall >= 0.9
