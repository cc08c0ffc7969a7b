"""Tests for toxicity scoring and filtering. All insults are synthetic test data."""

import pyarrow.parquet as pq
import pytest

from slowfleet.llm.queries import toxicity_scores
from slowfleet.llm.toxicity import fit_toxicity
from slowfleet.llm.toxicity_features import FEATURES, distinct_terms, features
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import evaluate, create_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, generate_text(doc_id, 40) + " you Grumbleworm!" * (doc_id % 4 == 0))
        for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]
    edge_case_rows = [(200, None), (201, ""), (None, "grumbleworm"), rows[0]]
    edge_case_labels = [(200, 0), (201, None), (None, 1), (999, 1), (4, 0), (4, 1)]
    docs_df = with_conflicting_columns(documents(spark, rows + edge_case_rows))
    return fit_toxicity(
        docs_df,
        with_conflicting_columns(
            create_df(spark, LABELS_SCHEMA, labels + edge_case_labels)
        ),
        n_trees=3,
    )


def test_features_match_hand_computed_values(spark):
    texts = ["YOU are an 1d10t!! Sooo  grumbly", "you a b c d e moron", "moron", " \n"]
    direct_insult, distant_pronoun, no_pronoun, blank = (
        dict(zip(FEATURES, values))
        for values in evaluate(
            spark, lambda text: features(text, {"grumb ": 0.3}), texts
        )
    )
    assert direct_insult == pytest.approx(
        {
            **{
                "insult_density": 1 / 6,
                "word_lexicon_density": 0,
                "stem_lexicon_density": 0.3 / 6,
            },
            **{
                "lexicon_density": 1.09 / 6,
                "strong_term_density": 1 / 6,
                "strong_terms": 1,
                "strongest_term": 1,
            },
            **{
                "second_person_density": 1 / 6,
                "addressed_terms": 1,
                "capital_rate": 4 / 26,
                "shouted_word_rate": 1 / 6,
            },
            **{
                "punctuation_rate": 2 / 26,
                "exclamation_rate": 2 / 6,
                "obfuscation_rate": 2 / 6,
                "obfuscated_terms": 1,
            },
        }
    )
    assert distant_pronoun["addressed_terms"] == no_pronoun["addressed_terms"] == 0
    assert set(blank.values()) == {0}


def test_distinct_terms_returns_normalized_words_and_stems(spark):
    terms, empty_text_terms = evaluate(
        spark, distinct_terms, ["Grumbly, grumbly s.t.u.p.i.d ox", ""]
    )
    assert (sorted(terms), empty_text_terms) == (
        ["grumb ", "grumbly", "ox", "stupi ", "stupid"],
        [],
    )


def test_drops_rows_with_learned_insult_and_keeps_edge_case_rows(spark, model):
    clean_rows = [
        (1, generate_text(900, 40)),
        (None, generate_text(901, 40)),
        (2, None),
        (3, ""),
        (3, ""),
        (4, generate_text(902, 300_000)),
    ]
    toxic_rows = [
        (1, generate_text(903, 40) + " you grumbleworm!"),
        (None, generate_text(904, 40) + " you Grumbleworm!"),
    ]
    filtered_df = model.drop_toxic(
        with_conflicting_columns(documents(spark, clean_rows + toxic_rows))
    )
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == sort_rows(clean_rows)
    assert_conflicting_columns_preserved(filtered_df)
    assert model.lexicon["grumbleworm"] > 0.8


def test_empty_tables_and_single_class_labels(spark, model):
    docs_df = documents(spark, [(1, "a"), (2, "b")])
    assert model.score(documents(spark, [])).collect() == []
    assert (
        collect_sorted_rows(
            fit_toxicity(docs_df, create_df(spark, LABELS_SCHEMA, [])).score(docs_df),
            "score",
        )
        == [(0.0,)] * 2
    )
    assert (
        collect_sorted_rows(
            fit_toxicity(docs_df, create_df(spark, LABELS_SCHEMA, [(1, 1)])).score(
                docs_df
            ),
            "score",
        )
        == [(1.0,)] * 2
    )


def test_held_out_accuracy_and_calibration(spark, data_dir):
    scores = toxicity_scores(spark, str(data_dir / "sf0.1")).toPandas()
    assert len(scores) == 10_000 and scores.score.between(0, 1).all()
    held_out = scores[scores.held_out].merge(
        pq.read_table(data_dir / "sf0.1" / "labels.parquet").to_pandas()
    )
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.85
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.01
    assert held_out.score.mean() == pytest.approx(held_out.toxic.mean(), abs=0.02)
