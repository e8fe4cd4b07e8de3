"""Tests for fuzzy lexicon matching and for toxicity scores on held-out rows. The insults are synthetic."""

import random
import zlib

import pytest

from riskspark.llm import queries
from riskspark.llm.lexicon import LexiconAutomaton, max_edit_distance
from riskspark.llm.toxicity import SEED_TERMS, ToxicityModel
from riskspark.workspace import create_local_dataframe
from tests.brute_force import roc_auc
from tests.comparing import get_physical_plan
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    to_multiset,
)
from tests.odd_tables import read_records

LABEL_SCHEMA = "doc_id long, toxic int"


def edit_distance(source, target):
    """Return the edit distance, where insertions, deletions, substitutions and adjacent transpositions each cost 1."""
    prev_row, row = [], list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_prev_row, prev_row, row = prev_row, row, [i]
        for j, b in enumerate(target, 1):
            row.append(min(row[-1] + 1, prev_row[j] + 1, prev_row[j - 1] + (a != b)))
            if min(i, j) > 1 and (a, b) == (target[j - 2], source[i - 2]):
                row[j] = min(row[j], prev_prev_row[j - 2] + 1)
    return row[-1]


def predict_toxicity(spark, model, texts):
    return [
        row.score >= 0.5
        for row in model.score(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    ]


@pytest.fixture(scope="module")
def fitted(spark):
    """Fit on two synthetic insults, near-duplicate toxic texts, and clean texts with a similar word or a seed term."""
    toxic = [
        f"{generate_text(n, 20)} {('grumblewort', 'snarfle')[n % 2]} {generate_text(-n, 9)}"
        for n in range(30)
    ]
    toxic += [
        replace_random_words(f"{generate_text('copied', 60)} bystander", n, 1)
        + " snarfle"
        for n in range(12)
    ]
    clean = [
        f"{generate_text(n, 30)} {('snaffle', 'loser', '')[n % 3]}"
        for n in range(100, 400)
    ]
    labels = [
        (doc_id, int(doc_id < len(toxic))) for doc_id in range(len(toxic + clean))
    ]
    labels += [(0, 0), (1, None), (None, 1), (10**6, 1)]
    return ToxicityModel.fit(
        documents(spark, enumerate(toxic + clean)),
        create_local_dataframe(spark, labels, LABEL_SCHEMA),
    )


def test_automaton_matches_reference_edit_distance(monkeypatch):
    monkeypatch.setattr("riskspark.llm.lexicon.MAX_STATES", 500)
    rng = random.Random(0)
    terms = sorted(
        {"".join(rng.choices("abé", k=rng.randint(2, 11))) for _ in range(25)}
    )
    automaton = LexiconAutomaton(terms)
    for _ in range(2):
        words = [
            "".join(rng.choices("aAbbééÉz", k=rng.randint(1, 13))) for _ in range(700)
        ]
        distances = (
            [(edit_distance(word.lower(), term), term) for term in terms]
            for word in words
        )
        candidates = [
            [pair for pair in pairs if pair[0] <= max_edit_distance(pair[1])]
            for pairs in distances
        ]
        actual = {
            match.row: (match.edits, match.term)
            for match in automaton.find([f"({word})." for word in words])
        }
        assert actual == {
            row: min(pairs) for row, pairs in enumerate(candidates) if pairs
        }
        assert {edits for edits, _ in actual.values()} == {0, 1, 2}


def test_context_distinguishes_quotation_from_abuse(spark, fitted):
    abuse = [
        "What an IDIOT.",
        "you id1ot",
        "a st*pid plan",
        'He said "hello". You idiot, "bye"',
        "it's an idiot's",
    ]
    mentions = [
        'She wrote "you idiot" to him.',
        "«imbecile»",
        "> you idiot\nBe kind.",
        "The word idiot is Greek.",
    ]
    for model in (ToxicityModel(), fitted):
        assert predict_toxicity(spark, model, abuse + mentions) == [True] * len(
            abuse
        ) + [False] * len(mentions)


def test_detects_short_terms_with_transposed_letters(spark, fitted):
    texts = [
        "you idoit",
        "you stuipd thing",
        "you diiot",
        'She wrote "idoit".',
        "you dioit",
    ]
    for model in (ToxicityModel(), fitted):
        assert predict_toxicity(spark, model, texts) == [True, True, True, False, False]


def test_fit_learns_toxic_terms_and_benign_near_matches(spark, fitted):
    assert set(fitted.terms) == set(SEED_TERMS) - {"loser"} | {"grumblewort", "snarfle"}
    texts = [
        "you grumblewort",
        "you grumblwort",
        "you snarflle",
        "you snaffle",
        "you loser",
        "you bystander",
    ]
    assert predict_toxicity(spark, fitted, texts) == [
        True,
        True,
        True,
        False,
        False,
        False,
    ]


def test_keeps_edge_case_rows_and_detects_insult_at_end_of_long_text(spark, fitted):
    toxic_rows = [
        (40, f"{generate_text('long', 100_000)} snarfle"),
        (None, "snarfle"),
        (31, "snarfle"),
        (31, "snarfle"),
    ]
    docs = documents(spark, make_edge_case_rows() + toxic_rows)
    scores = fitted.score(docs).collect()
    assert len(scores) == len(make_edge_case_rows() + toxic_rows) and all(
        0 <= row.score <= 1 for row in scores
    )
    clean_df = fitted.drop_toxic(docs)
    assert clean_df.columns == docs.columns and to_multiset(
        row[:2] for row in clean_df.collect()
    ) == to_multiset(make_edge_case_rows())


@pytest.mark.parametrize(
    "labels", [[], [(0, 1), (5, 1)], [(0, 1), (1, 0), (30, 0), (31, 0)]]
)
def test_fit_on_edge_case_rows_with_few_labels_keeps_seed_terms(spark, labels):
    model = ToxicityModel.fit(
        documents(spark, make_edge_case_rows() if labels else []),
        create_local_dataframe(spark, labels, LABEL_SCHEMA),
    )
    assert (
        tuple(model.terms) == SEED_TERMS
        and model.score(documents(spark, [])).collect() == []
    )


def test_query_meets_accuracy_and_auc_thresholds_on_held_out_documents(
    spark, medium_dir
):
    rows = queries.toxicity_scores(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        row["doc_id"] for row in read_records(medium_dir, "documents")
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    labels = {row["doc_id"]: row["toxic"] for row in read_records(medium_dir, "labels")}
    held_out = [
        (labels[row.doc_id], row.score)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(label == (score >= 0.5) for label, score in held_out) >= 0.93 * len(
        held_out
    )
    assert roc_auc(held_out) >= 0.8


def test_drop_toxic_does_not_shuffle(spark, small_dir):
    assert "Exchange" not in get_physical_plan(
        ToxicityModel().drop_toxic(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    docs, labels = (
        spark.read.parquet(f"{small_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    flipped_labels = labels.withColumn(
        "toxic", labels.toxic.bitwiseXOR(queries.is_held_out().cast("int"))
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert queries.fit_toxicity(spark, docs, str(tmp_path)) == queries.fit_toxicity(
        spark, docs, small_dir
    )
