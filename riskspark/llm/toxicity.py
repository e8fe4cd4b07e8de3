"""Toxicity scoring from fuzzy lexicon matches, each weighted by whether its context is abuse or quotation.

Training on labelled documents learns three things: additional terms, an allowlist of benign words that resemble a
term, and a weight for each match type. Scoring is then a single pass over the texts, with no shuffle.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Container, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    log,
    lower,
    regexp_extract_all,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from riskspark.batches import Batches
from riskspark.llm.arrays import resident, slice_batches
from riskspark.llm.frames import (
    bounded_sample,
    select_id_and_text,
    prepare_join_side,
    map_text_batches,
    configure_text_session,
    text_or_empty,
)
from riskspark.llm.lexicon import LexiconMatch, LexiconAutomaton
from riskspark.llm.minhash import SimilarityConfig, sketch
from riskspark.workspace import materialize, scratch_scope

MAX_TRAINING_ROWS = 40_000
MAX_CANDIDATES = 5000
TERM_LENGTH_RANGE = 3, 40
MIN_TERM_PRECISION = 0.6
# Minimum log-likelihood ratio of a word's toxic rate against the base rate, for a candidate and a high-confidence term.
CANDIDATE_SURPRISE = math.log(1e3)
CERTAIN_SURPRISE = math.log(1e6)
# A learned term's severity is its fraction of toxic documents, smoothed by adding this many clean documents.
SMOOTHING_DOCS = 1
THRESHOLD = 0.5

# Common English insults, which the filter detects without any labels.
SEED_TERMS = tuple(
    "asshole bastard bitch cretin dumbass halfwit idiot imbecile jackass loser moron scumbag stupid".split()
)
# Gaussian prior on each feature's weight, as (mean, standard deviation).
PRIORS = {
    "intercept": (-3.0, 3.0),
    "log_length": (0.0, 1.0),
    "strongest_find": (6.0, 3.0),
    "all_sure_finds": (1.0, 1.0),
    "owed_to_one_edit": (-1.5, 2.0),
    "owed_to_two_edits": (-2.5, 2.0),
    "all_one_edit_finds": (0.5, 1.0),
}

_MATCH_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "word": pa.string(),
        "term": pa.string(),
        "edits": pa.int32(),
        "abuse": pa.float64(),
    }
)
_PREDICTION_SCHEMA = pa.schema({"score": pa.float64(), "finds": pa.list_(_MATCH_TYPE)})


@dataclass(frozen=True)
class ToxicityModel:
    """Term severities, an allowlist of benign look-alikes (``ordinary``), and feature weights in ``PRIORS`` order."""

    terms: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_TERMS, 1.0)
    )
    ordinary: frozenset[str] = frozenset()
    weights: tuple[float, ...] = tuple(mean for mean, _ in PRIORS.values())

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        seed_terms: Sequence[str] = SEED_TERMS,
        max_rows: int = MAX_TRAINING_ROWS,
    ) -> ToxicityModel:
        """Train on at most ``max_rows`` documents, sampled by hash from those with a ``toxic`` label of 0 or 1.

        Near-duplicates count once, and at most ``MAX_CANDIDATES`` sampled words enter the lexicon. A document with
        conflicting labels is treated as toxic. If either class is missing, the seed terms and prior weights are kept.
        """
        seeds = tuple(sorted({term.lower() for term in seed_terms}))
        with scratch_scope():
            sample_df = _sample_training_rows(docs, labels, max_rows)
            n_rows, n_toxic = sample_df.agg(count("*"), count_if("toxic")).first()
            if n_toxic in (0, n_rows):
                return cls(dict.fromkeys(seeds, 1.0))
            terms = _learn_terms(sample_df, seeds, n_toxic / n_rows)
            with_length_df = sample_df.select(
                "toxic", F.length("text").alias("length"), "text"
            )
            examples = (
                cls(terms)._judge(with_length_df).drop("score").toArrow().to_pylist()
            )

        matches_by_doc = [
            [LexiconMatch(0, **match) for match in example["finds"]]
            for example in examples
        ]
        clean_doc_counts = Counter(
            word
            for example, matches in zip(examples, matches_by_doc)
            if not example["toxic"]
            for word in {
                match.word
                for match in matches
                if match.edits and match.abuse >= THRESHOLD
            }
        )
        # Leave-one-out: if a clean example allowlisted its own words, unseen look-alikes would appear to imply abuse.
        multi_doc_words = {
            word for word, n_docs in clean_doc_counts.items() if n_docs > 1
        }
        features = [
            _extract_features(
                matches,
                example["length"],
                terms,
                clean_doc_counts if example["toxic"] else multi_doc_words,
            )
            for example, matches in zip(examples, matches_by_doc)
        ]
        weights = _fit_weights(
            np.array(features), np.array([example["toxic"] for example in examples])
        )
        return cls(terms, frozenset(clean_doc_counts), tuple(weights.round(9).tolist()))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, a ``score`` from 0 to 1 and the lexicon matches behind it (``finds``) for each input row.

        The score depends only on the full text. A null text is treated as empty and scores like any text without
        matches. Null and duplicate ids pass through, other columns are ignored, and an empty input returns no rows.
        """
        return self._judge(select_id_and_text(docs))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, with all their columns."""

        def score_texts(texts: pa.Array) -> pa.Array:
            chunks = slice_batches([pa.record_batch({"text": texts})])
            return pa.concat_arrays(
                [self._verdicts(chunk["text"])["score"] for chunk in chunks]
            )

        configure_text_session(docs.sparkSession)
        return docs.where(arrow_udf(score_texts, "double")(text_or_empty()) < threshold)

    def _judge(self, df: DataFrame) -> DataFrame:
        """Replace the ``text`` column with ``score`` and ``finds``."""

        def predict_batches(batches: Batches) -> Batches:
            for chunk in slice_batches(batches):
                predictions = self._verdicts(chunk["text"])
                passthrough = chunk.drop_columns("text")
                yield pa.record_batch(
                    passthrough.columns + predictions.columns,
                    passthrough.schema.names + _PREDICTION_SCHEMA.names,
                )

        return map_text_batches(
            df,
            predict_batches,
            StructType(
                [*df.drop("text").schema, *from_arrow_schema(_PREDICTION_SCHEMA)]
            ),
        )

    def _verdicts(self, column: pa.Array) -> pa.RecordBatch:
        texts = [
            text.decode(errors="replace")
            for text in column.cast(pa.large_binary()).to_pylist()
        ]
        matches_by_doc = [[] for _ in texts]
        for match in resident(LexiconAutomaton, tuple(self.terms)).find(texts):
            if match.word not in self.ordinary:
                matches_by_doc[match.row].append(match)
        logits = np.dot(
            [
                _extract_features(matches, len(text), self.terms)
                for matches, text in zip(matches_by_doc, texts)
            ],
            self.weights,
        )
        return pa.record_batch(
            [
                _sigmoid(logits),
                [[match[1:] for match in matches] for matches in matches_by_doc],
            ],
            schema=_PREDICTION_SCHEMA,
        )


def _sample_training_rows(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    texts_df = select_id_and_text(docs)
    valid_labels_df = labels.select(
        "doc_id", col("toxic").cast("int").alias("label")
    ).where("label IN (0, 1)")
    doc_labels_df = (
        valid_labels_df.groupBy("doc_id")
        .agg((F.max("label") == 1).alias("toxic"))
        .join(texts_df, "doc_id", "left_semi")
    )
    sampled_labels_df = prepare_join_side(
        bounded_sample(materialize(doc_labels_df), max_rows, "doc_id")
    )
    sample_df = materialize(
        texts_df.join(sampled_labels_df, "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
    )
    return sample_df.join(
        prepare_join_side(_find_representative_ids(sample_df)), "doc_id"
    )


def _find_representative_ids(sample_df: DataFrame) -> DataFrame:
    """Return the ids that are the minimum in all of their MinHash buckets.

    Without this deduplication, every rare word in a heavily duplicated toxic text would look toxic.
    """
    config = SimilarityConfig(shingle_words=3, n_bands=12, band_rows=3)

    def compute_bands(batches: Batches) -> Batches:
        for chunk in slice_batches(batches):
            yield chunk.drop_columns("text").append_column(
                "bands", sketch(chunk, config)["bands"]
            )

    bands_df = map_text_batches(
        sample_df, compute_bands, "doc_id long, toxic boolean, bands array<long>"
    )
    min_ids_df = (
        bands_df.withColumn("band", explode("bands"))
        .groupBy("toxic", "band")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    return (
        min_ids_df.groupBy("doc_id")
        .count()
        .where(col("count") == config.n_bands)
        .select("doc_id")
    )


def _learn_terms(
    sample_df: DataFrame, seeds: tuple[str, ...], base_rate: float
) -> dict[str, float]:
    """Return severities for the seeds that the labels do not contradict and for words found mostly in toxic documents.

    In a large vocabulary some words qualify by chance. A word below ``CERTAIN_SURPRISE`` must therefore occur in a
    toxic document that no more significant term already covers.
    """
    words = array_distinct(
        regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
    doc_words_df = sample_df.select("doc_id", "toxic", explode(words).alias("word"))
    counts_df = doc_words_df.groupBy("word").agg(
        count_if("toxic").alias("n_toxic"),
        count_if(~doc_words_df.toxic).alias("n_clean"),
    )
    n_toxic = col("n_toxic")
    n_clean = col("n_clean")
    is_seed = col("word").isin(*seeds)
    precision = n_toxic / (n_toxic + n_clean)
    clean_log_ratio = when(
        n_clean > 0, n_clean * log((1 - precision) / (1 - base_rate))
    ).otherwise(0.0)
    counts_df = counts_df.withColumn(
        "surprise", n_toxic * log(precision / base_rate) + clean_log_ratio
    )
    is_significant = (precision > max(MIN_TERM_PRECISION, base_rate)) & (
        col("surprise") >= CANDIDATE_SURPRISE
    )
    candidates_df = counts_df.where(
        is_seed | (is_significant & F.length("word").between(*TERM_LENGTH_RANGE))
    )
    candidates_df = prepare_join_side(
        candidates_df.orderBy(is_seed.desc(), desc("surprise"), "word").limit(
            MAX_CANDIDATES
        )
    )
    toxic_postings = (
        doc_words_df.where("toxic")
        .join(candidates_df, "word")
        .groupBy("word")
        .agg(collect_list("doc_id"))
        .toArrow()
    )
    toxic_ids_by_word = dict(zip(*toxic_postings.to_pydict().values()))

    terms = dict.fromkeys(seeds, 1.0)
    covered_ids = set()
    for row in sorted(
        candidates_df.collect(), key=lambda row: (-(row.surprise or 0), row.word)
    ):
        toxic_ids = toxic_ids_by_word.get(row.word, ())
        if row.n_clean > row.n_toxic + 2:
            del terms[row.word]
        elif toxic_ids and (
            row.surprise >= CERTAIN_SURPRISE or not covered_ids.issuperset(toxic_ids)
        ):
            terms.setdefault(
                row.word, row.n_toxic / (row.n_toxic + row.n_clean + SMOOTHING_DOCS)
            )
            covered_ids.update(toxic_ids)
    return dict(sorted(terms.items()))


def _extract_features(
    matches: Iterable[LexiconMatch],
    length: int,
    severities: Mapping[str, float],
    allowlist: Container[str] = (),
) -> list[float]:
    """Return a document's feature vector, in ``PRIORS`` order.

    A match obfuscated with a digit or symbol is treated as exact. Any other fuzzy match counts like an exact one, minus
    a discount on the strength it adds. This lets the model catch misspellings even if the training data has none.
    """
    strengths_by_edits = [0.0], [0.0], [0.0]
    for match in matches:
        if match.word not in allowlist:
            strengths_by_edits[match.edits if match.word.isalpha() else 0].append(
                match.abuse * severities[match.term]
            )
    max_exact, max_within_one_edit, max_overall = accumulate(
        map(max, strengths_by_edits), max
    )
    total_exact, total_one_edit = (
        math.log1p(sum(strength**2 for strength in strengths))
        for strengths in strengths_by_edits[:2]
    )
    return [
        1.0,
        math.log1p(length / 1000),
        max_overall,
        total_exact,
        max_within_one_edit - max_exact,
        max_overall - max_within_one_edit,
        total_one_edit,
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_weights(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression regularised towards the priors, so match types absent from the data keep their weight."""
    prior_means, prior_stds = np.array(list(PRIORS.values())).T

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + np.sum(((weights - prior_means) / prior_stds) ** 2) / 2
        )

    weights = prior_means
    for _ in range(50):
        probs = _sigmoid(features @ weights)
        gradient = (
            features.T @ (probs - labels) + (weights - prior_means) / prior_stds**2
        )
        hessian = (features.T * probs * (1 - probs)) @ features + np.diag(
            prior_stds**-2
        )
        step = np.linalg.solve(hessian, gradient)
        weights = min((weights - step / 2**halvings for halvings in range(8)), key=loss)
    return weights
