"""Licence notice detection with a trained paragraph classifier, using only built-in Spark functions.

A multinomial logistic regression over a paragraph's unigrams and bigrams predicts its licence family. The margin
between the ``unknown`` class and the top family is calibrated to a probability on held-out examples. A prediction is
confirmed if the paragraph also contains most of the bigrams in one of that family's templates.

The fitted model is a fixed-size literal, so a scan is a single projection with no joins, shuffles or Python UDFs.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_union,
    coalesce,
    col,
    concat,
    crc32,
    exp,
    explode,
    flatten,
    get,
    inline,
    lit,
    lower,
    max_by,
    pmod,
    regexp_extract_all,
    replace,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from riskspark.functions.sql_text import collection_literal
from riskspark.llm.frames import bounded_sample, select_id_and_text
from riskspark.llm.licence_texts import FAMILIES, UNKNOWN, get_templates
from riskspark.workspace import materialize, scratch_scope

PARAGRAPH_BREAK = "\n"
MAX_BACKGROUND_PARAGRAPHS = 4000
EXAMPLES_PER_FAMILY = 240
HOLDOUT_INTERVAL = 4
MIN_SIMILARITY = 0.8
WEIGHT_BUCKETS = 1024


@dataclass(frozen=True)
class LicenceClassifier:
    """Paragraph-level licence classifier.

    Per-class lists are in ``FAMILIES`` order, with the unknown class first. ``calibration`` is ``(slope, intercept)``.
    """

    weights: dict[str, list[float]]
    intercepts: list[float]
    calibration: tuple[float, float]
    template_pairs: list[list[list[str]]]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_background: int = MAX_BACKGROUND_PARAGRAPHS,
        paragraph_break: str = PARAGRAPH_BREAK,
    ) -> LicenceClassifier:
        """Train on the templates, both on their own and embedded in background paragraphs from ``docs``.

        Up to ``max_background`` paragraphs are sampled by hash. They also serve as examples of the unknown class,
        unless they match a template.
        """
        templates = [
            {"label": label, "texts": get_templates(family)}
            for label, family in enumerate(FAMILIES)
        ]
        templates_df = docs.sparkSession.range(1, numPartitions=1).select(
            inline(
                collection_literal(
                    templates, "array<struct<label: int, texts: array<string>>>"
                )
            )
        )
        templates_df = templates_df.select(
            "label", transform(transform("texts", _tokenize), _ngrams).alias("variants")
        )
        variants_by_family = [row.variants for row in sorted(templates_df.collect())]
        vocabulary = sorted(
            {
                ngram
                for variants in variants_by_family
                for ngrams in variants
                for ngram in ngrams
            }
        )
        bigrams = [
            [[ngram for ngram in ngrams if " " in ngram] for ngrams in variants]
            for variants in variants_by_family
        ]

        with scratch_scope():
            background_df = materialize(
                _sample_background(
                    docs, max_background, paragraph_break, vocabulary, bigrams[1:]
                )
            )
            examples_df = (
                materialize(_build_training_examples(templates_df, background_df))
                .coalesce(1)
                .sortWithinPartitions("draw", "grams")
            )
            vectorizer = CountVectorizerModel.from_vocabulary(
                vocabulary, "grams", "features", binary=True
            )
            examples_df, is_holdout = (
                vectorizer.transform(examples_df),
                col("draw") % HOLDOUT_INTERVAL == 0,
            )
            estimator = LogisticRegression(
                family="multinomial", regParam=1e-4, standardization=False, maxIter=50
            )
            model = estimator.fit(examples_df.filter(~is_holdout))
            margins_df = model.transform(examples_df.filter(is_holdout)).select(
                array_to_vector(
                    array(_unknown_margin(vector_to_array("rawPrediction")))
                ).alias("features"),
                (col("label") == 0).cast("int").alias("label"),
            )
            calibrator = LogisticRegression(
                regParam=1e-3, standardization=False, maxIter=15
            ).fit(margins_df)
        return cls(
            dict(
                zip(vocabulary, model.coefficientMatrix.toArray().T.round(4).tolist())
            ),
            model.interceptVector.toArray().round(4).tolist(),
            (
                round(float(calibrator.coefficients[0]), 4),
                round(calibrator.intercept, 4),
            ),
            bigrams,
        )

    def scan(
        self, docs: DataFrame, paragraph_break: str = PARAGRAPH_BREAK
    ) -> DataFrame:
        """Detect licence notices, returning one row per input row.

        The output has ``doc_id``, the first confirmed ``licence`` (or "unknown"), all confirmed ``licences``, and
        ``notices``. A notice is a paragraph whose probability of stating a known licence exceeds 0.5. It holds the
        zero-based ``paragraph`` index, ``family``, calibrated ``probability``, template ``similarity``, and a
        ``confirmed`` flag based on that similarity.

        Texts are never truncated. Null or empty texts have no notices. Ties between families are broken by name. Null
        and duplicate IDs pass through, other columns are ignored, and empty input produces no rows.
        """
        vocabulary = list(self.weights)
        words = transform(split("text", paragraph_break), _tokenize)
        paragraph_ngrams = transform(
            words, lambda tokens: _known_ngrams(tokens, vocabulary)
        )
        scored = transform(
            paragraph_ngrams,
            lambda ngrams: struct(
                ngrams.alias("grams"), self._logits(ngrams).alias("logits")
            ),
        )
        notices = array_compact(transform(scored, self._notice))
        # Explode a single-element array so the notices are evaluated once for all three derived columns.
        notices_df = select_id_and_text(docs).select(
            "doc_id", explode(array(notices)).alias("notices")
        )
        licences = array_distinct(
            F.filter("notices", lambda notice: notice["confirmed"])["family"]
        )
        first_licence = coalesce(get(licences, 0), lit(UNKNOWN))
        return notices_df.select(
            "doc_id",
            first_licence.alias("licence"),
            licences.alias("licences"),
            "notices",
        )

    def _logits(self, ngrams: Column) -> Column:
        """Compute per-class logits. Spark map lookups are linear scans, so weights are hashed into many small maps."""
        buckets = [{} for _ in range(WEIGHT_BUCKETS)]
        for ngram, weights in self.weights.items():
            buckets[zlib.crc32(ngram.encode()) % WEIGHT_BUCKETS][ngram] = weights
        weight_lookup = collection_literal(buckets, "array<map<string, array<double>>>")

        def add_weights(logits: Column, ngram: Column) -> Column:
            weights = weight_lookup[(crc32(ngram) % WEIGHT_BUCKETS).cast("int")][ngram]
            return zip_with(logits, weights, lambda logit, weight: logit + weight)

        return aggregate(
            ngrams, lit(self.intercepts).cast("array<double>"), add_weights
        )

    def _notice(self, paragraph: Column, index: Column) -> Column:
        logits, (slope, intercept) = paragraph["logits"], self.calibration
        probability = 1 / (1 + exp(slope * _unknown_margin(logits) + intercept))
        label = array_position(
            _family_logits(logits), array_max(_family_logits(logits))
        ).cast("int")
        template_bigrams = collection_literal(
            self.template_pairs, "array<array<array<string>>>"
        )[label]
        similarity = _template_similarity(paragraph["grams"], template_bigrams)
        notice = struct(
            index.alias("paragraph"),
            lit(list(FAMILIES))[label].alias("family"),
            probability.alias("probability"),
            similarity.alias("similarity"),
            (similarity >= MIN_SIMILARITY).alias("confirmed"),
        )
        return when(probability > 0.5, notice)


def _tokenize(paragraph: Column) -> Column:
    normalized = replace(lower(paragraph), lit("licence"), lit("license"))
    return regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0)


def _bigrams(words: Column) -> Column:
    """Concatenate each word with the next, yielding null if either is null."""
    return zip_with(
        words,
        F.slice(words, 2, size(words)),
        lambda left, right: concat(left, lit(" "), right),
    )


def _ngrams(words: Column) -> Column:
    return array_distinct(array_compact(concat(words, _bigrams(words))))


def _known_ngrams(words: Column, vocabulary: list[str]) -> Column:
    """Return the in-vocabulary n-grams. Unknown words are nulled out first to avoid building their bigrams."""
    known_words = transform(
        words,
        lambda word: when(
            word.isin([ngram for ngram in vocabulary if " " not in ngram]), word
        ),
    )
    ngrams = flatten(transform(array(known_words), _ngrams))
    return F.filter(ngrams, lambda ngram: ngram.isin(vocabulary))


def _family_logits(logits: Column) -> Column:
    return F.slice(logits, 2, len(FAMILIES) - 1)


def _unknown_margin(logits: Column) -> Column:
    return logits[0] - array_max(_family_logits(logits))


def _template_similarity(ngrams: Column, template_bigrams: Column) -> Column:
    """Return the highest fraction of any template's bigrams found in the paragraph."""
    overlaps = transform(
        template_bigrams,
        lambda bigrams: size(array_intersect(bigrams, ngrams)) / size(bigrams),
    )
    return array_max(overlaps)


def _sample_background(
    docs: DataFrame,
    max_rows: int,
    paragraph_break: str,
    vocabulary: list[str],
    family_bigrams: list[list[list[str]]],
) -> DataFrame:
    """Return the ``grams`` of one paragraph per sampled document, with a hash-based pseudorandom ``draw``."""
    sampled_df = bounded_sample(
        select_id_and_text(docs), max_rows, "doc_id", "text"
    ).select(
        shiftrightunsigned(xxhash64("text", "doc_id"), 1).alias("draw"),
        split("text", paragraph_break).alias("all"),
    )
    paragraph = col("all")[(col("draw") % size("all")).cast("int")]
    ngrams_df = sampled_df.select(
        "draw",
        explode(array(_known_ngrams(_tokenize(paragraph), vocabulary))).alias("grams"),
    )
    all_bigrams = collection_literal(
        [bigrams for variants in family_bigrams for bigrams in variants],
        "array<array<string>>",
    )
    return ngrams_df.filter(
        _template_similarity(col("grams"), all_bigrams) < MIN_SIMILARITY
    )


def _build_training_examples(
    templates_df: DataFrame, background_df: DataFrame
) -> DataFrame:
    """Combine the background paragraphs with an equal number of augmented templates per family.

    About half of the augmented examples are embedded in a background paragraph, and about a third have 10% of their
    n-grams dropped. The output columns are ``label``, ``grams`` and ``draw``.
    """
    n_slots = math.ceil(EXAMPLES_PER_FAMILY * len(FAMILIES) / 4)
    context_df = background_df.groupBy((col("draw") % n_slots).alias("slot")).agg(
        max_by("grams", "draw").alias("around")
    )
    draw = shiftrightunsigned(xxhash64("label", "number"), 1)
    variants_df = templates_df.withColumn(
        "number", explode(sequence(lit(0), lit(EXAMPLES_PER_FAMILY - 1)))
    ).select(
        "label",
        col("variants")[col("number") % size("variants")].alias("grams"),
        draw.alias("draw"),
        (shiftright(draw, 8) % (2 * n_slots)).alias("slot"),
    )
    retained_ngrams = F.filter(
        "grams",
        lambda ngram: (col("draw") % 3 > 0)
        | (pmod(xxhash64("draw", ngram), lit(10)) > 0),
    )
    ngrams = coalesce(array_union(retained_ngrams, col("around")), retained_ngrams)
    augmented_df = variants_df.join(context_df, "slot", "left").select(
        "label", ngrams.alias("grams"), "draw"
    )
    return augmented_df.unionByName(background_df.withColumn("label", lit(0)))
