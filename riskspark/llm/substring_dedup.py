"""Remove substrings that already occur in an earlier document, using super-k-mer partitioning.

A window's minimiser is the smallest hash among its short word n-grams. Identical windows have the same minimiser, and
adjacent windows usually do too. A run of windows with the same minimiser (a super-k-mer) is therefore shuffled as one
packed string to that minimiser's bucket, where the windows are sorted and compared word for word. Hashes are used only
for partitioning, so collisions do not affect the result.

Two optimisations limit shuffle size and skew. Runs whose minimiser occurs in no other document are filtered out before
the text is shuffled. Frequent minimisers are salted into sub-buckets, initially by document. Windows not marked as
duplicates within their sub-bucket are then reshuffled by their own hash and compared again, so that a common line or
passage does not overload any bucket.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    get,
    inline,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from riskspark.batches import Batches
from riskspark.llm.arrays import (
    group_start_mask,
    hash_ngrams,
    hash_words,
    mix64,
    slice_batches,
    expand_segments,
    align_batches_to_groups,
)
from riskspark.llm.frames import (
    id_rank,
    join_to_documents,
    map_text_batches,
    unique_column_name,
    text_hash,
    text_or_empty,
)
from riskspark.workspace import materialize, materialized

WINDOW_WORDS = 50
MINIMISER_WORDS = 8
RUNS_PER_BUCKET = 1024

_RUN_SCHEMA = "id_rank long, text_hash long, start int, n_windows int, minimiser long"
# Each row is either a confirmed duplicate span or a packed string that still needs to be checked for duplicates.
_RESULT_SCHEMA = pa.schema(
    {
        "id_rank": pa.int64(),
        "text_hash": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "bucket": pa.int64(),
        "packed": pa.string(),
    }
)
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def find_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS, runs_per_bucket: int = RUNS_PER_BUCKET
) -> DataFrame:
    """Find all words covered by a sequence of ``window`` words that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, the ``text`` with those words removed, the original ``n_words``,
    ``n_removed``, and ``removed_spans`` as end-exclusive word positions. Windows are matched against the original
    input, and repeats within a single document are kept. Remaining words keep their trailing whitespace, and text
    without duplicates is unchanged.

    Null text has zero words and stays null, and texts may be of any length. Rows with the same id are not deduplicated
    against each other, and null ids sort last. Other columns are ignored, and empty input returns no rows.
    ``runs_per_bucket`` is the size above which a bucket is split; it does not affect the result.
    """
    marked, spans, deduplicated_text = _mark_duplicate_spans(
        docs.select("doc_id", "text"), window, runs_per_bucket
    )
    n_removed = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )
    return marked.select(
        "doc_id",
        deduplicated_text.alias("text"),
        regexp_count(text_or_empty(), lit(r"\S+")).cast("long").alias("n_words"),
        n_removed.alias("n_removed"),
        spans.alias("removed_spans"),
    )


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return all rows and columns of ``docs``, with ``text`` deduplicated as in ``find_duplicate_substrings``."""
    marked, _, deduplicated_text = _mark_duplicate_spans(docs, window, RUNS_PER_BUCKET)
    return marked.withColumn("text", deduplicated_text).drop(
        *marked.columns[len(docs.columns) :]
    )


def _mark_duplicate_spans(
    docs: DataFrame, window: int, runs_per_bucket: int
) -> tuple[DataFrame, Column, Column]:
    """Return ``docs`` with temporary columns appended, plus expressions over them for the spans and deduplicated text."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    duplicates_col = unique_column_name(docs, "repeats")
    words_col = unique_column_name(docs, "pieces")
    joined = join_to_documents(
        docs,
        _find_duplicate_spans(docs.select("doc_id", "text"), window, runs_per_bucket),
        "left",
        duplicates_col,
    )
    spans = coalesce(col(duplicates_col)["spans"], array().cast(_SPANS_TYPE))
    # Explode a single-element array so that Spark splits the text once per row rather than once per span.
    words = when(
        col(duplicates_col).isNotNull(), regexp_extract_all("text", lit(r"\S+\s*"), 0)
    )
    marked = joined.withColumn(words_col, explode(array(words)))
    return marked, spans, coalesce(_remove_spans(col(words_col), spans), col("text"))


def _remove_spans(words: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], size(words))
    return array_join(
        flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
            )
        ),
        "",
    )


def _find_duplicate_spans(
    docs: DataFrame, window: int, runs_per_bucket: int
) -> DataFrame:
    """Return the merged duplicate ``spans`` for each row that has any.

    The texts are joined to their runs and later to their spans on the same join key in one plan, so Spark can reuse a
    single shuffle of the texts.
    """
    candidate_runs = (
        join_to_documents(
            docs, _find_shared_runs(docs, window, runs_per_bucket), "inner", "shared"
        )
        .select("shared.*", regexp_extract_all("text", lit(r"\S+"), 0).alias("words"))
        .select("id_rank", "text_hash", "words", inline("runs"))
    )
    packed_runs = candidate_runs.withColumns(
        {
            "end": col("start") + col("n_windows") + window - 1,
            "bucket": xxhash64(
                "minimiser", pmod(xxhash64("id_rank", "text_hash", "start"), "n_parts")
            ),
            "packed": array_join(
                F.slice("words", col("start") + 1, col("n_windows") + window - 1), " "
            ),
        }
    )
    first_pass = _shuffle_and_match_windows(
        packed_runs.drop("words", "n_windows", "minimiser"), window
    )
    spans = _shuffle_and_match_windows(first_pass.withColumn("n_parts", lit(1)), window)
    sorted_bounds = (
        sort_array(collect_list(name)).alias(f"{name}s") for name in ("start", "end")
    )
    bounds_by_doc = spans.groupBy("id_rank", "text_hash").agg(*sorted_bounds)
    return bounds_by_doc.select(
        "id_rank", "text_hash", _merged(col("starts"), col("ends")).alias("spans")
    )


def _merged(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans, given their independently sorted starts and ends.

    A new span begins wherever a start is greater than the previous end.
    """
    merged_starts = F.filter(
        starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
    )
    return arrays_zip(merged_starts, merged_ends).cast(_SPANS_TYPE)


def _find_shared_runs(docs: DataFrame, window: int, runs_per_bucket: int) -> DataFrame:
    """Return each row's ``runs`` whose minimiser also occurs in another document, with that minimiser's sub-bucket count."""
    keyed_docs = docs.select(
        id_rank().alias("id_rank"),
        text_hash().alias("text_hash"),
        text_or_empty().alias("text"),
    )
    with materialized(
        map_text_batches(keyed_docs, partial(_find_runs, window=window), _RUN_SCHEMA)
    ) as runs:
        minimiser_stats = runs.groupBy("minimiser").agg(
            ceil(count("*") / runs_per_bucket).cast("int").alias("n_parts"),
            (F.min("id_rank") < F.max("id_rank")).alias("shared"),
        )
        shared_runs = runs.join(
            materialize(minimiser_stats.where("shared").drop("shared")), "minimiser"
        )
        collected_runs = collect_set(
            struct("start", "n_windows", "minimiser", "n_parts")
        ).alias("runs")
        return materialize(
            shared_runs.groupBy("id_rank", "text_hash").agg(collected_runs)
        )


def _find_runs(batches: Batches, window: int) -> Batches:
    ngram_size = min(MINIMISER_WORDS, (window + 1) // 2)
    for batch in slice_batches(batches):
        word_hashes, offsets = hash_words(batch["text"])
        min_hashes = _sliding_minimum(
            hash_ngrams(word_hashes, ngram_size), window - ngram_size + 1
        )
        row_idx, start = expand_segments(np.maximum(np.diff(offsets) - window + 1, 0))
        minimisers = min_hashes[offsets[row_idx] + start].view(np.int64)
        run_starts = np.flatnonzero(group_start_mask(row_idx, minimisers))
        yield pa.record_batch(
            {
                "id_rank": batch["id_rank"].take(row_idx[run_starts]),
                "text_hash": batch["text_hash"].take(row_idx[run_starts]),
                "start": start[run_starts].astype(np.int32),
                "n_windows": np.diff(run_starts, append=len(row_idx)).astype(np.int32),
                "minimiser": minimisers[run_starts],
            }
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _shuffle_and_match_windows(packed_runs: DataFrame, window: int) -> DataFrame:
    """Repartition by bucket and find the duplicate windows in each.

    The sort defines a total order, so a retried task produces the same batches and resolves the same windows.
    """
    partitioned = packed_runs.repartition("bucket").sortWithinPartitions(
        "bucket", "id_rank", "text_hash", "start"
    )
    return map_text_batches(
        partitioned,
        partial(_match_windows_in_buckets, window=window),
        from_arrow_schema(_RESULT_SCHEMA),
    )


def _match_windows_in_buckets(batches: Batches, window: int) -> Batches:
    for batch in align_batches_to_groups(slice_batches(batches, "packed"), "bucket"):
        yield batch.filter(batch["packed"].is_null()).select(_RESULT_SCHEMA.names).cast(
            _RESULT_SCHEMA
        )
        runs = batch.filter(batch["packed"].is_valid()).sort_by("id_rank")
        if not runs.num_rows:
            continue
        words = pc.split_pattern(runs["packed"], " ")
        offsets = words.offsets.to_numpy()
        run_idx, position = expand_segments(np.diff(offsets) - window + 1)
        window_starts = offsets[run_idx] + position
        is_duplicate = _duplicate_window_mask(
            words.values, window_starts, runs["id_rank"].to_numpy()[run_idx], window
        )

        first_idx = np.flatnonzero(group_start_mask(run_idx, is_duplicate))
        last_idx = np.append(first_idx[1:], len(run_idx)) - 1
        first_idx, last_idx = (
            first_idx[is_duplicate[first_idx]],
            last_idx[is_duplicate[first_idx]],
        )
        doc_bucket = mix64(
            runs["id_rank"].to_numpy().view(np.uint64)[run_idx[first_idx]]
        ).view(np.int64)
        yield _build_result_batch(
            runs,
            run_idx[first_idx],
            position[first_idx],
            position[last_idx] + window,
            doc_bucket,
            pa.nulls(len(first_idx)),
        )

        is_unresolved = ~is_duplicate & (runs["n_parts"].to_numpy()[run_idx] > 1)
        if is_unresolved.any():
            yield _rebucket_windows(
                runs, words, run_idx[is_unresolved], position[is_unresolved], window
            )


def _duplicate_window_mask(
    words: pa.Array, window_starts: np.ndarray, id_ranks: np.ndarray, window: int
) -> np.ndarray:
    """Flag windows that also occur in a document with a smaller id.

    ``id_ranks`` must be ascending. Windows are stably sorted by their words, so the earliest document comes first.
    """
    codes = words.dictionary_encode().indices.to_numpy()
    windows = (
        sliding_window_view(codes, window)[window_starts]
        .view(f"S{window * codes.itemsize}")
        .ravel()
    )
    _, first_idx, group_idx = np.unique(windows, return_index=True, return_inverse=True)
    return id_ranks > id_ranks[first_idx][group_idx]


def _rebucket_windows(
    runs: pa.RecordBatch,
    words: pa.ListArray,
    run_idx: np.ndarray,
    position: np.ndarray,
    window: int,
) -> pa.RecordBatch:
    """Return each given window as a separate packed string, bucketed by the window's hash."""
    window_starts = words.offsets.to_numpy()[run_idx] + position
    bucket = hash_ngrams(hash_words(runs["packed"])[0], window)[window_starts].view(
        np.int64
    )
    window_words = words.values.take(
        (window_starts[:, None] + np.arange(window)).ravel()
    )
    packed = pc.binary_join(
        pa.ListArray.from_arrays(window * np.arange(len(run_idx) + 1), window_words),
        " ",
    )
    return _build_result_batch(
        runs, run_idx, position, position + window, bucket, packed
    )


def _build_result_batch(
    runs: pa.RecordBatch,
    run_idx: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    bucket: np.ndarray,
    packed: pa.Array,
) -> pa.RecordBatch:
    keys = runs.select(["id_rank", "text_hash"]).take(run_idx)
    run_start = runs["start"].to_numpy()[run_idx]
    return pa.record_batch(
        [*keys.columns, run_start + start, run_start + end, bucket, packed],
        schema=_RESULT_SCHEMA,
    )
