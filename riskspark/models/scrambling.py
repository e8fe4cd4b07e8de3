"""Permutation feature importance: the drop in a saved model's ROC-AUC when a feature is permuted across rows.

Each row's inputs are packed into three columns, and a single join attaches those of its donor, the row that supplies
its permuted values. Features are then permuted one at a time within the task that holds the row, which avoids a
shuffle per feature. Only the computations that a feature can affect are repeated for it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, concat, explode, inline, lit, lpad

from riskspark.batches import (
    Batches,
    matrix_to_list_array,
    list_array_to_matrix,
    map_batches,
)
from riskspark.functions.sql_text import quoted
from riskspark.models.inputs import (
    PACKED_COLUMNS,
    ModelInputs,
    load_in_parts,
    select_inputs,
)
from riskspark.models.networks import NET_NAME, SavedNetwork
from riskspark.models.trees import (
    TreeEnsemble,
    BroadcastTreeEnsemble,
    Tree,
    broadcast_model_parts,
)
from riskspark.operators.column_auc import collect_column_aucs
from riskspark.operators.sliced_order import SlicedOrder
from riskspark.schema import ID, LABEL, TIME
from riskspark.workspace import (
    BROADCAST_MAX_BYTES,
    run_concurrently,
    create_local_dataframe,
    materialize,
)

# Small enough that a block's partial sums fit in a core's CPU cache.
BLOCK_ROWS = 120
DONOR_PREFIX = "donor_"
VARIANTS_COLUMN = "log_odds_by_variant"
IMPORTANCE_SCHEMA = "model_kind string, model_name string, feature string, base_auc double, scrambled_auc double"


def permutation_importances(
    validation_df: DataFrame,
    trees: DataFrame,
    networks: DataFrame,
    features: Sequence[str],
    part_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Return the exact baseline and permuted ROC-AUC per model and feature, and ``auc_drop`` (0 if it is unused)."""
    inputs = _collect_model_inputs(trees, networks)
    paired = materialize(
        with_donor_columns(materialize(_pack_inputs(validation_df, inputs)))
    )
    n_rows, aucs = paired.count(), {}
    pending_jobs = {
        ("tree", "tree"): partial(
            _compute_tree_aucs,
            paired,
            inputs,
            n_rows,
            broadcast_model_parts(trees, part_bytes),
        )
    }
    for part in chain(load_in_parts(networks, NET_NAME, part_bytes), [[]]):
        for saved in map(SavedNetwork.of, part):
            pending_jobs["neural", saved.name] = partial(
                _compute_network_aucs, paired, inputs, n_rows, saved
            )
        results = run_concurrently(
            validation_df.sparkSession,
            [partial(job, features) for job in pending_jobs.values()],
        )
        aucs.update(zip(pending_jobs, results))
        pending_jobs.clear()
    rows = [
        (*model_key, name, base_auc, auc)
        for model_key, (base_auc, *permuted_aucs) in aucs.items()
        for name, auc in zip(features, permuted_aucs)
    ]
    importance_df = create_local_dataframe(
        validation_df.sparkSession, rows, IMPORTANCE_SCHEMA
    )
    return importance_df.withColumn("auc_drop", col("base_auc") - col("scrambled_auc"))


def with_donor_columns(df: DataFrame) -> DataFrame:
    """Add ``donor_`` columns from the row that is half the row count ahead in time order, wrapping around at the end."""
    sort_key = concat(
        *(lpad(F.hex(col(name).bitwiseXOR(-(2**63))), 16, "0") for name in (TIME, ID))
    )
    keys_df = df.select(
        ID, sort_key.alias("key"), lit(0).alias("table"), lit(1).alias("rows")
    )
    ranked_df = SlicedOrder.sampled(keys_df, "key").scan(keys_df, ["table"], ["rows"])
    positions_df = ranked_df.selectExpr(
        ID,
        "rows_so_far - 1 AS _place",
        "(_place + rows_total div 2) % rows_total AS _wanted",
    )
    indexed_df = df.join(materialize(positions_df), ID)
    donor_exprs = (
        f"{quoted(name)} AS {quoted(DONOR_PREFIX + name)}" for name in df.columns
    )
    donors_df = indexed_df.selectExpr("_place AS _wanted", *donor_exprs).hint("merge")
    return indexed_df.join(donors_df, "_wanted").drop("_place", "_wanted")


def _collect_model_inputs(trees: DataFrame, networks: DataFrame) -> ModelInputs:
    """Collect the numeric and categorical features used by any of the models."""
    usage_df = (
        trees.select(inline("nodes"))
        .select("feature", col("categories").isNotNull())
        .union(networks.select(explode("numeric_inputs.feature"), lit(False)))
        .union(networks.select(explode("category_inputs.feature"), lit(True)))
    )
    used_features = sorted(
        usage_df.filter(col("feature").isNotNull()).distinct().collect()
    )
    numeric = [name for name, is_categorical in used_features if not is_categorical]
    return ModelInputs(
        numeric,
        [(name, ()) for name, is_categorical in used_features if is_categorical],
    )


def _pack_inputs(df: DataFrame, inputs: ModelInputs) -> DataFrame:
    passthrough_cols = [ID, TIME, LABEL]

    def pack_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                [*batch.select(passthrough_cols).columns, *inputs.pack(batch)],
                [*passthrough_cols, *PACKED_COLUMNS],
            )

    template_df = df.selectExpr(
        *passthrough_cols, *(f"binary(NULL) AS {name}" for name in PACKED_COLUMNS)
    )
    return map_batches(
        select_inputs(df, [inputs], passthrough_cols), pack_batches, template_df.schema
    )


def _unpack_paired_inputs(batch: pa.RecordBatch, inputs: ModelInputs) -> pa.RecordBatch:
    """Unpack each row's own inputs into additional columns, and its donor's inputs into a struct column."""
    donor_struct = pa.record_batch(
        {LABEL: batch[LABEL], **inputs.unpack(batch, DONOR_PREFIX)}
    ).to_struct_array()
    return pa.record_batch(
        dict(zip(batch.schema.names, batch.columns))
        | inputs.unpack(batch)
        | {"_donated": donor_struct}
    )


def _donated(batch: pa.RecordBatch) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(batch["_donated"])


def _compute_tree_aucs(
    paired: DataFrame,
    inputs: ModelInputs,
    n_rows: int,
    parts: Iterator[BroadcastTreeEnsemble],
    features: Sequence[str],
) -> list[float | None]:
    """Return the baseline AUC, then one per feature. The last part's scores are ranked in the task that computes them."""
    n_variants = len(features) + 1
    passthrough_cols = paired.columns

    def add_part_scores(part: BroadcastTreeEnsemble, df: DataFrame) -> DataFrame:
        def update_batches(batches: Batches) -> Batches:
            for batch in batches:
                log_odds = _score_forest_variants(
                    part.forest.value, _unpack_paired_inputs(batch, inputs), features
                )
                yield batch.select(passthrough_cols).append_column(
                    VARIANTS_COLUMN, matrix_to_list_array(log_odds.T)
                )

        return map_batches(df, update_batches, df.schema.toNullable())

    scored_df, last_part = paired.withColumn(
        VARIANTS_COLUMN, array_repeat(lit(0.0), n_variants)
    ), next(parts, None)
    if last_part is None:
        return (
            collect_column_aucs(
                paired.select(LABEL),
                n_rows,
                lambda batch: [np.zeros(batch.num_rows)],
                1,
            )
            * n_variants
        )
    for next_part in parts:
        scored_df, last_part = (
            materialize(add_part_scores(last_part, scored_df)),
            next_part,
        )

    def score_batch(batch: pa.RecordBatch) -> np.ndarray:
        return _score_forest_variants(
            last_part.forest.value, _unpack_paired_inputs(batch, inputs), features
        )

    return collect_column_aucs(scored_df, n_rows, score_batch, n_variants)


def _score_forest_variants(
    forest: TreeEnsemble, batch: pa.RecordBatch, features: Sequence[str]
) -> np.ndarray:
    """Return the batch's cumulative log-odds after adding these trees, with one row per variant."""
    variant_by_input = np.array(
        [features.index(name) + 1 for name in forest.inputs.features], int
    )
    original, donor = map(forest.input_matrix, (batch, _donated(batch)))
    log_odds = list_array_to_matrix(batch[VARIANTS_COLUMN]).T.copy()
    for tree in forest.trees:
        _accumulate_tree_scores(log_odds, tree, original, donor, variant_by_input)
    return log_odds


def _accumulate_tree_scores(
    log_odds: np.ndarray,
    tree: Tree,
    original: np.ndarray,
    donor: np.ndarray,
    variant_by_input: np.ndarray,
) -> None:
    """Add a tree's scores in place, re-traversing a row only for features whose donor value flips a split on its path."""
    n_rows = original.shape[1]
    flipped_indices = [np.zeros(0, int)]

    def get_original_values(
        rows: np.ndarray, node: np.ndarray, input_idx: np.ndarray
    ) -> np.ndarray:
        flat_idx = input_idx * n_rows + rows
        values = original.take(flat_idx)
        flipped_indices.append(
            flat_idx.compress(
                tree.goes_left(node, values)
                != tree.goes_left(node, donor.take(flat_idx))
            )
        )
        return values

    leaves = tree.walk(n_rows, get_original_values)
    flipped_inputs, flipped_rows = np.divmod(np.concatenate(flipped_indices), n_rows)
    flipped_variants = variant_by_input.take(flipped_inputs)

    def get_permuted_values(
        flip_idx: np.ndarray, _: np.ndarray, input_idx: np.ndarray
    ) -> np.ndarray:
        flat_idx = input_idx * n_rows + flipped_rows.take(flip_idx)
        return np.where(
            variant_by_input.take(input_idx) == flipped_variants.take(flip_idx),
            donor.take(flat_idx),
            original.take(flat_idx),
        )

    permuted_log_odds = log_odds[flipped_variants, flipped_rows] + tree.leaf_value.take(
        tree.walk(len(flipped_rows), get_permuted_values)
    )
    log_odds += tree.leaf_value.take(leaves)
    log_odds[flipped_variants, flipped_rows] = permuted_log_odds


def _compute_network_aucs(
    paired: DataFrame,
    inputs: ModelInputs,
    n_rows: int,
    saved: SavedNetwork,
    features: Sequence[str],
) -> list[float | None]:
    broadcast_network = paired.sparkSession.sparkContext.broadcast(saved)
    used_features = list(dict.fromkeys(saved.inputs.features))

    def score_batch(batch: pa.RecordBatch) -> np.ndarray:
        return _score_network_variants(
            broadcast_network.value, _unpack_paired_inputs(batch, inputs), used_features
        )

    base_auc, *permuted_aucs = collect_column_aucs(
        paired, n_rows, score_batch, len(used_features) + 1
    )
    auc_by_feature = dict(zip(used_features, permuted_aucs))
    return [base_auc, *(auc_by_feature.get(name, base_auc) for name in features)]


def _score_network_variants(
    saved: SavedNetwork, batch: pa.RecordBatch, used_features: Sequence[str]
) -> np.ndarray:
    """Return the baseline log-odds, then those with each used feature permuted. Rows and donors are encoded once."""
    network, (weights, bias) = saved.network, saved.network.layers[0]
    widths = [1] * len(saved.inputs.numeric) + [
        table.shape[1] for table in network.embeddings
    ]
    feature_idx = np.array(
        [
            used_features.index(name)
            for name, n in zip(saved.inputs.features, widths)
            for _ in range(n)
        ]
    )
    order = np.argsort(feature_idx, stable=True)
    bounds = feature_idx[order].searchsorted(range(len(used_features) + 1)).tolist()
    weights = weights.T[order]

    encoded = (saved.encode(batch), saved.encode(_donated(batch)))
    log_odds = np.empty((len(used_features) + 1, batch.num_rows))
    log_odds[0] = network.log_odds(*encoded[0])
    for start in range(0, batch.num_rows, BLOCK_ROWS):
        rows = slice(start, start + BLOCK_ROWS)
        original, donor = (
            network.input_vectors(numbers[rows], [column[rows] for column in codes]).T[
                order
            ]
            for numbers, codes in encoded
        )
        for variant, preactivations in enumerate(
            _permuted_preactivations(original, donor, weights, bounds, bias), 1
        ):
            log_odds[variant, rows] = network.after_first_layer(preactivations)
    return log_odds


def _permuted_preactivations(
    original: np.ndarray,
    donor: np.ndarray,
    weights: np.ndarray,
    bounds: Sequence[int],
    base_sum: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield first-layer pre-activations, added to ``base_sum``, with each input span in ``bounds`` permuted in turn.

    The spans in each half reuse the partial sum over the other half. Subtracting a span from the full sum would be
    cheaper, but a huge value would cause catastrophic cancellation, and rows that become identical would not tie.
    """

    def add_span(inputs: np.ndarray, start: int, end: int) -> np.ndarray:
        sums = np.dot(inputs[start:end].T, weights[start:end])
        return np.add(sums, base_sum, out=sums)

    middle = len(bounds) // 2
    if len(bounds) == 2:
        yield add_span(donor, *bounds)
    elif len(bounds) > 2:
        yield from _permuted_preactivations(
            original,
            donor,
            weights,
            bounds[: middle + 1],
            add_span(original, bounds[middle], bounds[-1]),
        )
        yield from _permuted_preactivations(
            original,
            donor,
            weights,
            bounds[middle:],
            add_span(original, bounds[0], bounds[middle]),
        )
