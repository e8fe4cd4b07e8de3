"""Tests for scoring all feature-permuted variants of a batch while reusing shared computation."""

import numpy as np
import pyarrow as pa
import pytest

from riskspark.models import scrambling
from riskspark.models.inputs import PACKED_COLUMNS, ModelInputs
from riskspark.models.trees import LOG_ODDS, TreeEnsemble, Tree
from tests.odd_tables import read_records

N_ROWS = 300


def make_donor_pairs_and_variants(inputs):
    """Return a random batch paired with donor rows, and its variants.

    The first variant is the unmodified batch; each of the others replaces one input column with the donor values.
    """
    rng = np.random.default_rng(0)

    def make_random_columns():
        choices = [[None, -1.0, 0.0, 1.0, 5.0, 300.0]] * len(inputs.numeric)
        choices[0] = [1.0, 1e30]
        choices += [
            [None, "unseen", *categories] for _, categories in inputs.categorical
        ]
        arrays = (
            pa.array(values).take(rng.integers(len(values), size=N_ROWS))
            for values in choices
        )
        return dict(zip(inputs.column_names, arrays))

    original = make_random_columns() | {LOG_ODDS: np.zeros(N_ROWS)}
    donor = make_random_columns()
    zeros = [[0.0] * (len(donor) + 1)] * N_ROWS
    paired = pa.record_batch(
        original
        | {
            "_donated": pa.record_batch(donor).to_struct_array(),
            scrambling.VARIANTS_COLUMN: zeros,
        }
    )
    return paired, [
        paired,
        *(pa.record_batch(original | {name: values}) for name, values in donor.items()),
    ]


def test_only_rows_with_changed_decision_paths_are_rescored(small_dir, monkeypatch):
    forest = TreeEnsemble.of(read_records(small_dir, "saved_tree")[:30])
    steps = []
    goes_left = Tree.goes_left
    paired, variants = make_donor_pairs_and_variants(forest.inputs)
    monkeypatch.setattr(
        Tree, "goes_left", lambda *args: steps.append(len(args[1])) or goes_left(*args)
    )
    expected = [forest.log_odds(variant) for variant in variants]
    steps_per_variant = sum(steps) / len(variants)
    steps.clear()
    assert (
        scrambling._score_forest_variants(forest, paired, forest.inputs.features)
        == expected
    ).all()
    assert sum(steps) < 5 * steps_per_variant


@pytest.mark.parametrize(
    ("numeric", "strings"), [(["x"], ["a", "b"]), (["x"], []), ([], ["b"]), ([], [])]
)
def test_inputs_round_trip_through_packed_columns(numeric, strings):
    inputs = ModelInputs(numeric, [(name, ()) for name in strings])
    data = {
        "_number_x": [0.0, -np.inf, None, 1e-300],
        "_text_a": ["first", "", None, "ü\0"],
        "_text_b": [None] * 4,
    }
    batch = pa.record_batch(
        data, pa.schema(zip(data, [pa.float64(), pa.string(), pa.string()]))
    )
    unpacked = inputs.unpack(
        pa.record_batch(inputs.pack(batch), list(PACKED_COLUMNS)).slice(1)
    )
    actual = {
        name: [x if x == x else None for x in column.to_pylist()]
        for name, column in unpacked.items()
    }
    assert actual == {name: data[name][1:] for name in inputs.column_names}
