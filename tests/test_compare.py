"""Check that `assert_tables_equal`, which the other tests rely on, detects every kind of mismatch."""

from __future__ import annotations

import pyarrow as pa
import pytest

from tests.support.compare import assert_tables_equal

FIRST = {"id": 1, "text": "", "number": 0.5, "numbers": [1.0, 2.0]}
SECOND_ROW = {"id": 2, "text": None, "number": None, "numbers": None}
TABLE = pa.Table.from_pylist([FIRST, SECOND_ROW])


def test_ignores_row_order_and_float_rounding():
    assert_tables_equal(TABLE, [SECOND_ROW, FIRST | {"number": 0.5 + 1e-13}])


@pytest.mark.parametrize(
    "others",
    [
        [],
        [FIRST, FIRST],
        [FIRST | {"id": 0}],
        [FIRST | {"text": " "}],
        [FIRST | {"text": None}],
        [FIRST | {"number": 0.500001}],
        [FIRST | {"number": float("nan")}],
        [FIRST | {"numbers": [2.0, 1.0]}],
    ],
)
def test_detects_row_count_and_value_mismatches(others):
    with pytest.raises(AssertionError):
        assert_tables_equal(TABLE, [SECOND_ROW, *others])
