from __future__ import annotations

import numpy as np
import pytest

from layover.jobs import models as jobs
from layover.operators import matrices
from tests.builders import make_df, read_output_lines, write_files
from tests.comparison import assert_rows, get_query_plan

VECTOR_SCHEMA = {"index": "bigint", "values": "array<double>"}


@pytest.mark.parametrize("most_broadcast", [0, 10**6], ids=["tiled", "broadcast"])
def test_tiled_and_broadcast_multiply_match_numpy(spark, configure, most_broadcast):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = np.random.default_rng(6)
    a = rng.integers(-9, 9, (23, 40)) / 4
    b = rng.integers(-9, 9, (40, 11)) / 4
    a[5], b[:, 2] = 0, 0
    rows = make_df(
        spark, VECTOR_SCHEMA, [row for row in enumerate(a.tolist()) if row[0] != 5]
    )
    columns = make_df(
        spark,
        VECTOR_SCHEMA,
        [column for column in enumerate(b.T.tolist()) if column[0] != 2],
    )
    product = matrices.multiply(
        rows, columns, (23, 40, 11), most_broadcast, tile_vectors=4
    )
    assert ("Broadcast" in get_query_plan(product)) == (most_broadcast > 0)
    assert_rows(
        product,
        [
            (*index, float(value))
            for index, value in np.ndenumerate(a @ b)
            if index != (5, 2)
        ],
    )


def test_declared_dimensions_are_enforced_and_zero_pad_output(spark, tmp_path, out):
    input_path = write_files(
        tmp_path / "in", {"m.txt": ["A,9,9,0", "A,1,2,0", "A,3,4,1", "B,10,0.5,0"]}
    )
    with pytest.raises(ValueError, match="outside"):
        jobs.matrix_multiply(spark, input_path, out, length=2, height=1, width=1)
    jobs.matrix_multiply(spark, input_path, out, length=2, height=3, width=2)
    assert sorted(read_output_lines(out)) == [
        "0,0,11.0",
        "0,1,0.0",
        "1,0,32.0",
        "1,1,0.0",
        "2,0,0.0",
    ]
