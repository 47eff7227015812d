from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparison import get_query_plan


@pytest.fixture
def written_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the query plan of every Parquet write in a test, including intermediate tables."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_query_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans
