"""Storage for linear model coefficients, as lines of ``theta<index><TAB>value``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.filesystem import StorageDirectory
from layover.sources.versions import VersionStore

FILE_NAME = "coefficients.txt"


class CoefficientStore:
    """Versioned coefficient store in which each save supersedes the previous one.

    A model with no solution is saved as an empty file.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._versions = VersionStore(spark, path)

    def claim(self, **settings: object) -> None:
        self._versions.claim(**settings)

    def last_step(self) -> int | None:
        return max(self._versions.complete(), default=None)

    def save(self, theta: Sequence[float], step: int | None = None) -> None:
        text = "".join(
            f"theta{index}\t{float(value)!r}\n" for index, value in enumerate(theta)
        )
        with self._versions.writing(step) as version_path:
            StorageDirectory(self._spark, version_path).write_text(FILE_NAME, text)
        if step is not None:
            self._versions.release_before(step)

    def load(self) -> list[float]:
        text = StorageDirectory(self._spark, self._versions.latest()).read_text(
            FILE_NAME
        )
        return [float(line.split("\t")[1]) for line in text.splitlines()]

    def rows(self) -> DataFrame:
        """Return the saved coefficients as ``theta_index`` and ``theta``; index 0 is the intercept."""
        theta = F.lit(self.load()).cast("array<double>")
        return self._spark.tvf.posexplode(theta).toDF("theta_index", "theta")
