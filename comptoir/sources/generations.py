"""Directories whose contents can be replaced atomically."""

from collections.abc import Callable

from pyspark.sql import SparkSession

from comptoir.sources import files


class GenerationStore:
    """A store whose current data is in the highest ``generation=N`` directory under ``path``.

    Each generation is staged and renamed into place, so readers see either the old or the new data
    and an interrupted write loses nothing. The previous generation is then deleted only if this
    instance committed it. Pre-existing generations are never deleted, only reported as superseded.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._remove_own: Callable[[], None] = lambda: None

    def _numbers(self) -> list[int]:
        return sorted(
            map(int, files.partition_values(self.spark, self.path, "generation"))
        )

    def current(self) -> str | None:
        """Return the path of the latest generation, or ``None`` if the store is empty."""
        generations = self._numbers()
        return f"{self.path}/generation={generations[-1]}" if generations else None

    def superseded(self) -> list[str]:
        """Return the paths of older generations that still exist."""
        return [
            f"{self.path}/generation={generation}"
            for generation in self._numbers()[:-1]
        ]

    def advance(self, staging: str) -> None:
        """Commit a staging directory written by the caller as the next generation."""
        files.make_folder(self.spark, self.path)
        target = f"{self.path}/generation={max(self._numbers(), default=-1) + 1}"
        remove_old, self._remove_own = self._remove_own, files.move(
            self.spark, staging, target
        )
        remove_old()
