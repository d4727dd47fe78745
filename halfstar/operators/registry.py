"""Registry that stores versions of the additive model and tracks the serving version."""

from __future__ import annotations

from pyspark.sql import SparkSession

from halfstar.operators.effects import EffectModel
from halfstar.sources import files


class ModelRegistry:
    """Stores each immutable version in its own folder and records promotions as empty, numbered marker files.

    Markers are created atomically and only for complete versions, so an interrupted writer leaves the
    serving version unchanged. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def add(self, model: EffectModel, label: str) -> str:
        """Save a new version without promoting it, and return its name."""
        version_folder = files.OwnedFolder(
            self._spark, f"{self._folder}/versions", label
        )
        model.save(version_folder.path)
        return version_folder.name

    def load(self, version: str) -> EffectModel:
        """Load a saved version, whether or not it is currently serving."""
        return EffectModel.load(self._spark, f"{self._folder}/versions/{version}")

    def history(self) -> list[str]:
        """Return version names in promotion order. The last is the current serving version."""
        markers = sorted(files.list_names(self._spark, f"{self._folder}/_service"))
        return [marker.partition("-")[2] for marker in markers]

    def promote(self, version: str) -> None:
        """Promote a saved version to serving, or roll back to an earlier one."""
        if not EffectModel.is_saved(self._spark, f"{self._folder}/versions/{version}"):
            raise FileNotFoundError(
                f"No complete version {version} is saved in {self._folder}."
            )
        history = self.history()
        if history[-1:] != [version]:
            files.write_note(
                self._spark, f"{self._folder}/_service/{len(history):010d}-{version}"
            )


def load_serving_model(spark: SparkSession, folder: str) -> EffectModel:
    """Load the serving version if ``folder`` is a registry, otherwise the model saved directly in it."""
    registry = ModelRegistry(spark, folder)
    history = registry.history()
    return registry.load(history[-1]) if history else EffectModel.load(spark, folder)
