"""Versioned storage for fitted models."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from stockpot.errors import ConcurrentWriteError, DefinitionError
from stockpot.sources import filesystem


@dataclass(frozen=True)
class SavedModel:
    """A versioned model stored under `path`. A version is published only after it has been fully saved."""

    spark: SparkSession
    path: str

    def versions(self) -> list[int]:
        """Return the published version numbers, oldest first."""
        return sorted(
            map(int, filesystem.list_names(self.spark, f"{self.path}/published"))
        )

    def save(self, model: PipelineModel) -> int:
        """Save the model as a new version and return the version number. Earlier versions are unchanged."""
        version = 1 + max(
            map(int, filesystem.list_names(self.spark, f"{self.path}/versions")),
            default=0,
        )
        model.save(f"{self.path}/versions/{version}")
        if not filesystem.write_text_atomically(
            self.spark, f"{self.path}/published", str(version), ""
        ):
            raise ConcurrentWriteError(
                f"version {version} of {self.path} has already been published"
            )
        return version

    def load(self, version: int | None = None) -> PipelineModel:
        """Load a published version, defaulting to the latest."""
        published_versions = self.versions()
        target_version = version or max(published_versions, default=None)
        if target_version not in published_versions:
            raise DefinitionError(f"model {self.path} has no such version")
        return PipelineModel.load(f"{self.path}/versions/{target_version}")
