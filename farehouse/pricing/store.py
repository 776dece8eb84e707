"""Versioned storage for fare-band models on any Spark-accessible file system.

::

    versions/3/card.json       parameters, metrics, signature, examples, bands, codes, weights
    versions/3/ensembles/      tree ensembles (tree models only)
    versions/3/codes/          category codes, if too many to inline in the model card
    aliases/Production/7       the version assigned to the alias in its seventh revision

The store is append-only. The model card is written last and acts as the version's commit marker.
"""

import json
from dataclasses import asdict, replace
from itertools import count

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from farehouse.files.storage import Storage
from farehouse.operators.frames import create_local_dataframe
from farehouse.pricing.classifiers import LinearClassifier, TreeClassifier
from farehouse.pricing.codes import InlineCategoryEncoder, JoinCategoryEncoder
from farehouse.pricing.fares import Bands
from farehouse.pricing.model import PRODUCTION, PricingModel

_METADATA_FIELDS = ("parameters", "metrics", "signature", "examples")
_OVERVIEW_SCHEMA = (
    "model_version long, aliases string, model string, accuracy double, f1 double"
)


class ModelStore:
    """Saves models as numbered versions and loads them by version or alias."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._storage = Storage(spark)
        self.root = self._storage.qualify(root)

    def save(self, model: PricingModel) -> int:
        """Save the model as a new version and return the version number."""
        version = self._claim_version()
        version_dir = self._folder(version)
        card = {name: getattr(model, name) for name in _METADATA_FIELDS} | {
            "bands": asdict(model.bands)
        }
        if isinstance(model.codes, InlineCategoryEncoder):
            card["categories"] = model.codes.categories
        else:
            model.codes.table.write.parquet(f"{version_dir}/codes")
        if isinstance(model.classifier, LinearClassifier):
            card["linear"] = asdict(model.classifier)
        else:
            model.classifier.ensembles.save(f"{version_dir}/ensembles")
        self._storage.create_text(
            f"{version_dir}/card.json", json.dumps(card, indent=2)
        )
        return version

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return self._numbers_in(f"{self.root}/versions", "*/card.json")

    def set_alias(self, version: int, alias: str = PRODUCTION) -> None:
        """Point the alias at a version. Pass an earlier version to roll back."""
        if version not in self.versions():
            raise LookupError(f"{self.root} has no version {version}")
        alias_dir = f"{self.root}/aliases/{alias}"
        revision = max(self._numbers_in(alias_dir), default=0) + 1
        self._storage.create_text(f"{alias_dir}/{revision}", str(version))

    def aliases(self) -> dict[str, int]:
        """Return a mapping from each alias to its current version."""
        version_by_alias = {}
        for alias in self._storage.matching(f"{self.root}/aliases", "*"):
            alias_dir = f"{self.root}/aliases/{alias}"
            if revisions := self._numbers_in(alias_dir):
                version_by_alias[alias] = int(
                    self._storage.read_text(f"{alias_dir}/{revisions[-1]}")
                )
        return version_by_alias

    def overview(self) -> DataFrame:
        """Return one row per version with its aliases, model type and test metrics."""
        aliases, rows = self.aliases(), []
        for version in self.versions():
            card = self._card(version)
            alias_names = ", ".join(
                alias for alias in aliases if aliases[alias] == version
            )
            metrics = map(card["metrics"].get, ("accuracy", "f1"))
            rows.append(
                (version, alias_names, card["parameters"].get("model"), *metrics)
            )
        return create_local_dataframe(self.spark, rows, _OVERVIEW_SCHEMA)

    def load(self, alias: str = PRODUCTION) -> PricingModel:
        """Load the model version that the alias points to."""
        version = self.aliases().get(alias)
        if version is None:
            raise LookupError(f"{self.root} has no model with the alias {alias}")
        return replace(self.load_version(version), alias=alias)

    def load_version(self, version: int) -> PricingModel:
        """Load a model by version number."""
        version_dir = self._folder(version)
        card = self._card(version)
        if "categories" in card:
            encoder = InlineCategoryEncoder(card["categories"])
        else:
            encoder = JoinCategoryEncoder(
                self.spark.read.parquet(f"{version_dir}/codes")
            )
        if "linear" in card:
            classifier = LinearClassifier(**card["linear"])
        else:
            classifier = TreeClassifier(PipelineModel.load(f"{version_dir}/ensembles"))
        metadata = {name: card[name] for name in _METADATA_FIELDS}
        return PricingModel(
            classifier, encoder, Bands(**card["bands"]), **metadata, version=version
        )

    def _folder(self, version: int) -> str:
        return f"{self.root}/versions/{version}"

    def _card(self, version: int) -> dict:
        return json.loads(self._storage.read_text(f"{self._folder(version)}/card.json"))

    def _claim_version(self) -> int:
        """Reserve the next version number not taken by an incomplete save or concurrent writer."""
        start = max(self._numbers_in(f"{self.root}/versions"), default=0) + 1
        return next(
            n
            for n in count(start)
            if self._storage.touch(f"{self._folder(n)}/_claimed")
        )

    def _numbers_in(self, directory: str, pattern: str = "*") -> list[int]:
        names = (
            path.partition("/")[0]
            for path in self._storage.matching(directory, pattern)
        )
        return sorted(int(name) for name in names if name.isdigit())
