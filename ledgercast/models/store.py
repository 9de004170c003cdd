"""Versioned storage for models and their training artifacts, with releases that select the versions to score with."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from itertools import product
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from ledgercast.functions.amounts import SIGNS
from ledgercast.models.scoring import ModelGroup, TwoStageModel, group_index
from ledgercast.models.trees import BoostedTrees
from ledgercast.operators.encoding import Encoder
from ledgercast.operators.labels import REGRESSOR_GROUP, TARGET
from ledgercast.runtime.files import Location
from ledgercast.runtime.session import run_concurrently
from ledgercast.sources.encodings import EncodingStore
from ledgercast.sources.tables import Table
from ledgercast.sources.versions import VersionedOutput

CLASSIFIERS, REGRESSORS = ROLES = ("classifiers", "regressors")


class IncompleteModelsError(RuntimeError):
    """Raised when a stored model set is missing a model or scaler, or its artifacts are inconsistent."""


class StoredModels(VersionedOutput):
    """A persisted :class:`ModelGroup` whose models are published atomically.

    Boosted trees are stored in a single Parquet table of nodes, partitioned by model. Any other model is wrapped
    in a single-stage pipeline so that it can be loaded without knowing its class.
    """

    def __init__(self, location: Location) -> None:
        super().__init__(location)
        self._loaded: dict[int, ModelGroup] = {}

    def save(self, group: ModelGroup, **properties: Any) -> None:
        """Write the models, then publish them with their feature order, fitted sizes and ``properties``."""
        version_dir = self.location.new_child("models").name
        entries, node_tables, write_tasks = [], [], []
        for key, model in group.models.items():
            partition_values = dict(zip(group.by, key, strict=True))
            partition_path = "/".join(
                f"{name}={value}" for name, value in partition_values.items()
            )
            if isinstance(model, BoostedTrees):
                path = (
                    f"{version_dir}/nodes/{partition_path}"
                    if model.trees
                    else f"{version_dir}/nodes"
                )
                size_stats = {
                    "trees": len(model.trees),
                    "depth": model.depth,
                    "nodes": model.node_count,
                }
                entries.append(
                    {
                        "key": key,
                        "path": path,
                        "classifies": model.classifies,
                        **size_stats,
                    }
                )
                node_tables.append(
                    _with_constant_columns(
                        model.to_table(group.features), partition_values
                    )
                )
            else:
                entries.append(
                    {"key": key, "path": f"{version_dir}/pipelines/{partition_path}"}
                )
                write_tasks.append(
                    partial(
                        PipelineModel([model]).save,
                        (self.location / entries[-1]["path"]).path,
                    )
                )
        if node_tables:
            nodes = pa.concat_tables(node_tables)
            writer = self.spark.createDataFrame(
                nodes.combine_chunks()
            ).write.partitionBy(*group.by)
            write_tasks.append(
                partial(writer.parquet, (self.location / version_dir / "nodes").path)
            )
            schema = from_arrow_schema(nodes.schema)
            properties["node_table"] = {
                "path": f"{version_dir}/nodes",
                "schema": schema.jsonValue(),
            }
        run_concurrently(self.spark, write_tasks)
        self.publish(
            {
                "by": group.by,
                "features": group.features,
                "models": entries,
                **properties,
            }
        )

    def nodes(self, version: int | None = None) -> DataFrame:
        """Read the nodes of a version's boosted trees, including the model key columns."""
        table_metadata = self.record(version)["node_table"]
        reader = self.spark.read.schema(StructType.fromJson(table_metadata["schema"]))
        return reader.parquet((self.location / table_metadata["path"]).path)

    def load(
        self, required_keys: Iterable[tuple] = (), version: int | None = None
    ) -> ModelGroup:
        """Load a version's models, raising if any of ``required_keys`` or any model's files are missing."""
        version = version or self.version
        record = self.record(version)
        entries = {tuple(entry["key"]): entry for entry in record["models"]}
        missing = [key for key in required_keys if key not in entries]
        missing += [
            key
            for key, entry in entries.items()
            if not (self.location / entry["path"]).exists()
        ]
        if missing:
            raise IncompleteModelsError(
                f"{self.location} lacks the models for {record['by']} = {missing}"
            )
        # Published files are immutable, so each version is cached after the first read.
        if version not in self._loaded:
            boosted_entries = {
                key: entry for key, entry in entries.items() if "nodes" in entry
            }
            boosted_models = (
                self._read_trees(version, boosted_entries) if boosted_entries else {}
            )
            models = {
                key: boosted_models.get(key)
                or PipelineModel.load((self.location / entry["path"]).path).stages[0]
                for key, entry in entries.items()
            }
            self._loaded[version] = ModelGroup(
                tuple(record["by"]), tuple(record["features"]), models
            )
        return self._loaded[version]

    def _read_trees(
        self, version: int, entries: Mapping[tuple, dict[str, Any]]
    ) -> dict[tuple, BoostedTrees]:
        record, models = self.record(version), {}
        nodes = (
            self.nodes(version)
            .withColumn("model", group_index(record["by"], list(entries)))
            .toArrow()
        )
        for model_index, (key, entry) in enumerate(entries.items()):
            model_nodes = nodes.filter(pc.field("model") == model_index)
            if model_nodes.num_rows != entry["nodes"]:
                raise IncompleteModelsError(
                    f"{self.location} has {model_nodes.num_rows} of {entry['nodes']} nodes for {key}"
                )
            models[key] = BoostedTrees.from_table(
                model_nodes, record["features"], entry["classifies"]
            )
        return models


class ModelStore:
    """A registry of classifier and regressor versions, and of the releases that mark which are active.

    Stored models pin the encoding and scaler versions they were trained with, so refitting those does not affect
    existing models. New models are used for scoring only after they are released, which is atomic.
    """

    def __init__(self, root: Location) -> None:
        self.classifiers = StoredModels(root / CLASSIFIERS)
        self.regressors = StoredModels(root / REGRESSORS)
        self.scalers = Table(root / "scalers", key=[*REGRESSOR_GROUP, "col_name"])
        self.encodings = EncodingStore(root / "encodings")
        self.releases = VersionedOutput(root / "releases")

    def save(self, model: TwoStageModel) -> None:
        """Save and release a complete model set that uses the current encodings, such as one trained externally."""
        self.scalers.replace(model.scalers)
        encoding_metadata = {"encodings_version": self.encodings.version}
        self.classifiers.save(model.classifiers, **encoding_metadata)
        self.regressors.save(
            model.regressors, scalers_version=self.scalers.version, **encoding_metadata
        )
        self.release(self.newest())

    def newest(self, roles: Sequence[str] = ROLES) -> dict[str, int]:
        """Return the latest stored version of each role, whether or not it has been released."""
        return {role: getattr(self, role).version for role in roles}

    def in_use(self) -> dict[str, int]:
        """Return the version of each role in the current release."""
        return self.releases.record()["versions"] if self.releases.exists() else {}

    def release(self, versions: Mapping[str, int], **metadata: Any) -> int:
        """Switch scoring to ``versions``, leaving other roles unchanged, and return the release number."""
        release_number = self.releases.version + 1
        self.releases.publish(
            {"versions": self.in_use() | dict(versions), **metadata}, release_number
        )
        return release_number

    def roll_back(self, release_number: int) -> None:
        """Restore an earlier release. Later releases are retained and can be restored in the same way."""
        self.releases.publish(
            self.releases.record(release_number) | {"restores": release_number}
        )

    def load(
        self, horizons: int | Sequence[int], versions: Mapping[str, int] | None = None
    ) -> TwoStageModel:
        """Load the active models, or the given ``versions``, for a list of horizons or the first N horizons.

        All artifacts are read from storage. Raises :class:`IncompleteModelsError` if any are missing.
        """
        required_horizons = (
            range(1, horizons + 1) if isinstance(horizons, int) else horizons
        )
        versions = versions or self.in_use()
        if missing := [role for role in ROLES if role not in versions]:
            raise IncompleteModelsError(
                f"{self.releases.location} has no {' and no '.join(missing)}"
            )
        classifiers = self.classifiers.load(
            product(required_horizons), versions[CLASSIFIERS]
        )
        regressors = self.regressors.load(
            product(required_horizons, SIGNS), versions[REGRESSORS]
        )
        scalers = self.scalers.read(
            self.regressors.record(versions[REGRESSORS])["scalers_version"]
        )
        scaler_keys = set(
            map(tuple, scalers.dropna().select(*self.scalers.key).collect())
        )
        missing = [
            key
            for key in product(required_horizons, SIGNS, [TARGET, *regressors.features])
            if key not in scaler_keys
        ]
        if missing:
            raise IncompleteModelsError(
                f"{self.scalers.location} lacks {len(missing)} scalers, such as {missing[0]}"
            )
        return TwoStageModel(classifiers, regressors, scalers)

    def encoder(self, versions: Mapping[str, int] | None = None) -> Encoder:
        """Return an encoder with the loss rates the classifiers were trained on and the regressors' mean risks."""
        versions = versions or self.in_use()
        encoding_versions = [
            getattr(self, role).record(versions[role])["encodings_version"]
            for role in ROLES
            if role in versions
        ]
        encoder = self.encodings.encoder(encoding_versions[0])
        return (
            encoder
            if encoding_versions[0] == encoding_versions[-1]
            else encoder.with_mean_risks_of(
                self.encodings.encoder(encoding_versions[-1])
            )
        )


def _with_constant_columns(
    table: pa.Table, values: Mapping[str, int | str]
) -> pa.Table:
    for name, value in values.items():
        constant = pa.scalar(
            value, pa.int32() if isinstance(value, int) else pa.string()
        )
        table = table.append_column(name, pa.repeat(constant, table.num_rows))
    return table
