"""Storage for fitted models, along with the feature lists and category codes needed for scoring."""

from dataclasses import asdict, dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.sql import SparkSession

from latewing.models.base import Regressor
from latewing.models.linear import LinearModel
from latewing.models.trees import TreeEnsemble
from latewing.operators.encoding import CategoryCodes
from latewing.operators.lookup import Lookup
from latewing.operators.splitting import YearSplit
from latewing.schema import FEATURES
from latewing.sources.storage import OwnFolder, RecordLog

_NATIVE_MODEL_TYPES = {cls.__name__: cls for cls in (LinearModel, TreeEnsemble)}
_MLLIB_MODEL_TYPE = PipelineModel.__name__
_CODES_SCHEMA = "column_name string, category string, code int"


@dataclass(frozen=True)
class SavedModel:
    model: Transformer
    features: tuple[str, ...]
    codes: CategoryCodes
    split: YearSplit | None = None


class ModelStore:
    """Versioned model store with atomic saves: artifacts are written before the version record.

    Saving under an existing name adds a version; loading returns the latest.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def save(
        self,
        name: str,
        model: Transformer,
        codes: CategoryCodes,
        recipe: str = "",
        split: YearSplit | None = None,
    ) -> None:
        """Save a new version. ``recipe`` is any text identifying the training data and settings."""
        artifact_dir = OwnFolder(self._spark, f"{self._folder}/{name}", "files")
        codes.table.write.parquet(f"{artifact_dir.path}/codes")
        model_type = type(model).__name__
        if model_type in _NATIVE_MODEL_TYPES:
            payload = {
                "kind": model_type,
                "features": model.features,
                "model": model.to_record(),
            }
        else:
            PipelineModel([model]).save(f"{artifact_dir.path}/model")
            payload = {"kind": _MLLIB_MODEL_TYPE, "features": FEATURES}
        artifact_info = {
            "files": artifact_dir.name,
            "codes_bytes": codes.lookup.max_bytes,
        }
        lineage = {"recipe": recipe, "split": split and asdict(split)}
        self._versions(name).append(lineage | artifact_info | payload)

    def holds(self, name: str, recipe: str) -> bool:
        """Return whether the latest version of the model exists and matches ``recipe``."""
        record = self._versions(name).latest()
        return record is not None and record["recipe"] == recipe

    def load(self, name: str) -> SavedModel:
        record = self._versions(name).latest()
        if record is None:
            raise FileNotFoundError(f"{self._folder} holds no model named {name}")
        artifact_path = f"{self._folder}/{name}/{record['files']}"
        if record["kind"] == _MLLIB_MODEL_TYPE:
            model = PipelineModel.load(f"{artifact_path}/model")
        else:
            model = _NATIVE_MODEL_TYPES[record["kind"]].from_record(record["model"])
        codes_df = self._spark.read.schema(_CODES_SCHEMA).parquet(
            f"{artifact_path}/codes"
        )
        codes = CategoryCodes(Lookup(codes_df, record["codes_bytes"]))
        split = YearSplit(**record["split"]) if record.get("split") else None
        return SavedModel(model, tuple(record["features"]), codes, split)

    def _versions(self, name: str) -> RecordLog:
        return RecordLog(self._spark, f"{self._folder}/{name}/versions")


def describe_settings(stage: Estimator | Transformer) -> str:
    """Return a stage's type and parameters as a string that is stable across runs."""
    if isinstance(stage, Regressor):
        return repr(stage)
    if isinstance(stage, Pipeline):
        return f"Pipeline({', '.join(map(describe_settings, stage.getStages()))})"
    params = {
        param.name: stage.getOrDefault(param)
        for param in stage.params
        if stage.isSet(param)
    }
    return f"{type(stage).__name__}({params})"
