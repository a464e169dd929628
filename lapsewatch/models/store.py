"""Model persistence: a saved-models table, a single directory, or a versioned registry."""

from dataclasses import dataclass
from typing import Any
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.errors import ModelError
from lapsewatch.features import vocabulary
from lapsewatch.features.contract import FeatureContract
from lapsewatch.features.encoding import Encoder
from lapsewatch.models.risk_model import RiskModel
from lapsewatch.operators.bounded import collect_bounded
from lapsewatch.sources import files
from lapsewatch.sources.tables import is_write_complete, read_table, write_table

MODEL_FILE = "model.json"
ENCODER_FILE = "encoder.json"
VOCABULARY_TABLE = "vocabulary.parquet"
MAX_MODELS = 1_000


def models_from_table(saved_models_df: DataFrame, *names: str) -> list[RiskModel]:
    """Load the named models from a saved-models table in the requested order, or all models if no names are given."""
    selected_df = (
        saved_models_df.filter(F.col("model_name").isin(*names))
        if names
        else saved_models_df
    )
    records = {
        row["model_name"]: row
        for row in collect_bounded(selected_df, "saved models", MAX_MODELS)
    }
    missing_names = [name for name in names if name not in records]
    if missing_names:
        raise ModelError(f"There is no saved model named {', '.join(missing_names)}.")
    return [RiskModel.from_record(records[name]) for name in names or sorted(records)]


def save_model(spark: SparkSession, model: RiskModel, model_dir: str) -> None:
    """Write the vocabulary as a table, then the moments, layer sizes and weights as JSON that round-trips exactly."""
    _write_vocabulary(spark, model.encoder, model_dir)
    files.write_json(
        spark,
        files.join(model_dir, MODEL_FILE),
        model.to_record(with_values=False),
        indent=None,
    )


def load_model(spark: SparkSession, model_dir: str) -> RiskModel:
    return RiskModel.from_record(_read_artifact(spark, model_dir, MODEL_FILE))


def save_encoder(spark: SparkSession, encoder: Encoder, encoder_dir: str) -> None:
    _write_vocabulary(spark, encoder, encoder_dir)
    files.write_json(
        spark,
        files.join(encoder_dir, ENCODER_FILE),
        encoder.to_record(with_values=False),
    )


def load_encoder(spark: SparkSession, encoder_dir: str) -> Encoder:
    return Encoder.from_record(_read_artifact(spark, encoder_dir, ENCODER_FILE))


@dataclass(frozen=True)
class Registry:
    """Stores models under `<root>/<name>/<version>`. Published versions are immutable."""

    spark: SparkSession
    root: str

    def folder(self, name: str, version: str) -> str:
        return files.join(
            self.root, _encode_path_segment(name), _encode_path_segment(version)
        )

    def versions(self, name: str) -> list[str]:
        """List a model's versions, including partially published ones."""
        return list(
            map(
                unquote,
                files.list_dir(
                    self.spark, files.join(self.root, _encode_path_segment(name))
                ),
            )
        )

    def next_version(self, *names: str) -> str:
        """Return the next major version number above all existing versions of the given models."""
        major_versions = [
            version.partition(".")[0]
            for name in names
            for version in self.versions(name)
        ]
        return str(
            1
            + max(
                (int(major) for major in major_versions if major.isdecimal()), default=0
            )
        )

    def publish(
        self, model: RiskModel, contract: FeatureContract | None = None
    ) -> RiskModel:
        """Save a model, with its feature contract if given, and return the reloaded copy.

        Republishing the same model is a no-op; publishing a different model under an existing version fails.
        """
        model_dir = self.folder(model.name, model.version)
        if files.read_json(self.spark, files.join(model_dir, MODEL_FILE)) is None:
            # Write the model file last, so any reader that can load the model also finds its contract.
            if contract is not None:
                contract.write(model_dir)
            save_model(self.spark, model, model_dir)
        stored_model = load_model(self.spark, model_dir)
        if stored_model.to_record() != model.to_record():
            raise ModelError(
                f"Version {model.version} of {model.name} already holds a different model."
            )
        return stored_model

    def load(self, name: str, version: str) -> RiskModel:
        return load_model(self.spark, self.folder(name, version))

    def contract(self, name: str, version: str) -> FeatureContract:
        return FeatureContract.read(self.spark, self.folder(name, version))


def _write_vocabulary(spark: SparkSession, encoder: Encoder, artifact_dir: str) -> None:
    write_table(
        vocabulary.vocabularies_to_table(spark, encoder.cat_cols, encoder.cat_values),
        files.join(artifact_dir, VOCABULARY_TABLE),
    )


def _read_artifact(
    spark: SparkSession, artifact_dir: str, filename: str
) -> dict[str, Any]:
    """Read a JSON record and add `cat_values` from the vocabulary table in the same directory."""
    record = files.read_json(spark, files.join(artifact_dir, filename))
    vocabulary_path = files.join(artifact_dir, VOCABULARY_TABLE)
    if record is None or not is_write_complete(spark, vocabulary_path):
        raise ModelError(
            f"{files.join(artifact_dir, filename)} or its vocabulary is missing or was not written completely."
        )
    vocabulary_df = read_table(spark, vocabulary_path, vocabulary.VOCABULARY_SCHEMA)
    return record | {
        "cat_values": vocabulary.vocabularies_from_table(
            vocabulary_df, record["cat_cols"]
        )
    }


def _encode_path_segment(segment: str) -> str:
    if not segment.strip("."):
        raise ModelError(f"'{segment}' cannot serve as a model name or version.")
    return quote(segment, safe="")
