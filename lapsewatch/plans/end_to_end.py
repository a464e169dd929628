"""Resumable pipeline that exports policies, builds the panel and trains both models."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.errors import InputError
from lapsewatch.evaluation.metrics import HEADLINE_METRICS
from lapsewatch.models.network import NetworkSettings
from lapsewatch.plans import portfolio, training
from lapsewatch.sources import files
from lapsewatch.sources.policy_files import read_policies

# Maps each stage to its upstream stage, in execution order.
STAGE_DEPENDENCIES = {
    "export": None,
    "panel": "export",
    "logreg": "panel",
    "network": "panel",
}
TRAINERS = ("logreg", "network")


def run_stages(
    spark: SparkSession,
    policies_path: str,
    out_dir: str,
    only_stage: str | None = None,
    network_settings: NetworkSettings = NetworkSettings(),
) -> list[str]:
    """Run all unfinished stages, or rerun just `only_stage`, and return the stages that ran.

    A stage's marker file is set to 'running' before its first write and 'finished' after its last, so
    partial output is never treated as complete. The marker also records the upstream stage's attempt ID,
    so rerunning a stage invalidates its downstream stages.
    """
    if only_stage is not None and only_stage not in STAGE_DEPENDENCIES:
        raise InputError(
            f"There is no stage {only_stage}; choose from {', '.join(STAGE_DEPENDENCIES)}."
        )
    raw_path = files.join(out_dir, "export", "policies.csv")
    panel_path = files.join(out_dir, "panel", "panel.parquet")
    stage_tasks = {
        "export": lambda: portfolio.export_policies(
            read_policies(spark, policies_path), raw_path
        ),
        "panel": lambda: portfolio.build_policy_panel(spark, raw_path, panel_path),
        "logreg": lambda: training.train_logreg(
            spark, panel_path, files.join(out_dir, "logreg")
        ),
        "network": lambda: training.train_network(
            spark, panel_path, files.join(out_dir, "network"), settings=network_settings
        ),
    }
    executed_stages = []
    for stage in [only_stage] if only_stage else STAGE_DEPENDENCIES:
        if not only_stage and _get_finished_attempt(spark, out_dir, stage):
            continue
        upstream = STAGE_DEPENDENCIES[stage]
        marker = {
            "attempt": uuid.uuid4().hex,
            "source": upstream and _require_finished(spark, out_dir, upstream),
        }
        files.write_json(
            spark, _marker_path(out_dir, stage), {**marker, "status": "running"}
        )
        stage_tasks[stage]()
        files.write_json(
            spark, _marker_path(out_dir, stage), {**marker, "status": "finished"}
        )
        executed_stages.append(stage)
    return executed_stages


def read_results(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return both trainers' saved metrics per `model_name` and `split`."""

    def read_trainer_metrics(trainer: str) -> DataFrame:
        _require_finished(spark, out_dir, trainer)
        metrics = training.read_metrics(spark, files.join(out_dir, trainer))
        return metrics.select(
            F.lit(trainer).alias("model_name"), "split", *HEADLINE_METRICS
        )

    return reduce(DataFrame.union, map(read_trainer_metrics, TRAINERS))


def _marker_path(out_dir: str, stage: str) -> str:
    return files.join(out_dir, "stages", f"{stage}.json")


def _get_finished_attempt(spark: SparkSession, out_dir: str, stage: str) -> str | None:
    marker = files.read_json(spark, _marker_path(out_dir, stage))
    upstream = STAGE_DEPENDENCIES[stage]
    if marker is None or marker["status"] != "finished":
        return None
    return (
        marker["attempt"]
        if marker["source"]
        == (upstream and _get_finished_attempt(spark, out_dir, upstream))
        else None
    )


def _require_finished(spark: SparkSession, out_dir: str, stage: str) -> str:
    attempt_id = _get_finished_attempt(spark, out_dir, stage)
    if attempt_id is None:
        raise InputError(f"Stage {stage} has not finished in {out_dir}.")
    return attempt_id
