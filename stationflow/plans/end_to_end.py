"""The whole way from raw files to evaluated models, in stages that survive a stop."""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stationflow.models.boosting import FULL_BOOSTING, LIGHT_BOOSTING, Boosting
from stationflow.models.ensembles import FULL_FOREST, LIGHTWEIGHT_FOREST, Forest
from stationflow.operators.datasets import DEFAULT_PREPARATION_CONFIG, Recipe
from stationflow.plans import ingest, preparation, training
from stationflow.sources import storage
from stationflow.sources.tables import Workspace

log = logging.getLogger(__name__)


class Stage(NamedTuple):
    """A step of a run, and the settings that its output depends on."""

    name: str
    run: Callable[[], object]
    settings: str = ""


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    full_models: bool = False,
    recipe: Recipe = DEFAULT_PREPARATION_CONFIG,
    forest: Forest = FULL_FOREST,
    boosting: Boosting = FULL_BOOSTING,
) -> DataFrame:
    """Ingest both deliveries, prepare them, train both models and report their validation errors.

    Every stage reads what the ones before it stored. Run again on the same ``output_dir``, it
    goes on from the first stage that was cut short or whose data folder or settings have changed.
    Unless ``full_models`` or any model setting is given, it fits light models, saved as trials.
    """
    workspace = Workspace.at(spark, output_dir)
    is_trial = not full_models and (forest, boosting) == (FULL_FOREST, FULL_BOOSTING)
    if is_trial:
        forest = LIGHTWEIGHT_FOREST
        boosting = LIGHT_BOOSTING

    def load(job: Callable[..., DataFrame]) -> Stage:
        source = storage.qualify_path(spark, data_dir)
        return Stage(job.__name__, lambda: job(spark, data_dir, workspace.root), source)

    def prepare() -> None:
        ground = workspace.read(ingest.GROUND)
        satellite = workspace.read(ingest.SATELLITE)
        preparation.prepare(workspace, ground, satellite, recipe)

    def train(name: str, settings: Forest | Boosting) -> Stage:
        described = f"{settings}, trial={is_trial}"
        return Stage(
            name,
            lambda: training.fit_and_save(workspace, settings, is_trial),
            described,
        )

    def evaluate() -> None:
        models = training.saved_models(workspace, is_trial=is_trial)
        training.score_models(workspace, "validation", models, ["validation"])

    stages = [
        load(ingest.ingest_ground),
        load(ingest.ingest_satellite),
        Stage("prepare", prepare, recipe.to_json()),
        train("train_forest", forest),
        train("train_boosted", boosting),
        Stage("evaluate", evaluate),
    ]
    run_pending_stages(workspace, stages)
    errors = workspace.read("reports/errors/validation")
    return errors.drop("split").withColumnRenamed("n_rows", "n_validation")


def run_pending_stages(workspace: Workspace, stages: Sequence[Stage]) -> None:
    """Run all stages from the first that has not been finished with its present settings.

    A journal lists the finished ones. A stage and all after it are struck off before it starts,
    since it overwrites their inputs, and it is entered once it has stored all of its output.
    """
    journal = workspace.journal("finished_stages")
    finished = journal.latest() or []
    wanted = [[stage.name, stage.settings] for stage in stages]
    for place, stage in enumerate(stages):
        if finished[: place + 1] == wanted[: place + 1]:
            log.info("Stage %s is already finished", stage.name)
            continue
        log.info("Running stage %s", stage.name)
        journal.append(wanted[:place])
        stage.run()
        journal.append(wanted[: place + 1])
