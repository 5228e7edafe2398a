"""Run the scheduled jobs on catalog tables and publish the results as views.

Each view points to the active folders of one stored table, which are immutable. Views are
updated only after the entire run succeeds, so readers never see a partially written table.
"""

from pyspark.sql import SparkSession

from casedesk.jobs.run import Run
from casedesk.jobs.schedule import carry_out
from casedesk.plans.classification import CLASSIFICATION_COLUMNS
from casedesk.plans.refinement import REFINED_COLUMNS
from casedesk.settings import Settings
from casedesk.sources.desk import Desk, table_path
from casedesk.sources.schemas import RUN_TABLES, SCHEMAS


def open_catalog_run(
    spark: SparkSession, input_namespace: str, output_namespace: str, settings: Settings
) -> Run:
    """A run at `settings.now` that keeps its files under the output namespace's location."""
    if input_namespace.lower() == output_namespace.lower():
        raise ValueError(
            "The output namespace must differ from the input's; both hold `anchors`."
        )
    location = spark.catalog.getDatabase(output_namespace).locationUri
    return Run(
        Desk.from_catalog(spark, input_namespace, settings), f"{location}/casedesk"
    )


def run_on_catalog(
    spark: SparkSession, input_namespace: str, output_namespace: str, settings: Settings
) -> Run:
    """Assign, refine and classify cases, then publish `anchors`, `refined` and `classification`.

    The first run starts from the input anchors, and later runs start from the published anchors.
    `classification` has a trailing `card_group` column, which the report requires.
    """
    run = open_catalog_run(spark, input_namespace, output_namespace, settings)
    run.begin(RUN_TABLES)
    if spark.catalog.tableExists(f"{output_namespace}.anchors"):
        _reset_to_published(run, f"{output_namespace}.anchors")
    carry_out(run, output_namespace)
    for view_name, table, columns in (
        ("anchors", run.anchors, SCHEMAS["anchors"].names),
        ("refined", run.refined, REFINED_COLUMNS),
        ("classification", run.classification, (*CLASSIFICATION_COLUMNS, "card_group")),
    ):
        _publish(
            spark,
            f"{output_namespace}.{view_name}",
            table.folders(),
            ", ".join(columns),
        )
    return run


def register_input_views(
    spark: SparkSession, input_folder: str, namespace: str
) -> None:
    """Register the tables in `input_folder` as views in an existing namespace."""
    for table in RUN_TABLES:
        _publish(spark, f"{namespace}.{table}", [table_path(input_folder, table)], "*")


def _reset_to_published(run: Run, view_name: str) -> None:
    """Roll back anchor changes that an earlier failed run wrote but never published."""
    published_df = run.inputs.spark.table(view_name)
    is_resumed = any(step.startswith(run.moment) for step in run.anchors.steps())
    stored_files = run.anchors.read().inputFiles() if run.anchors.exists() else []
    if not is_resumed and set(stored_files) != set(published_df.inputFiles()):
        run.anchors.replace(published_df, run.step("published"))


def _publish(
    spark: SparkSession, view_name: str, folders: list[str], select_list: str
) -> None:
    selects = [
        f"SELECT {select_list} FROM parquet.`{path.replace('`', '``')}`"
        for path in folders
    ]
    # ALTER VIEW is a single catalog update, whereas replacing the view would briefly drop it.
    command = "ALTER" if spark.catalog.tableExists(view_name) else "CREATE"
    spark.sql(f"{command} VIEW {view_name} AS {' UNION ALL '.join(selects)}")
