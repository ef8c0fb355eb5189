"""Helpers for capturing SQL operator and stage metrics from a Spark session."""

from contextlib import contextmanager


@contextmanager
def output_rows(spark, node_name, mentioning=""):
    """Yield a list that is populated on exit with the output row count of each matching plan node run in the block."""
    store = spark._jsparkSession.sharedState().statusStore()
    counts = []
    as_java = getattr(spark._jvm, "scala.jdk.javaapi.CollectionConverters").asJava

    def get_latest_execution_id():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return store.executionsList().last().executionId()

    spark.range(1).collect()
    first_id = get_latest_execution_id() + 1
    yield counts
    for execution_id in range(first_id, get_latest_execution_id() + 1):
        if store.execution(execution_id).isEmpty():
            continue
        metric_values = {
            entry._1(): entry._2()
            for entry in as_java(store.executionMetrics(execution_id).toList())
        }
        for node in as_java(store.planGraph(execution_id).allNodes()):
            if node.name().startswith(node_name) and mentioning in node.desc():
                accumulator_ids = [
                    metric.accumulatorId()
                    for metric in as_java(node.metrics())
                    if metric.name().endswith("output rows")
                ]
                counts.extend(
                    int(metric_values.get(key, "0").replace(",", ""))
                    for key in accumulator_ids
                )


@contextmanager
def stages(spark):
    """Yield a list that is populated on exit with the metrics of each stage run in the block."""
    context, stage_metrics = spark._jsc.sc(), []

    def run_marker_stage():
        spark.range(1).collect()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().jobsList(None).head().stageIds().head()

    first_id = run_marker_stage() + 1
    yield stage_metrics
    attempts = (
        context.statusStore().lastStageAttempt(stage_id)
        for stage_id in range(first_id, run_marker_stage())
    )
    stage_metrics.extend(stage for stage in attempts if stage.numCompleteTasks())
