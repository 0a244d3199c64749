"""Helpers for building test tables, comparing results and inspecting query execution."""

import math
import re
import uuid
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from gramsieve.model.layouts import CLASS_COLUMNS_SETTING
from gramsieve.operators.corpus import add_file_keys
from gramsieve.plans.sizing import BROADCAST_SETTING
from gramsieve.sources.tables import SCHEMAS

_NO_BROADCAST_SETTINGS = {
    BROADCAST_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Settings that force small inputs through the code paths meant for large ones.
MODEL_SIZE_SETTINGS = {
    "small model": {},
    "large model": _NO_BROADCAST_SETTINGS,
    "many classes": _NO_BROADCAST_SETTINGS | {CLASS_COLUMNS_SETTING: "0"},
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


@contextmanager
def override_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_arrow_table(schema, rows):
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[type_name])
            for name, type_name in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_files_df(spark, texts):
    """Build a files DataFrame from a mapping of path to text."""
    rows = [
        (path.rpartition("/")[0] or "data", path.rpartition("/")[2], text)
        for path, text in texts.items()
    ]
    return add_file_keys(
        frame(spark, "folder string, file_name string, text string", rows)
    )


def make_labels_df(spark, labels):
    return frame(spark, "doc_id string, label string", labels.items())


def make_numbered_rows(**manifests):
    return [
        (name, line_no, line)
        for name, lines in manifests.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def make_lines_df(spark, **manifests):
    return frame(spark, SCHEMAS["manifest_lines"], make_numbered_rows(**manifests))


def add_table_file(folder, name, rows):
    """Append one Parquet part file to a table in a data directory."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    # Write to a hidden file and rename it so that a running stream never reads a partial file.
    pq.write_table(make_arrow_table(SCHEMAS[name], rows), table_dir / "_arriving")
    (table_dir / "_arriving").rename(part_path)


def write_tree(folder, contents):
    for name, content in contents.items():
        path = Path(folder) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)


def read_part_files(folder):
    """Concatenate the part files of a Spark output directory into one string."""
    return "".join(
        part.read_bytes().decode() for part in sorted(Path(folder).glob("part-*"))
    )


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each table in a data directory."""
    connection = duckdb.connect(config={"threads": 2})
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def collect_rows(result):
    if isinstance(result, DataFrame):
        return list(zip(*[column.to_pylist() for column in result.toArrow().columns]))
    return [tuple(row) for row in result]


def assert_rows_equal(actual, expected, tolerance=1e-9):
    """Assert that the rows match in any order, comparing floats within the tolerance."""
    actual = sorted(collect_rows(actual), key=_sort_key)
    expected = sorted(collect_rows(expected), key=_sort_key)
    assert len(actual) == len(expected), (actual[:10], expected[:10])
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)


def get_final_plan(df):
    """Execute ``df`` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def capture_query_plans(spark, action):
    """Run ``action`` and return the formatted final plan nodes of each Spark query it triggers."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()

    def get_executions():
        listener_bus.waitUntilEmpty()
        executions = status_store.executionsList()
        return {
            execution.executionId(): execution
            for execution in map(executions.apply, range(executions.size()))
        }

    def extract_final_plan_nodes(description):
        tree, *nodes = re.split(r"\n\n+(?=\(\d+\) )", description)
        final_tree = tree.split("== Initial Plan ==")[0]
        return "\n".join(node for node in nodes if node.split()[0] in final_tree)

    previous_executions = get_executions()
    action()
    new_executions = [
        execution
        for execution_id, execution in get_executions().items()
        if execution_id not in previous_executions
    ]
    return [
        extract_final_plan_nodes(execution.physicalPlanDescription())
        for execution in new_executions
    ]


def count_shuffled_rows(df, column):
    """Execute ``df`` and count the rows written to shuffles that include ``column`` or any ``first`` aggregate."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == "Exchange" and {column, "first"} & set(
            node.schema().fieldNames()
        ):
            total += node.metrics().apply("shuffleRecordsWritten").value()
        nodes += map(node.children().apply, range(node.children().size()))
    return total


def capture_stage_metrics(spark, action):
    """Run ``action`` and return the task count and shuffle records written for each of its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    return [
        SimpleNamespace(
            tasks=stage.numCompleteTasks(), shuffled=stage.shuffleWriteRecords()
        )
        for stage in stages
    ]


def _sort_key(row):
    return [repr(value) for value in row if not isinstance(value, float)], [
        v for v in row if isinstance(v, float)
    ]


def _values_match(got, wanted, tolerance):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=tolerance)
    return got == wanted
