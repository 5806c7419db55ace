"""Helpers for building small input tables and comparing results with expected rows or DuckDB output."""

import datetime
import json
import math
import re
import unicodedata
import uuid
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lauter.queries.common_sql import RECORDS_CTES
from lauter.sources.inputs import SCHEMAS

DUCKDB_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def day(day_of_month):
    """Return the given day of March 2025 as a date."""
    return datetime.date(2025, 3, day_of_month)


def make_timestamp(day_of_month, seconds=0.0):
    """Return the timestamp ``seconds`` after midnight on the given day of March 2025."""
    return datetime.datetime(2025, 3, day_of_month) + datetime.timedelta(
        seconds=seconds
    )


def make_arrow_table(schema, dict_rows):
    return pa.Table.from_pylist(
        list(dict_rows), to_arrow_schema(StructType.fromDDL(schema))
    )


def make_df(spark, schema, tuples):
    """Create a DataFrame from tuples, using Arrow so that reading it needs no Python worker."""
    names = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        make_arrow_table(
            schema, (dict(zip(names, row, strict=True)) for row in tuples)
        ),
        schema,
    )


def make_input_df(spark, table_name, dict_rows):
    """Create a DataFrame with an input table's schema; columns missing from a row are null."""
    return spark.createDataFrame(
        make_arrow_table(SCHEMAS[table_name], dict_rows), SCHEMAS[table_name]
    )


def write_tables(folder, **tables):
    """Write all input tables to a folder, empty unless rows are given, and return its path."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(tuples):
    return sorted(
        tuples,
        key=lambda row: [
            (value is not None, 0 if value is None else value) for value in row
        ],
    )


def run_sql(data_dir, sql):
    """Run a DuckDB query over the input tables in ``data_dir`` and return its schema and rows."""
    with duckdb.connect() as db:
        for name in SCHEMAS:
            db.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = db.sql(sql)
        return list(zip(result.columns, map(str, result.types))), result.fetchall()


def query_rows(data_dir, sql):
    """Return the rows of a DuckDB query that can reference the cleaned ``records``, ``points`` and ``listings`` CTEs."""
    return run_sql(data_dir, f"WITH {RECORDS_CTES} FROM ({sql})")[1]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9, abs=1e-7) if isinstance(v, float) else v
                for v in expected_row
            )
    assert actual[len(expected) :] == expected[len(actual) :]


def assert_matches_sql(df, data_dir, sql, json_columns=()):
    """Assert that ``df`` matches the schema and rows of a DuckDB query, comparing ``json_columns`` by parsed value."""
    columns, expected = run_sql(data_dir, sql)
    assert df.dtypes == [
        (name, DUCKDB_TYPES[duckdb_type]) for name, duckdb_type in columns
    ]

    def normalise_row(row):
        fields = zip(df.columns, row)
        return tuple(
            json.dumps(json.loads(v), sort_keys=True) if name in json_columns else v
            for name, v in fields
        )

    assert_same_rows(map(normalise_row, df.collect()), map(normalise_row, expected))


def haversine_m(lat_a, lon_a, lat_b, lon_b):
    d_lat = math.radians(lat_b - lat_a)
    d_lon = math.radians(lon_b - lon_a)
    cos_product = math.cos(math.radians(lat_a)) * math.cos(math.radians(lat_b))
    return (
        2
        * 6_371_000
        * math.asin(
            min(
                1,
                math.sqrt(
                    math.sin(d_lat / 2) ** 2 + cos_product * math.sin(d_lon / 2) ** 2
                ),
            )
        )
    )


def folded(text):
    """Normalise text by lowercasing it and removing accents, punctuation and whitespace."""
    return "".join(
        char for char in unicodedata.normalize("NFKD", text).lower() if char.isalnum()
    )


def find_connected_components(nodes, edges):
    """Return the connected components of an undirected graph as sets of nodes."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {frozenset(component) for component in component_by_node.values()}


def list_data_files(folder):
    """Return the relative paths of all Parquet files under ``folder``."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("*.parquet")}


def with_task_failure(df):
    """The rows of ``df`` as a DataFrame whose tasks fail, as they would if a run stopped partway."""
    return df.repartition(2).where(
        "assert_true(spark_partition_id() < 0, 'stopped partway') IS NULL"
    )


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_max_join_rows(spark, action):
    """Run ``action`` and return the largest output row count of any join, from Spark's SQL metrics."""
    return max(count for _, count in _collect_output_row_metrics(spark, action, "Join"))


def measure_scanned_rows(spark, action, *folders):
    """Run ``action`` and return, for each of ``folders``, the row counts of its non-empty scans.

    Requires a ``spark.sql.maxMetadataStringLength`` large enough that plans do not truncate paths.
    """
    scans = _collect_output_row_metrics(spark, action, "Scan parquet")
    return [
        [count for scan, count in scans if count and str(folder) in scan]
        for folder in folders
    ]


def _collect_output_row_metrics(spark, action, node_type):
    """Run ``action`` and return the description and output row count of each plan node matching ``node_type``."""
    store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_latest_execution_id():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = store.executionsList()
        return -1 if executions.isEmpty() else executions.last().executionId()

    baseline_id, counts = get_latest_execution_id(), []
    action()
    for execution_id in range(baseline_id + 1, get_latest_execution_id() + 1):
        if store.execution(execution_id).isDefined():
            values = dict(
                re.findall(
                    r"(\d+) -> ([\d,]+)",
                    store.executionMetrics(execution_id).mkString(" "),
                )
            )
            for node in (
                node
                for node in as_java(store.planGraph(execution_id).allNodes())
                if node_type in node.name()
            ):
                metrics = [
                    metric
                    for metric in as_java(node.metrics())
                    if "output rows" in metric.name()
                ]
                counts += [
                    (node.desc(), values.get(str(metric.accumulatorId()), "0"))
                    for metric in metrics
                ]
    return [(node, int(count.replace(",", ""))) for node, count in counts]


def count_tasks(spark, action):
    """Run ``action`` and return the number of Spark tasks it completed."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    job_group = uuid.uuid4().hex
    previous_job_group = sc.getLocalProperty("spark.jobGroup.id")
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", previous_job_group)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        info.numCompletedTasks for info in map(tracker.getStageInfo, stages) if info
    )


def find_files_containing(folder, text):
    """Return the Parquet files under ``folder`` whose data contains ``text``."""
    return [
        path
        for path in Path(folder).rglob("*.parquet")
        if text in str(pq.ParquetFile(path).read().to_pydict())
    ]
