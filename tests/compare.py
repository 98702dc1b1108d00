"""Helpers for comparing a DataFrame with DuckDB SQL run on the same folder of tables."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import suppress
from pathlib import Path

import duckdb
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reachline.sources.raw import SCHEMAS, get_table_path


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB with the folder's tables as views, and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(get_table_path(folder, table))
            file_pattern = path / "**" / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{file_pattern}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset, rounding floats to 10 significant digits so both engines agree."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    unexpected = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert not unexpected and not missing, (
        f"{unexpected.total()} surplus rows, such as {unexpected.most_common(3)};"
        f" {missing.total()} missing rows, such as {missing.most_common(3)}"
    )


def assert_matches_sql(actual: DataFrame, folder: str, sql: str) -> None:
    expected_columns, expected_rows = run_sql(folder, sql)
    assert actual.columns == expected_columns
    assert_same_rows(actual, expected_rows)


def start_comparisons(
    request, settings: dict, sql_by_query: dict
) -> Iterator[dict[tuple, Future]]:
    """Run a module's selected ``(query, setting)`` comparisons concurrently in a thread pool.

    On tables this small, query time is dominated by planning, which is single-threaded.
    """

    def compare(query: Callable, setting: str) -> None:
        session, folder = settings[setting]
        assert_matches_sql(query(session, folder), folder, sql_by_query[query])

    selected_cases = [
        (item.callspec.params["query"], item.callspec.params["setting"])
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(compare, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


def measure_stream_io(spark: SparkSession, query: StreamingQuery) -> tuple[int, int]:
    """Wait for a streaming query to terminate, and return its jobs' input and output record counts."""
    query.awaitTermination()
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    status_store = context.statusStore()
    stages_by_id = {}
    for job in map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId)):
        # Long sessions evict skipped stages, which processed no rows. All completed stages must remain.
        job_stages = {}
        for stage_id in job.stageIds:
            with suppress(Py4JJavaError):
                job_stages[stage_id] = status_store.lastStageAttempt(stage_id)
        num_completed = sum(
            stage.status().name() == "COMPLETE" for stage in job_stages.values()
        )
        assert num_completed >= status_store.job(job.jobId).numCompletedStages()
        stages_by_id |= job_stages
    stages = stages_by_id.values()
    return sum(s.inputRecords() for s in stages), sum(s.outputRecords() for s in stages)
