"""Run a user-supplied SQL file against the warehouse."""

from __future__ import annotations

import re
from functools import partial, reduce
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DayTimeIntervalType

from stallbook.plans.analysis.report import AnalysisResult, run_analyses
from stallbook.plans.load.schema import run_full_load
from stallbook.session import create_local_dataframe, clone_session
from stallbook.sources.feeds import Feeds
from stallbook.sources.files import HadoopFileSystem
from stallbook.sources.warehouse import Warehouse

STARTER_FILE = "starter_analyses.sql"

RESULT_SCHEMA = "statement_no int, statement string, status string, error string, row_order bigint, result_row string"

# Spark returns this type for date subtraction. Warehouse SQL expects a number of days, so results are cast to int.
_DAY_INTERVAL_TYPE = DayTimeIntervalType(DayTimeIntervalType.DAY)

_COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"
_QUOTED_PATTERN = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
_STATEMENT_PATTERN = re.compile(
    f"(?:{_COMMENT_PATTERN}|{_QUOTED_PATTERN}|[^;])+", re.DOTALL
)


def split_statements(script: str) -> list[str]:
    """Split a script on semicolons outside quotes and comments, dropping comment-only fragments."""
    fragments = (fragment.strip() for fragment in _STATEMENT_PATTERN.findall(script))
    return [
        fragment
        for fragment in fragments
        if re.sub(_COMMENT_PATTERN, "", fragment, flags=re.DOTALL).strip()
    ]


def run_statements(warehouse: Warehouse, script: str) -> list[AnalysisResult]:
    """Register each warehouse table as a temp view of the same name and run the statements in order.

    Statements share an isolated session, so their views and settings persist between statements without
    affecting the caller. Result schemas vary, so each row is serialized to JSON, with a monotonically
    increasing ``row_order`` that preserves the statement's output order.
    """
    session = clone_session(warehouse.spark)
    session_warehouse = Warehouse(session, warehouse.location)
    for name in session_warehouse.table_names():
        session_warehouse.read(
            session_warehouse.declaration(name)
        ).createOrReplaceTempView(name)
    statements = enumerate(split_statements(script), 1)
    return run_analyses(
        {
            f"statement {number}": partial(_execute_statement, session, sql)
            for number, sql in statements
        }
    )


def _execute_statement(session: SparkSession, statement: str) -> DataFrame:
    result = session.sql(statement)
    # Rename columns by position because a query can return duplicate column names.
    positional_df = result.toDF(*[f"c{index}" for index in range(len(result.columns))])
    output_cols = [
        (
            F.col(col_name).cast("int")
            if field.dataType == _DAY_INTERVAL_TYPE
            else F.col(col_name)
        ).alias(field.name)
        for col_name, field in zip(positional_df.columns, result.schema, strict=True)
    ]
    row_json = F.to_json(F.struct(*output_cols), {"ignoreNullFields": "false"})
    return positional_df.select(
        F.monotonically_increasing_id().alias("row_order"), row_json.alias("result_row")
    )


def run_sql_file(
    spark: SparkSession, warehouse_dir: str, sql_file: str | None = None
) -> DataFrame:
    """Run a file of semicolon-separated statements on a loaded warehouse, continuing on failure.

    Each result row is returned as JSON alongside its statement. A statement that fails or returns no rows
    produces one row with a null ``result_row``. Runs the starter analyses if no file is given.
    """
    starter_path = resources.files(__package__) / STARTER_FILE
    script = (
        HadoopFileSystem(spark).read_text(sql_file)
        if sql_file
        else starter_path.read_text(encoding="utf-8")
    )
    result_dfs, status_only_rows = [], []
    results = run_statements(Warehouse(spark, warehouse_dir), script)
    for number, (sql, result) in enumerate(
        zip(split_statements(script), results, strict=True), 1
    ):
        if result.error or result.rows.isEmpty():
            status_only_rows.append(
                (
                    number,
                    sql,
                    "failed" if result.error else "done",
                    result.error,
                    None,
                    None,
                )
            )
        else:
            result_dfs.append(
                result.rows.select(
                    F.lit(number), F.lit(sql), F.lit("done"), F.lit(None), "*"
                )
            )
    report = reduce(
        DataFrame.union,
        result_dfs,
        create_local_dataframe(spark, status_only_rows, RESULT_SCHEMA),
    )
    return report.orderBy("statement_no", "row_order")


def analysis_file_run(
    spark: SparkSession, feed_dir: str, sql_file: str | None = None
) -> DataFrame:
    """Load an export into a temporary warehouse and run a file of SQL statements on it."""
    warehouse = Warehouse(spark)
    run_full_load(Feeds(spark, feed_dir).verified(), warehouse)
    return run_sql_file(spark, warehouse.location, sql_file)
