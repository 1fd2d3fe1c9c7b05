"""Test that ad hoc SQL is restricted to reading gold. The malicious queries are synthetic."""

import pytest

from barwright.reports.adhoc import MAX_ROWS, run_query
from barwright.sources.scratch import cached
from tests.building import make_bars


@pytest.fixture(scope="module")
def gold(spark):
    spark.range(1).createOrReplaceTempView("payroll")
    spark.udf.register("shout", str.upper)
    yield make_bars(spark, A=[1, 2], B=[5])
    spark.catalog.dropTempView("payroll")


@pytest.mark.parametrize(
    "text, expected",
    [
        ("SELECT close FROM gold ORDER BY close DESC;", [5, 2, 1]),
        ("select max(close) from GOLD -- drop table gold", [5]),
        ("SELECT max(close) FROM gold; -- note; with a semicolon", [5]),
        ("SELECT ';--' FROM gold LIMIT 1; /* note */ ;", [";--"]),
        (
            "SELECT count(*) FROM gold, range(2) WHERE extract(YEAR FROM date) = 2024",
            [6],
        ),
        (
            "SELECT round(percentile(close, 0.5)) FROM gold WHERE trim(ticker) != ''",
            [2],
        ),
        ("WITH best AS (SELECT max(close) AS top FROM gold) SELECT top FROM best", [5]),
        ("SELECT ticker FROM gold WHERE close > (SELECT avg(close) FROM gold)", ["B"]),
        ("SELECT sum(close) OVER w FROM gold WINDOW w AS (ORDER BY close)", [1, 3, 8]),
        ("SELECT '{insert} reflect(' FROM gold LIMIT 1", ["{insert} reflect("]),
        (
            "SELECT transform(array(close), x -> -x)[0] FROM gold WHERE close BETWEEN 4 AND 6",
            [-5],
        ),
        (
            "SELECT n FROM gold LATERAL VIEW explode(array(7)) AS n WHERE ticker LIKE 'B%'",
            [7],
        ),
    ],
)
def test_runs_read_only_queries_on_gold(gold, text, expected):
    assert [
        row[0] for row in run_query(gold, text).rows_or_raise().collect()
    ] == expected


@pytest.mark.parametrize(
    "text",
    [
        "",
        "1 + 1",
        "gold.groupBy('sector').count()",
        "DROP VIEW payroll",
        "SET spark.sql.ansi.enabled = false",
        "INSERT OVERWRITE DIRECTORY 'nowhere' USING parquet SELECT * FROM gold",
        "WITH x AS (SELECT 1) INSERT INTO payroll SELECT * FROM x",
        "SELECT 1; DROP VIEW payroll",
        "SELECT 1) INSERT INTO payroll (SELECT 1",
        "SELECT 1) UNION ALL (SELECT 2",
        "SELECT from_xml('<r><a>1</a></r>', 'a int', map('rowValidationXSDPath', '/etc/hosts'))",
        "SELECT * FROM python_worker_logs()",
        "SELECT input_file_name(), current_user() FROM gold",
        "EXECUTE IMMEDIATE 'DROP VIEW payroll'",
        "SELECT * FROM payroll",
        "SELECT * FROM text.`/etc/hostname`",
        "SELECT (SELECT max(id) FROM payroll) FROM gold",
        "SELECT * FROM payroll, (WITH payroll AS (SELECT 1) SELECT * FROM payroll)",
        "SELECT * FROM IDENTIFIER('pay' || 'roll')",
        "SELECT TRANSFORM(ticker) USING 'cat' FROM gold",
        "SELECT '${env:HOME}'",
        "SELECT * FROM gold LATERAL VIEW reflect('java.lang.System', 'nanoTime') AS t",
        "SELECT shout(ticker) FROM gold",
        "SELECT `Java_Method`('java.lang.System', 'nanoTime')",
        "SELECT IDENTIFIER('ref' || 'lect')('java.lang.System', 'nanoTime')",
        "SELECT IDENTIFIER('reflect')('java.lang.System', 'nanoTime')",
        "SELECT rank() OVER w FROM gold WINDOW w AS (ORDER BY reflect('java.lang.Math', 'random'))",
    ],
)
def test_rejects_invalid_or_unsafe_queries(spark, gold, text):
    result = run_query(gold, text)
    assert result.rows is None and result.error.startswith("Query refused")
    assert [table.name for table in spark.catalog.listTables()] == ["payroll"]


@pytest.mark.parametrize(
    "text, hint",
    [
        ("SELECT prize FROM gold", "prize"),
        ("SELECT raise_error(concat('no ', ticker)) FROM gold WHERE close = 5", "no B"),
    ],
)
def test_failed_query_reports_error_and_leaves_session_usable(gold, text, hint):
    result = run_query(gold.repartition(2), text)
    assert result.error.startswith("Query failed") and hint in result.error
    assert run_query(gold, "TABLE gold").rows.count() == 3


def test_query_does_not_unpersist_cached_input(spark):
    with cached(make_bars(spark, C=[7])) as gold_df:
        assert run_query(gold_df, "SELECT close FROM gold").rows.first().close == 7
        assert gold_df.storageLevel.useMemory


def test_truncates_result_to_max_rows(spark):
    rows = run_query(
        spark.range(9000), "SELECT id FROM gold ORDER BY id DESC"
    ).rows.collect()
    assert [row.id for row in rows] == list(range(8999, 8999 - MAX_ROWS, -1))
