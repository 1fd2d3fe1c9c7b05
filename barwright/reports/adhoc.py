"""Run ad hoc user SQL against gold data, exposed as the table ``gold``.

The SQL is parsed with Spark's parser, and the unresolved plan is validated before analysis or
execution. It must be a single query that reads only ``gold`` and calls only allowlisted built-in
functions that operate solely on their arguments.
"""

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import ParseException, PySparkException
from pyspark.sql import DataFrame, SparkSession

from barwright.sources.scratch import checkpoint

TABLE_NAME = "gold"
MAX_ROWS = 5_000

SECTOR_VOLATILITY_QUERY = """
SELECT sector, avg(volatility_20) AS avg_volatility
FROM gold
GROUP BY sector
ORDER BY avg_volatility DESC NULLS LAST, sector NULLS LAST
"""

# Allowlist of built-in function groups, as named in Spark's documentation. Excludes format
# parsers, whose options can reference files, and functions that access the environment.
ALLOWED_FUNCTION_GROUPS = (
    "agg_funcs",
    "array_funcs",
    "bitwise_funcs",
    "collection_funcs",
    "conditional_funcs",
    "conversion_funcs",
    "datetime_funcs",
    "generator_funcs",
    "hash_funcs",
    "lambda_funcs",
    "map_funcs",
    "math_funcs",
    "predicate_funcs",
    "string_funcs",
    "struct_funcs",
    "window_funcs",
)
EXTRA_ALLOWED_FUNCTIONS = ("assert_true", "raise_error", "range", "typeof")

# Matches a semicolon followed only by other semicolons, whitespace and comments.
_TRAILING_SEMICOLON = re.compile(r";(?=(?:[;\s]|--[^\n]*|/\*.*?\*/)*+\Z)", re.DOTALL)

# Maps a class name substring of each disallowed plan node to its rejection reason.
DISALLOWED_CLAUSES = {
    "ScriptTransformation": "TRANSFORM runs a program",
    "WithUnresolvedIdentifier": "IDENTIFIER hides what it names",
}


class QueryRejectedError(ValueError):
    """Raised when the SQL is not a permitted read-only query on the gold table."""


@dataclass(frozen=True)
class QueryResult:
    """A query's result ``rows`` on success, or an ``error`` message to display on failure."""

    rows: DataFrame | None = None
    error: str | None = None

    def rows_or_raise(self) -> DataFrame:
        """Return the rows or raise ``ValueError``, for callers that cannot display an error."""
        if self.rows is None:
            raise ValueError(self.error)
        return self.rows


def run_query(gold_df: DataFrame, query: str, max_rows: int = MAX_ROWS) -> QueryResult:
    """Run ``query``, limited to ``max_rows`` rows. Query errors are returned, not raised."""
    spark = gold_df.sparkSession
    view_name = f"gold_{uuid.uuid4().hex}"
    # Dropping a view uncaches its plan, so use a no-op filter to make it differ from the caller's.
    gold_df.filter("true").createTempView(view_name)
    try:
        statement = f"WITH {TABLE_NAME} AS (SELECT * FROM {view_name}) ({_parse_single_query(spark, query)}\n)"
        _validate_statement(spark, statement, view_name)
        return QueryResult(rows=checkpoint(spark.sql(statement).limit(max_rows)))
    except QueryRejectedError as exc:
        return QueryResult(error=f"Query refused: {exc}")
    except PySparkException as exc:
        return QueryResult(error=f"Query failed: {_format_error_message(exc)}")
    except Py4JJavaError as exc:
        return QueryResult(
            error=f"Query failed: {_format_error_message(exc.java_exception)}"
        )
    finally:
        spark.catalog.dropTempView(view_name)


def _parse_single_query(spark: SparkSession, query: str) -> str:
    """Return ``query`` without its trailing semicolons.

    The query must parse on its own so that it cannot escape the enclosing parentheses.
    """
    if "${" in query:
        raise QueryRejectedError(
            "${...} would read the environment or the session's settings"
        )
    parser = spark._jsparkSession.sessionState().sqlParser()
    errors = []
    for end in (
        len(query),
        *(match.start() for match in _TRAILING_SEMICOLON.finditer(query)),
    ):
        try:
            parser.parseQuery(query[:end])
            return query[:end]
        except ParseException as exc:
            errors.append(exc)
    raise QueryRejectedError(
        f"not one query that yields a table. {_format_error_message(errors[0])}"
    )


def _validate_statement(spark: SparkSession, statement: str, view_name: str) -> None:
    plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(statement)
    referenced_tables, cte_names = set(), set()
    for node_type, node in _nodes(spark, plan):
        for substring, reason in DISALLOWED_CLAUSES.items():
            if substring in node_type:
                raise QueryRejectedError(reason)
        if node_type in ("UnresolvedFunction", "UnresolvedTableValuedFunction"):
            _validate_function(spark, node.productElement(0).mkString(".").lower())
        elif node_type == "UnresolvedGenerator":
            _validate_function(spark, node.name().unquotedString().lower())
        elif node_type == "UnresolvedRelation":
            referenced_tables.add(node.name().lower())
        elif node_type == "UnresolvedWith":
            cte_names |= {
                cte._1().lower() for cte in _iterate_jvm(node.cteRelations().iterator())
            }

    # Outside its WITH clause, a CTE name would resolve to a catalog table of the same name.
    for name in sorted(referenced_tables - {view_name, TABLE_NAME}):
        if (
            name not in cte_names
            or not name.isidentifier()
            or spark.catalog.tableExists(name)
        ):
            raise QueryRejectedError(
                f"only the table {TABLE_NAME} may be read, not {name}"
            )


def _validate_function(spark: SparkSession, name: str) -> None:
    catalyst = spark._jvm.org.apache.spark.sql.catalyst
    builtin_registry = catalyst.analysis.FunctionRegistry.builtin()
    function_info = builtin_registry.lookupFunction(catalyst.FunctionIdentifier(name))
    group = function_info.get().getGroup() if function_info.isDefined() else None
    if group not in ALLOWED_FUNCTION_GROUPS and name not in EXTRA_ALLOWED_FUNCTIONS:
        raise QueryRejectedError(f"{name} is not a permitted built-in function")


def _nodes(spark: SparkSession, root: JavaObject) -> Iterator[tuple[str, JavaObject]]:
    """Yield (class name, node) for every plan node, including subqueries and named windows."""
    iterable_class = spark._jvm.java.lang.Class.forName("scala.collection.Iterable")
    product_class = spark._jvm.java.lang.Class.forName("scala.Product")
    stack = [root]
    while stack:
        node = stack.pop()
        if not isinstance(node, JavaObject):
            continue
        if iterable_class.isInstance(node):
            stack += _iterate_jvm(node.iterator())
        elif product_class.isInstance(node):
            yield node.productPrefix(), node
            stack += _iterate_jvm(node.productIterator())


def _iterate_jvm(iterator: JavaObject) -> Iterator:
    while iterator.hasNext():
        yield iterator.next()


def _format_error_message(error: object) -> str:
    """Return the error message without source positions, which refer to the wrapped SQL."""
    return str(error).strip().partition("\n")[0].partition(" SQLSTATE")[0]
