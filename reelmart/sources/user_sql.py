"""Execution of user-supplied read-only SQL against named tables."""

from collections.abc import Callable, Iterator, Mapping

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Name prefixes of logical plan nodes that only inspect metadata, and of those that may write data.
_INSPECTION_NODE_TYPES = ("Describe", "Show", "Explain")
_WRITE_NODE_TYPES = (
    "InsertInto",
    "Call",
    "ExecuteImmediate",
    "UnresolvedExecuteImmediate",
)


def execute_read_only_sql(
    spark: SparkSession,
    statement: str,
    load_tables: Callable[[SparkSession], Mapping[str, DataFrame]],
) -> DataFrame:
    """Run a query or a DESCRIBE, SHOW or EXPLAIN statement, using Spark's parser to reject anything else.

    Tables are registered as temp views in a new session with the caller's config, so no views leak to the caller.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    parser = session._jsparkSession.sessionState().sqlParser()
    node_types = list(_iter_node_types(parser.parsePlan(statement)))
    if not node_types[0].startswith(_INSPECTION_NODE_TYPES):
        # Raises unless the statement is a query. The query grammar does not accept a trailing semicolon.
        parser.parseQuery(statement.replace(";", " "))
    if any(node_type.startswith(_WRITE_NODE_TYPES) for node_type in node_types):
        raise ValueError("the statement is not read-only")
    for name, df in load_tables(session).items():
        df.createTempView(name)
    return session.sql(statement)


def _iter_node_types(plan: JavaObject) -> Iterator[str]:
    yield (node_type := plan.nodeName())
    if node_type == "ExplainCommand":
        yield from _iter_node_types(plan.logicalPlan())
    children = plan.children()
    for index in range(children.size()):
        yield from _iter_node_types(children.apply(index))
