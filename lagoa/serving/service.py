"""Ad-hoc Spark SQL over the served tables, limited to single read-only statements.

Tables are registered as temp views in an isolated session. Statements are passed to Spark
unchanged; its parser and analyzer identify the statement type and data sources before execution.
"""

import threading

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from lagoa.functions.text import quoted
from lagoa.serving.catalog import Catalog

_SETTINGS = {
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.variable.substitute": "false",
    "spark.sql.caseSensitive": "false",
    "spark.sql.ansi.enabled": "true",
    # A hint could broadcast the fact table or force all of its rows into a single task.
    "spark.sql.optimizer.disableHints": "true",
}

# Built-in functions that call arbitrary Java methods.
_UNSAFE_FUNCTIONS = ("java_method", "reflect", "try_reflect")

# Leaf nodes of an analyzed plan that read no stored data.
_SELF_CONTAINED_NODES = {
    "CTERelationRef",
    "LocalRelation",
    "OneRowRelation",
    "Range",
    "UnionLoopRef",
}


class RefusedStatement(ValueError):
    """Raised when a statement is not a single query over the served tables."""


class QueryService:
    """Runs queries against a folder's tables, referenced by unqualified, case-insensitive name.

    Each statement sees the tables as of the time it is submitted. If `discovery` is enabled,
    `SHOW TABLES` and `DESCRIBE <table>` are also supported, limited to the served tables.
    """

    def __init__(self, spark: SparkSession, folder: str, discovery: bool = True):
        self._session = _create_restricted_session(spark)
        self._parser = self._session._jsparkSession.sessionState().sqlParser()
        self._discovery = discovery
        self._refreshing = threading.Lock()
        self.catalog = self._serve(Catalog(self._session, folder))

    def query(self, statement: str) -> DataFrame:
        """Return a query's lazy result. Unsupported statements raise without being executed."""
        self.refresh()
        return self.plan(statement)

    def refresh(self) -> None:
        """Reload the catalog if tables were replaced, added or removed since the last refresh."""
        with self._refreshing:
            if self.catalog.is_outdated():
                new_catalog = self._serve(Catalog(self._session, self.catalog.folder))
                for name in (
                    name for name in self.catalog.tables if name not in new_catalog
                ):
                    self._session.catalog.dropTempView(name)
                self.catalog = new_catalog

    def plan(self, statement: str) -> DataFrame:
        """Like `query`, but use the tables as of the last `refresh`."""
        parsed = self._parser.parsePlan(statement)
        if statement.count(";") > 1 and self._separators(statement) > 1:
            raise RefusedStatement("only one statement is accepted at a time")
        if self._discovery and parsed.nodeName() == "ShowTables":
            return self._show_tables(parsed)
        if self._discovery and parsed.nodeName() == "DescribeRelation":
            return self.catalog.columns(
                parsed.relation().multipartIdentifier().mkString(".")
            )
        # `spark.sql` executes commands eagerly, so reject them first. The grammar accepts only
        # a query after DESCRIBE QUERY.
        if not self._parses_as(f"DESCRIBE QUERY {statement}", "DescribeQueryCommand"):
            raise RefusedStatement(
                f"only read-only queries are accepted, not {parsed.nodeName()}"
            )
        result = self._session.sql(statement)
        self._check_sources(result._jdf.queryExecution().analyzed())
        return result

    def _serve(self, catalog: Catalog) -> Catalog:
        for name, df in catalog.tables.items():
            df.createOrReplaceTempView(quoted(name))
        return catalog

    def _parses_as(self, statement: str, node_name: str) -> bool:
        try:
            return self._parser.parsePlan(statement).nodeName() == node_name
        except ParseException:
            return False

    def _separators(self, statement: str) -> int:
        """Count semicolons outside literals, identifiers and comments, using Spark's lexer."""
        jvm = self._session._jvm
        runtime = jvm.org.antlr.v4.runtime
        lexer = jvm.org.apache.spark.sql.catalyst.parser.SqlBaseLexer
        tokens = runtime.CommonTokenStream(
            lexer(runtime.CharStreams.fromString(statement.upper()))
        )
        tokens.fill()
        return len(tokens.getTokens(0, tokens.size() - 1, lexer.SEMICOLON) or ())

    def _show_tables(self, parsed) -> DataFrame:
        if (
            parsed.pattern().isDefined()
            or "CurrentNamespace" not in parsed.namespace().nodeName()
        ):
            raise RefusedStatement("SHOW TABLES takes no database or pattern here")
        return self.catalog.names()

    def _check_sources(self, plan) -> None:
        node_name = plan.nodeName()
        if node_name == "View":
            view = plan.desc().identifier()
            if view.database().isDefined() or view.table() not in self.catalog:
                raise RefusedStatement(f"{view.unquotedString()} is not a served table")
            return
        if node_name == "ScriptTransformation":
            raise RefusedStatement("a query may not run external commands")
        if plan.children().isEmpty() and node_name not in _SELF_CONTAINED_NODES:
            raise RefusedStatement("a query may read only the served tables")
        for subplans in (plan.children(), plan.subqueries()):
            for index in range(subplans.size()):
                self._check_sources(subplans.apply(index))


def _create_restricted_session(spark: SparkSession) -> SparkSession:
    """Create a restricted session with the caller's config but none of its views or functions."""
    session = spark.newSession()
    for key, value in (spark.conf.getAll | _SETTINGS).items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    registry = session._jsparkSession.sessionState().functionRegistry()
    for name in _UNSAFE_FUNCTIONS:
        registry.dropFunction(
            spark._jvm.org.apache.spark.sql.catalyst.FunctionIdentifier(name)
        )
    return session
