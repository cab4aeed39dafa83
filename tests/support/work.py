"""Helpers for inspecting query execution metrics."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


def count_operator_output_rows(df: DataFrame, operator: str) -> list[int]:
    """Execute `df` and return the output row count of each physical plan node whose name contains `operator`."""

    def iter_row_counts(node) -> Iterator[int]:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            yield from iter_row_counts(node.executedPlan())
        elif name.endswith("QueryStage"):
            yield from iter_row_counts(node.plan())
        elif operator in name:
            yield node.metrics().apply("numOutputRows").value()
        for i in range(children.size()):
            yield from iter_row_counts(children.apply(i))

    df.collect()
    return list(iter_row_counts(df._jdf.queryExecution().executedPlan()))
