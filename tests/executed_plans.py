"""What the plan of a frame does, and did when it ran."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame


def shuffles_by_item(df: DataFrame) -> int:
    """How often the frame shuffles rows by run and item or line, so rows as many as the lines."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return len(re.findall(r"Exchange hashpartitioning\([^)]*(?:_code|line_no|slice)#", plan))


def most_rows(df: DataFrame, kind: str) -> int:
    """The most rows that an operator whose name has `kind` made; the frame must have been collected."""

    def of(plan) -> int:
        name = plan.nodeName()
        inner = [plan.executedPlan()] if name == "AdaptiveSparkPlan" else [plan.plan()] if name.endswith("QueryStage") else []
        inner += [plan.children().apply(i) for i in range(plan.children().size())]
        rows = plan.metrics().get("numOutputRows") if kind in name else None
        return max([rows.get().value() if rows and rows.isDefined() else 0, *map(of, inner)])

    return of(df._jdf.queryExecution().executedPlan())
