"""Count rule violations while writing a table, avoiding a second scan."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lapledger.operators.constraints import ValueRule


@dataclass(frozen=True)
class ObservedFrame:
    """A DataFrame whose first action collects metrics. Reading them blocks until it completes."""

    rows: DataFrame
    rules: Sequence[ValueRule]
    observation: Observation

    @property
    def violations(self) -> dict[ValueRule, int]:
        """The number of rows that violated each rule."""
        return {
            rule: self.figure(f"rule_{i}") or 0 for i, rule in enumerate(self.rules)
        }

    def figure(self, name: str) -> Any:
        """Return an observed metric by name: ``row_count`` or one of the extra metrics."""
        return self.observation.get.get(name)


def observe_rules(
    df: DataFrame, rules: Sequence[ValueRule], **extra_metrics: Column
) -> ObservedFrame:
    """Attach an observation that collects the row count, rule violations and extra metrics.

    Call this immediately before the write. Spark counts final-stage tasks only once, but tasks
    upstream of a shuffle are counted again whenever they are rerun.
    """
    violation_counts = {
        f"rule_{i}": F.expr(f"count_if({rule.broken})") for i, rule in enumerate(rules)
    }
    metrics = {"row_count": F.count(F.lit(1)), **violation_counts, **extra_metrics}
    observation = Observation()
    observed = df.observe(
        observation, *(value.alias(name) for name, value in metrics.items())
    )
    return ObservedFrame(observed, rules, observation)
