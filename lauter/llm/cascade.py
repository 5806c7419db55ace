"""Document filtering with a short-circuit cascade of quality rules.

A text is rejected by the first rule that fires, and the remaining rules are skipped. Each rule's cost and rejection
rate are profiled on a sample, and the rules then run in descending order of rejections per second. The order affects
the cost and which rule is reported, but never whether a text is kept. No text is shuffled.
"""

import time
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col

from lauter.functions.columns import quoted_col
from lauter.llm.batches import as_bytes, map_texts
from lauter.llm.quality_rules import RULES, Rule, Text

SAMPLE_ROWS = 2_000


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's estimated cost in seconds per document and its rejection rate."""

    rule: Rule
    seconds: float
    rejected: float

    @property
    def rejections_per_second(self) -> float:
        return self.rejected / max(self.seconds, 1e-9)


def evaluate_documents(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    measures: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, the requested ``measures`` of ``Text``, the ``rejected_by`` rule and a ``kept`` flag.

    Measures are also computed for rejected texts, so request only those you need. Null text is treated as empty, which
    the default rules reject as too short, and long text is not truncated. Rows are evaluated independently, even with
    null or duplicate ids. Other columns are ignored, and empty input produces an empty result.
    """
    ordered_rules = order_rules(estimate_rules(docs, rules, sample_rows, text_col))
    results = docs.select(
        quoted_col(id_col).alias("id"),
        run_cascade(quoted_col(text_col), ordered_rules, measures).alias("outcome"),
    )
    return results.select(
        col("id").alias(id_col),
        "outcome.*",
        col("outcome.rejected_by").isNull().alias("kept"),
    )


def filter_documents(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` marks as kept, with all their columns."""
    ordered_rules = order_rules(estimate_rules(docs, rules, sample_rows, text_col))
    return docs.where(
        run_cascade(quoted_col(text_col), ordered_rules)["rejected_by"].isNull()
    )


def estimate_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
    text_col: str = "text",
) -> list[RuleEstimate]:
    """Estimate each rule's cost and rejection rate on a uniform sample of about ``sample_rows`` documents."""

    def profile_rule(rule: Rule, text: Text) -> list[float]:
        start = time.perf_counter()
        rejected = rule.rejects(text)
        return [time.perf_counter() - start, float(rejected)]

    def profile_batch(texts: pa.Array) -> pa.Array:
        results = [
            [profile_rule(rule, text) for rule in rules]
            for text in map(Text, as_bytes(texts))
        ]
        return pa.array(results, pa.list_(pa.list_(pa.float64())))

    sample = docs.select(quoted_col(text_col)).sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    profiles = sample.select(
        map_texts(quoted_col(text_col), profile_batch, "array<array<double>>").alias(
            "trials"
        )
    )
    means = [
        array([avg(col("trials")[i][metric]) for metric in (0, 1)])
        for i in range(len(rules))
    ]
    stats = profiles.agg(array(means)).first()[0]
    return [
        RuleEstimate(rule, seconds or 0.0, rejected or 0.0)
        for rule, (seconds, rejected) in zip(rules, stats)
    ]


def order_rules(estimates: Sequence[RuleEstimate]) -> list[Rule]:
    """Sort rules by descending rejections per second. Rules with no rejections come last, cheapest first."""
    return [
        estimate.rule
        for estimate in sorted(
            estimates, key=lambda e: (-e.rejections_per_second, e.seconds)
        )
    ]


def run_cascade(
    text: Column, ordered_rules: Sequence[Rule], measures: Sequence[str] = ()
) -> Column:
    """Return a struct of the text's ``measures`` and ``rejected_by``: the first rule that fires, or null."""
    result_type = pa.struct(
        {**dict.fromkeys(measures, pa.int64()), "rejected_by": pa.string()}
    )

    def evaluate_text(data: bytes) -> tuple:
        parsed = Text(data)
        rejected_by = next(
            (rule.name for rule in ordered_rules if rule.rejects(parsed)), None
        )
        return *(getattr(parsed, name) for name in measures), rejected_by

    schema = "".join(f"{name} bigint, " for name in measures) + "rejected_by string"
    return map_texts(
        text,
        lambda texts: pa.array(map(evaluate_text, as_bytes(texts)), result_type),
        schema,
    )
