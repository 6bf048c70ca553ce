"""A RuleFit-style quality classifier: a short list of weighted rules over text statistics.

The method is from Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008): every
path in a forest of shallow trees is a candidate rule, and a lasso selects a sparse subset. The
resulting model is human-readable and is evaluated as a single Spark column expression.
"""

import math
import operator
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, expr, lit, when

from brickledger.llm import training
from brickledger.llm.text_statistics import text_rates, compute_text_statistics
from brickledger.sources.storage import scratch_tables

_TREE_SPLIT_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


class Condition(NamedTuple):
    statistic: str
    comparison: str
    limit: float


# A rule matches a row when all of its conditions are true.
Rule = tuple[Condition, ...]


def rule_sql(rule: Rule) -> str:
    return " AND ".join(
        f"{name} {comparison} {threshold!r}D" for name, comparison, threshold in rule
    )


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as ``intercept`` plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self) -> Column:
        """Return the probability as an expression over :func:`compute_quality_statistics` columns."""
        terms = [
            when(expr(rule_sql(r)), w).otherwise(0.0) for r, w in self.weights.items()
        ]
        return 1 / (1 + exp(-reduce(operator.add, terms, lit(self.intercept))))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` for each row, using its full text and no shuffle.

        Null text is treated as empty, duplicate rows get the same score, other columns are
        ignored, and empty input gives an empty result.
        """
        statistics = compute_quality_statistics(docs, "doc_id")
        return statistics.select("doc_id", self.probability().alias("score"))

    def __str__(self) -> str:
        ranked_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [f"{weight:+.3f} if {rule_sql(rule)}" for rule, weight in ranked_rules]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def compute_quality_statistics(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``passthrough_cols`` and the features rules can use: ``n_words`` and the text rates."""
    rate_cols = [rate.alias(name) for name, rate in text_rates().items()]
    return compute_text_statistics(docs, *passthrough_cols).select(
        *passthrough_cols, "n_words", *rate_cols
    )


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = training.MAX_TRAINING_ROWS,
    n_trees: int = 24,
    depth: int = 3,
    penalty: float = 0.002,
) -> RuleEnsemble:
    """Train on at most ``max_rows`` documents that have a label in ``labels`` (doc_id, label).

    A higher ``penalty`` selects fewer rules. If there is only one class, every text gets that
    label as its score. If there are no labels, every text scores 0.
    """
    with scratch_tables(docs.sparkSession, "rule-ensemble") as checkpoint:
        sample = training.sample_labelled_docs(docs, labels, max_rows)
        training_rows = training.repartition_deterministically(
            checkpoint(compute_quality_statistics(sample, "text_hash", "label"))
        )
        positive_rate = training.compute_positive_rate(training_rows)
        if positive_rate in (0, 1):
            return RuleEnsemble(math.inf if positive_rate else -math.inf, {})

        def assemble_features(expressions: list[str]) -> DataFrame:
            values = expr(f"array({', '.join(f'double({e})' for e in expressions)})")
            return training_rows.select(
                "label", array_to_vector(values).alias("features")
            )

        feature_cols = training_rows.drop("text_hash", "label").columns
        forest = RandomForestClassifier(
            numTrees=n_trees, maxDepth=depth, maxBins=64, seed=1
        )
        debug_string = forest.fit(assemble_features(feature_cols)).toDebugString
        rules = sorted(set(parse_tree_paths(debug_string, feature_cols)))
        if not rules:
            return RuleEnsemble(math.log(positive_rate / (1 - positive_rate)), {})
        lasso = LogisticRegression(
            elasticNetParam=1.0, regParam=penalty, standardization=False
        )
        lasso_model = lasso.fit(assemble_features(list(map(rule_sql, rules))))
    rule_weights = zip(rules, lasso_model.coefficients.toArray().tolist())
    return RuleEnsemble(
        lasso_model.intercept, {rule: weight for rule, weight in rule_weights if weight}
    )


def parse_tree_paths(debug_string: str, feature_cols: list[str]) -> Iterator[Rule]:
    """Yield the conditions on the path to each non-root node in a forest's ``toDebugString``."""
    path: dict[int, Condition] = {}
    for indent, feature_index, comparison, threshold in _TREE_SPLIT_PATTERN.findall(
        debug_string
    ):
        path = {
            level: condition for level, condition in path.items() if level < len(indent)
        }
        path[len(indent)] = Condition(
            feature_cols[int(feature_index)], comparison, float(threshold)
        )
        # For splits on the same feature in the same direction, the deepest is always the strictest.
        strictest = {(c.statistic, c.comparison): c for c in path.values()}
        yield tuple(sorted(strictest.values()))
