"""Route questions to templates with a classifier trained on hand-labelled examples."""

import json
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmill.functions.literals import array_literal
from spendmill.functions.text import strip
from spendmill.models.term_vectors import TermVectors
from spendmill.operators.skew import Lookup
from spendmill.sources.folders import Folder, publish, get_published_path


@dataclass(frozen=True)
class QuestionRouter:
    """Multinomial logistic regression over terms, with one class per template. "No match" is a class of its own."""

    votes: TermVectors
    template_ids: list[int | None]

    @classmethod
    def train(cls, labelled: DataFrame, penalty: float = 0.3) -> Self:
        """Train on rows with a `question` and its `template_id`. With no examples, the router always predicts null.

        The regularization penalty shrinks the weights of rare terms, which prevents overfitting to wrong labels.
        """
        examples = labelled.filter(strip(F.col("question")) != "")
        template_ids = [
            label
            for (label,) in examples.select("template_id")
            .distinct()
            .sort("template_id")
            .collect()
        ]
        template_ids = template_ids or [None]
        one_hot = F.transform(
            array_literal(template_ids, "bigint"),
            lambda x: x.eqNullSafe(F.col("template_id")),
        )
        targets = examples.select(
            "question", one_hot.cast("array<double>").alias("vector")
        )
        return cls(
            TermVectors.fit(
                targets, "question", len(template_ids), penalty, softmax=True
            ),
            template_ids,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        folder = Folder(spark, get_published_path(spark, path))
        template_ids = json.loads(folder.read_text("template_ids.json"))
        term_weights = Lookup(spark.read.parquet(f"{folder.path}/votes"), ["term"])
        return cls(TermVectors(term_weights, len(template_ids)), template_ids)

    def save(self, spark: SparkSession, path: str) -> None:
        def write(folder: str) -> None:
            self.votes.table.rows.write.parquet(f"{folder}/votes")
            Folder(spark, folder).create_text(
                "template_ids.json", json.dumps(self.template_ids)
            )

        publish(spark, path, write)

    def route(self, questions: DataFrame) -> DataFrame:
        """Add `predicted_template_id`, which is null if no template matches or the question is blank."""

        def select_best_template(scores: Column) -> Column:
            scored_templates = F.arrays_zip(
                scores, array_literal(self.template_ids, "bigint").alias("template_id")
            )
            return F.array_max(scored_templates)["template_id"]

        return self.votes.apply(
            questions, "question", "predicted_template_id", select_best_template
        )
