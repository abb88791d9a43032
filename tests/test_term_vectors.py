import tracemalloc

import numpy as np
import pytest

from spendmill.models.routing import QuestionRouter
from tests.support import make_df


def make_large_vocabulary_questions(count: int, num_tokens: int) -> list[str]:
    # Each synthetic question has one word shared by a third of the questions, followed by numeric tokens unique to it.
    return [
        " ".join(["abc"[n % 3], *map(str, range(n * num_tokens, (n + 1) * num_tokens))])
        for n in range(count)
    ]


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_router_trains_without_collecting_weights_to_driver(spark):
    rows = [
        (text, n % 24)
        for n, text in enumerate(make_large_vocabulary_questions(2400, 8))
    ]
    labelled_df = make_df(spark, "question string, template_id bigint", rows)
    router, peak_bytes = measure_peak_memory(lambda: QuestionRouter.train(labelled_df))
    assert peak_bytes < 2400 * 16 * 24 * 8
    assert (
        router.route(labelled_df).filter("predicted_template_id = template_id").count()
        == 2400
    )
