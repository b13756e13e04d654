import random

import pytest

from offermill.llm.tokenizer import Vocabulary
from offermill.session import session_options


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Use few partitions, since per-task overhead dominates the operators' many small stages."""
    options = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.leafNodeDefaultParallelism": "2",
    }
    with session_options(spark, options):
        yield


@pytest.fixture
def rng():
    return random.Random(0)


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()
