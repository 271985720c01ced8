"""Tests that jobs tolerate executor loss and do not need holdfast installed on executors."""

import os
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import udf

from holdfast import cli
from holdfast.llm.__main__ import JOBS
from tests.support import data_dir

pytestmark = pytest.mark.filterwarnings("ignore:Set spark")

JVM_ONLY_TASKS = ("document_sketches", "exact_duplicate_groups", "source_mix")

UNPICKLE_WITHOUT_HOLDFAST_SCRIPT = """
import pickle, sys
sys.modules["holdfast"] = None
pickle.load(sys.stdin.buffer)
"""


@pytest.fixture
def shipped(monkeypatch):
    """Record the Python functions sent to executors during the test."""
    functions, original_wrap = [], udf._wrap_function

    def record_and_wrap(context, function, *args):
        functions.append(function)
        return original_wrap(context, function, *args)

    monkeypatch.setattr(udf, "_wrap_function", record_and_wrap)
    return functions


@pytest.mark.parametrize("name", JOBS)
def test_tasks_are_self_contained_and_deterministic_on_recompute(spark, shipped, name):
    options = {"min_count": 10} if name == "top_collocations" else {}
    partitions = JOBS[name](spark, data_dir("sf0.001"), **options).rdd.map(repr).glom()
    first_run = list(map(sorted, partitions.collect()))
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert list(map(sorted, partitions.collect())) == first_run and any(first_run)

    assert bool(shipped) == (name not in JVM_ONLY_TASKS)
    command = [sys.executable, "-c", UNPICKLE_WITHOUT_HOLDFAST_SCRIPT]
    subprocess.run(command, input=cloudpickle.dumps(shipped), cwd=os.sep, check=True)


def test_cli_exposes_corpus_jobs():
    options = cli.build_parser(JOBS).parse_args(
        ["source_mix", "--data-dir", "d", "--seed", "7"]
    )
    assert (options.job, options.seed) == (JOBS["source_mix"], 7)
