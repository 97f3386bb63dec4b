"""The command line runs catalog jobs and leaves their tables below --out."""

import os
import tempfile

from tagloom.__main__ import main
from tagloom.plans import curation
from tests.conftest import data_root


def test_view_job_result_is_written(spark):
    out = tempfile.mkdtemp(prefix="cli-", dir="/tmp")
    root = data_root("sf0.001")
    assert main(["tag_frequencies", "--catalog", root, "--out", out]) == 0
    written = spark.read.parquet(f"{out}/tag_frequencies")
    expected = curation.tag_frequencies(spark, root)
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, expected.collect()))


def test_writing_job_leaves_its_tables(spark):
    out = tempfile.mkdtemp(prefix="cli-", dir="/tmp")
    assert main(["build_training_manifest", "--catalog", data_root("sf0.001"), "--out", out]) == 0
    assert os.path.isdir(f"{out}/manifest") and os.path.isdir(f"{out}/vocabulary/json")
    assert not os.path.exists(f"{out}/build_training_manifest")
