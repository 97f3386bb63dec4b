"""Physical plans: what must (and must not) appear when the jobs run at scale."""

import re

import pytest

from tagloom.plans import catalog, curation, downloads, evaluation
from tests.conftest import data_root

PYTHON_OPERATORS = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


CURATION = [
    curation.split_tag_text,
    curation.downloaded_posts,
    curation.tag_frequencies,
    curation.eligible_tags,
    curation.capped_tags,
    curation.restrict_to_eligible_tags,
    curation.cap_posts_per_tag,
    curation.surviving_tag_counts,
    curation.build_tag_vocabulary,
    curation.ranked_tag_counts,
]


@pytest.mark.parametrize("job", CURATION, ids=lambda j: j.__name__)
def test_curation_runs_no_python(spark, job):
    plan = _plan(job(spark, data_root("sf0.01")))
    assert not [op for op in PYTHON_OPERATORS if op in plan], plan


NO_SINGLE_TASK = CURATION + [
    catalog.batch_feed_requests,
    downloads.page_download_work,
    evaluation.shard_training_rows,
    evaluation.assign_training_batches,
    evaluation.read_split_positions,
]


@pytest.mark.parametrize("job", NO_SINGLE_TASK, ids=lambda j: j.__name__)
def test_no_row_level_work_in_one_partition(spark, job):
    plan = _plan(job(spark, data_root("sf0.01")))
    assert "SinglePartition" not in plan, plan


def test_ledger_filter_and_columns_reach_the_scan(spark):
    plan = _plan(curation.downloaded_posts(spark, data_root("sf0.01")))
    assert "EqualTo(downloaded,true)" in plan
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert "struct<id:bigint,downloaded:boolean>" in schemas
    posts_scan = [s for s in schemas if "tags" in s]
    assert posts_scan and all("md5" not in s and "score" not in s for s in posts_scan)


def test_cap_ranks_only_the_range_with_the_cutoff(spark):
    plan = _plan(curation.cap_posts_per_tag(spark, data_root("sf0.01")))
    # Posts are counted per tag and range of hashes before a shuffle, and ranked
    # only after the join that keeps the range of each tag's cutoff.
    ranking = plan[plan.index("Window [row_number"):].splitlines()
    assert "range#" in next(line for line in ranking if "Join" in line)
    assert "partial_count" in plan
