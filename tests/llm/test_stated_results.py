"""Compare the exact similarity joins with brute-force SQL queries on the sample datasets."""

import pytest

from lagoa.llm.jaccard_join import near_duplicate_documents
from lagoa.llm.metric_join import near_duplicate_embeddings
from tests.support import assert_matches_crosscheck, database


@pytest.mark.parametrize("job", [near_duplicate_documents, near_duplicate_embeddings])
def test_job_matches_reference_sql(spark, sample_dir, job):
    assert_matches_crosscheck(
        job(spark, sample_dir), database(sample_dir), job.__name__
    )
