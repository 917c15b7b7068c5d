"""Each job with reference SQL returns the same rows as that SQL."""

import pytest

from compare import diff_rows
from inputs import data_dir
from reachcast import jobs
from reachcast.operators.sql import reference_names, reference_sql


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_names())
def test_matches_reference_sql(spark, name, folder):
    root = data_dir(folder)
    problems = diff_rows(getattr(jobs, name)(spark, root), root, reference_sql(name))
    assert not problems, "\n".join(problems)
