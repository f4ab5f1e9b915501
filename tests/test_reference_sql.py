"""Each result with reference SQL must equal it on the sample tables."""

import pytest

from aqspark import jobs
from aqspark.operators.reference_sql import available, reference_sql
from tests.compare import diff, duckdb_result


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, sf001, name):
    result = getattr(jobs, name)(spark, sf001)
    problems = diff(result, duckdb_result(sf001, reference_sql(name)))
    assert not problems, "\n".join(problems)
