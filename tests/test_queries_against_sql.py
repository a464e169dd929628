"""Check each query that has a `.sql` file against the result of running that file in DuckDB."""

import pytest

from lapsewatch.queries import catalog
from lapsewatch.queries.scoring import batch_scoring_run
from tests.compare import assert_same_rows, run_sql_file

QUERIES = {
    name: query
    for name, query in catalog.discover_queries().items()
    if catalog.has_expected_sql(name)
}


@pytest.fixture(params=["small_tables", "awkward_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, data_dir, name):
    expected = run_sql_file(name, data_dir)
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, data_dir), expected)


def test_batch_scores_match_reference_sql(spark, data_dir):
    scores = batch_scoring_run(spark, data_dir)
    assert_same_rows(scores.drop("scored_at"), run_sql_file("batch_scores", data_dir))
    assert scores.select("scored_at").dropna().distinct().count() == 1
    assert scores.filter("scored_at IS NULL").isEmpty()
