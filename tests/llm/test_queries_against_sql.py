"""Compare each query with its reference SQL run in DuckDB, on the columns that can be expressed in SQL."""

from importlib.resources import files

import pytest

from lapsewatch.llm import queries
from tests.compare import assert_same_rows, run_statement


def formatted_conversations(spark, data_dir):
    return queries.conversation_digests(queries.table(spark, data_dir, "conversations"))


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (queries.nearest_vectors, "nearest_vectors"),
        (queries.url_verdicts, "url_rules"),
        (formatted_conversations, "turn_digests"),
    ],
)
def test_query_matches_reference_sql(spark, medium_tables, query, name):
    expected = run_statement(
        files(queries).joinpath(f"{name}.sql").read_text(), medium_tables
    )
    assert expected.num_rows > 0
    assert_same_rows(
        query(spark, medium_tables).select(expected.column_names), expected
    )
