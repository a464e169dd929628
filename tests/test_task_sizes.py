"""Loading a table sets default partition sizes on the Spark session."""

from lapsewatch.sources import files
from lapsewatch.sources.tables import load


def test_partition_size_defaults_do_not_override_session_config(spark, awkward_tables):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    load(session, awkward_tables, "payments")
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "1g"
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "8m"
