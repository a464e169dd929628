"""Tests for exporting and ingesting raw policy files. The malformed lines are synthetic test data."""

import math
from datetime import date
from pathlib import Path

import pytest
from hypothesis import Phase, example, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from lapsewatch.errors import InputError
from lapsewatch.plans.portfolio import (
    build_panel_from_csv,
    export_policies,
    ingest_policy_csv,
)
from lapsewatch.sources.files import make_temp_path, join
from lapsewatch.sources.policy_csv import parse_lines
from lapsewatch.sources.policy_files import RAW_COLUMN_NAMES, read_policies
from lapsewatch.sources.schemas import enforce_schema
from tests.builders import table, write_parquet_file
from tests.compare import assert_same_rows, to_sorted_dicts, to_sorted_tuples

HEADER = ",".join(f'"{name}"' for name in RAW_COLUMN_NAMES)
VALID_LINE = '9,2003-08-31,0.1,"Rider","Male","Annual","Smoker","Old","Coast",-0.5,0.25,"death",0,1,0,1'


def make_csv_line(**overrides):
    fields = dict(
        zip(
            (name.lower().replace(".", "_") for name in RAW_COLUMN_NAMES),
            VALID_LINE.split(","),
        )
    )
    return ",".join({**fields, **overrides}.values())


def parse_csv_lines(spark, *lines):
    lines_df = table(
        spark,
        "policy_csv_lines",
        *({"file_name": "a", "line_text": text} for text in lines),
    )
    return to_sorted_dicts(parse_lines(lines_df), "line_id")


def test_parses_supported_value_formats(spark):
    cases = [
        ("policy_id", "12.0", 12),
        ("policy_id", "1.2e1", 12),
        ("policy_id", "9223372036854775807.0", 2**63 - 1),
        ("death", "0.0", 0),
        ("death", '"1"', 1),
        ("djia", "4e-04", 0.0004),
        ("djia", "+.5", 0.5),
        ("djia", '"NA"', None),
        ("issue_date", "2004-02-29", date(2004, 2, 29)),
        ("gender", '" Bay, ""Outer"" "', ' Bay, "Outer" '),
        ("gender", '""""', '"'),
        ("gender", '""', None),
        ("gender", "na", "na"),
        ("gender", '"' + '"",' * 50_000 + '"', '",' * 50_000),
    ]
    rows = parse_csv_lines(
        spark, HEADER, *(make_csv_line(**{name: text}) for name, text, _ in cases)
    )
    assert [(row["reason"], row[name]) for row, (name, *_) in zip(rows, cases)] == [
        (None, case[2]) for case in cases
    ]


def test_rejected_lines_include_raw_text_and_reason(spark):
    invalid_values = {
        "policy_id": [
            "1.5",
            "1e-30",
            "1.0000000000000000000000000001",
            "9223372036854775808",
            " 1",
        ],
        "death": ["yes", "2147483648"],
        "djia": ["NaN", "Infinity", "1e999", "0x10", "1f", "1_0"],
        "issue_date": ["2003-02-29", "2003-1-01", "2003-01-01 00:00", "0000-01-01"],
    }
    expected = [
        (make_csv_line(**{name: text}), f"bad value for {name}")
        for name, texts in invalid_values.items()
        for text in texts
    ]
    expected += [
        (make_csv_line(gender=text), "broken quoting")
        for text in ('"open', 'in"side', '"a" ')
    ]
    expected += [
        (VALID_LINE + ",", "17 fields, not 16"),
        (" ", "1 fields, not 16"),
        ("," * 99_999, "100000 fields, not 16"),
    ]
    rows = parse_csv_lines(spark, HEADER, *(text for text, _ in expected))
    assert [(row["line_text"], row["reason"]) for row in rows] == expected


def test_rejects_lines_when_header_lacks_required_column(spark):
    assert (
        parse_csv_lines(spark, HEADER.replace("DJIA", "index"), VALID_LINE)[0]["reason"]
        == "header lacks djia"
    )


def test_ingest_uses_per_file_headers_and_fills_ids_from_global_data_line_number(
    spark, tmp_path, out
):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    (raw_dir / "a.csv").write_text(
        "\n".join(
            [
                HEADER,
                make_csv_line(policy_id="4"),
                "",
                "junk",
                make_csv_line(policy_id="NA"),
            ]
        )
    )
    reordered_lines = (
        ",".join(["extra", *reversed(text.split(","))])
        for text in (HEADER, make_csv_line(policy_id="", djia="7"))
    )
    (raw_dir / "b.csv").write_text("\r\n".join(reordered_lines))

    policies = ingest_policy_csv(spark, str(raw_dir), out)
    assert to_sorted_tuples(policies, "policy_id", "id_filled", "djia") == [
        (3, True, 0.25),
        (4, False, 0.25),
        (4, True, 7),
    ]
    assert to_sorted_tuples(
        spark.read.parquet(join(out, "rejected_lines.parquet")), "line_id", "line_text"
    ) == [(4, "junk")]
    assert to_sorted_tuples(
        spark.read.parquet(join(out, "repeated_ids.parquet")), "policy_id", "n_lines"
    ) == [(4, 2)]

    assert (
        build_panel_from_csv(
            spark, str(raw_dir), str(tmp_path / "built" / "panel.csv")
        ).count()
        == 3 * 9
    )
    assert (
        spark.read.parquet(str(tmp_path / "built" / "rejected_lines.parquet")).count()
        == 1
    )


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
)
@given(
    st.lists(
        st.text(" ,\"\\\n\r\t#NAé\0'", min_size=1, max_size=5),
        min_size=150,
        max_size=200,
    ),
    st.lists(
        st.floats(allow_nan=False, allow_infinity=False), min_size=50, max_size=50
    ),
)
@example(
    [
        '"',
        '""',
        '"a',
        'a"',
        "\\",
        '\\"',
        "\r",
        "\r\n",
        " ",
        "a\n",
        " NA",
        "x" * 100_000,
    ],
    [0.1 + 0.2, 5e-324],
)
def test_csv_round_trip_preserves_strings_and_numbers(spark, texts, numbers):
    rows = [
        {"gender": text, "djia": numbers[i % len(numbers)]}
        for i, text in enumerate(texts)
        if text != "NA"
    ]
    exported = export_policies(
        table(spark, "policies", *rows),
        join(make_temp_path(spark, "export"), "policies.csv"),
    )
    assert (
        to_sorted_dicts(exported.orderBy("policy_id").select("gender", "djia")) == rows
    )


def test_export_uses_raw_column_names_reassigns_ids_and_reads_back(spark, out):
    edge_case_policy = {
        "policy_id": 70,
        "gender": "",
        "risk_state": "NA",
        "djia": math.inf,
    }
    parquet_path = join(out, "raw.parquet")
    csv_path = join(out, "raw.csv")
    export_policies(table(spark, "policies", {}, {}, {}), csv_path)
    exported = export_policies(
        table(spark, "policies", edge_case_policy, {"policy_id": -3}),
        parquet_path,
        csv_path,
    )

    exported_rows = to_sorted_tuples(
        exported, "policy_id", "gender", "risk_state", "djia"
    )
    assert exported_rows == [(1, "Female", "NonSmoker", 0), (2, None, None, None)]
    assert {
        path.read_text().splitlines()[0] for path in Path(csv_path).glob("*.csv")
    } == {HEADER}
    assert spark.read.parquet(parquet_path).columns == list(RAW_COLUMN_NAMES)
    assert to_sorted_tuples(
        read_policies(spark, parquet_path), "policy_id", "gender", "djia"
    )[1] == (2, "", math.inf)
    assert_same_rows(read_policies(spark, csv_path), exported)


def test_csv_export_quotes_only_strings(spark, out):
    export_policies(
        table(spark, "policies", {"living_place": 'The "Hills"'}), join(out, "raw.csv")
    )
    assert "".join(
        part.read_text() for part in Path(out, "raw.csv").glob("part-*")
    ).splitlines() == [
        HEADER,
        '1,2000-01-01,NA,"NoRider","Female","Annual","NonSmoker","Middle","The ""Hills""",0.5,0.0,NA,0,0,0,0',
    ]


def test_read_policies_fills_missing_ids_from_row_number(spark, tmp_path):
    path = write_parquet_file(
        tmp_path / "p.parquet",
        "policies",
        [{"policy_id": 50}, {"policy_id": None, "djia": 1.0}],
    )
    assert to_sorted_tuples(read_policies(spark, path), "policy_id", "djia") == [
        (2, 1),
        (50, 0),
    ]
    (tmp_path / "p.csv").write_text(
        "\n".join(
            [
                HEADER.replace("issue.date", "issue_date"),
                VALID_LINE,
                make_csv_line(policy_id=""),
            ]
        )
    )
    assert to_sorted_tuples(
        read_policies(spark, str(tmp_path / "p.csv")), "policy_id", "issue_date"
    ) == [
        (2, date(2003, 8, 31)),
        (9, date(2003, 8, 31)),
    ]


def test_read_policies_raises_on_invalid_value(spark, tmp_path):
    (tmp_path / "p.csv").write_text("\n".join([HEADER, make_csv_line(death="yes")]))
    with pytest.raises(
        SparkRuntimeException, match="'yes' is not a valid int for death"
    ):
        read_policies(spark, str(tmp_path / "p.csv")).collect()


def test_enforce_schema_allows_only_widening_casts(spark):
    payments = table(spark, "payments", {})
    downcast_df = payments.withColumns(
        {"amount_cents": payments.amount_cents.cast("int"), "extra": payments.due_date}
    )
    assert enforce_schema(downcast_df, "payments").dtypes == payments.dtypes
    with pytest.raises(InputError, match="amount_cents is string, not bigint"):
        enforce_schema(
            payments.withColumn("amount_cents", payments.amount_cents.cast("string")),
            "payments",
        )


def test_filled_id_colliding_with_existing_id_raises(spark, tmp_path):
    path = write_parquet_file(
        tmp_path / "p.parquet", "policies", [{"policy_id": 2}, {"policy_id": None}]
    )
    with pytest.raises(InputError, match="Row 2"):
        read_policies(spark, path)


def test_export_overwrites_partial_output_but_not_unrelated_files(spark, tmp_path):
    (tmp_path / "stopped.csv" / "_temporary").mkdir(parents=True)
    assert (
        export_policies(
            table(spark, "policies", {}), str(tmp_path / "stopped.csv")
        ).count()
        == 1
    )
    (tmp_path / "notes.csv").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.csv"):
        with pytest.raises(InputError, match="not an earlier output"):
            export_policies(table(spark, "policies", {}), str(path))
    assert (tmp_path / "notes.csv").read_text() == "keep me"
