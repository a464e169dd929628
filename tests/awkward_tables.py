"""Generate a full set of small synthetic input tables dominated by edge cases.

Values are drawn from short lists, so ties, duplicates, nulls and boundary dates are frequent. The data is
skewed: policy 1 accounts for about a third of every feed.
"""

import json
import math
import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lapsewatch.domain import (
    BASELINE_MODEL,
    CATEGORICAL_FEATURES,
    NETWORK_MODEL,
    NUMERIC_FEATURES,
    TERM_MODEL,
)
from lapsewatch.sources.policy_files import RAW_COLUMN_NAMES
from lapsewatch.sources.schemas import POLICY_FIELDS, TABLE_SCHEMAS
from tests.builders import CATEGORY_VALUES, model_record, write_parquet_file

N_POLICIES = 150
RUN_DATES = [
    date(2006, 9, 30),
    date(2006, 12, 31),
    date(2007, 2, 15),
    date(2007, 12, 31),
    date(2008, 9, 30),
]
RUN_DATES += [date(2008, 10, 1), date(2008, 12, 31)]
EDGE_CASE_STRINGS = [
    None,
    "",
    " Male",
    "male",
    "NA",
    "__NA__",
    "__UNK__",
    "Caña",
    "Caña",
    'a,"b"',
    "～",
]
EDGE_CASE_STRINGS += ["\U0001f30a", "two\nlines", "back\\slash\\", "cr\r\nlf"]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf]
HORIZON_EDGES = [-365, -364, 0, 1, 90, 92, 93]
PRODUCT_CODES = ["WL", "UL", "T1", "T5", "T10", "TX", "t5", "GONE", None]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    generator = _TableGenerator(seed)
    for name in TABLE_SCHEMAS:
        rows = getattr(generator, name)()
        generator.shuffle(rows)
        write_parquet_file(output_dir / f"{name}.parquet", name, rows)
    models = [
        model_record(BASELINE_MODEL, hidden=()),
        model_record(NETWORK_MODEL),
        model_record(
            TERM_MODEL, hidden=(5,), numbers=(*NUMERIC_FEATURES, "months_to_level_end")
        ),
    ]
    pq.write_table(pa.Table.from_pylist(models), output_dir / "saved_models.parquet")


class _TableGenerator(random.Random):
    def policies(self):
        flags = ("surrender", "death", "other", "allcause")
        issue_dates = [
            None,
            date(2000, 11, 30),
            date(2006, 12, 31),
            date(2008, 9, 30),
            date(2009, 5, 1),
        ]
        return [
            {
                "policy_id": policy_id,
                "issue_date": self.mostly(
                    date(2001, 1, 1) + timedelta(self.randrange(2900)), issue_dates
                ),
                "duration": self.mostly(
                    self.randrange(60) / 2, [*EDGE_CASE_NUMBERS, -2.5, 0.49, 90.0], 0.4
                ),
                **self.features(),
                "djia": self.mostly(self.gauss(), EDGE_CASE_NUMBERS),
                "termination_cause": self.choice([None, "surrender", "death", ""]),
                **{flag: self.mostly(1, [0, None, 2], 0.25) for flag in flags},
                "product_code": self.choice(PRODUCT_CODES),
                "agent_id": self.choice([None, 1, 1, 2, 3]),
                "channel": self.choice([None, "bank", "broker", "__NA__"]),
            }
            for policy_id in range(1, 2 * N_POLICIES, 2)
        ]

    def policy_csv_lines(self):
        defaults = {
            "bigint": "7",
            "int": "1",
            "double": "0.125",
            "date": "2003-08-31",
            "string": '"Male"',
        }
        edge_cases = {
            "bigint": [
                "NA",
                "",
                "3.0",
                "1e2",
                "2.5",
                "x",
                '"12"',
                "-4",
                "99999999999999999999",
            ],
            "int": ["0", "NA", "1.0", "yes", "0.5", "3000000000"],
            "double": [
                "NA",
                '"NA"',
                "0.3",
                ".5",
                "4e-2",
                "1e999",
                "NaN",
                '"1,5"',
                " 1",
                "1d",
            ],
            "date": ["NA", "2004-02-29", "2003-02-29", "2003-2-1", "01/02/2003"],
            "string": [
                '""',
                "NA",
                '" a "',
                "bare",
                '"x, ""y"""',
                '"open',
                'in"side',
                '"a"b',
                '"back\\"',
            ],
        }
        dtypes = {
            **dict(zip(RAW_COLUMN_NAMES, POLICY_FIELDS.values())),
            "extra": "string",
        }
        headers = {
            "plain": list(RAW_COLUMN_NAMES),
            "shuffled": self.sample(list(dtypes), len(dtypes)),
            "short": RAW_COLUMN_NAMES[1:],
        }
        lines = [
            (name, ",".join(f'"{column}"' for column in header))
            for name, header in headers.items()
        ]
        for name in self.choices(list(headers), [10, 10, 1], k=400):
            fields = [
                self.mostly(defaults[dtypes[column]], edge_cases[dtypes[column]], 0.12)
                for column in headers[name]
            ]
            text = ",".join(fields)
            lines.append((name, self.mostly(text, ["", text + ",", text[:30]], 0.1)))
        return [
            {"line_id": 3 * i, "file_name": name, "line_text": text}
            for i, (name, text) in enumerate(lines)
        ]

    def policy_snapshots(self):
        return self.with_repeats(
            {
                "snapshot_id": snapshot_id,
                "policy_id": self.mostly(self.policy_id(), [None], 0.03),
                "as_of_date": day,
                "extracted_at": self.moment_after(day, [1, 1, 2, 40]),
                "admin_system": self.choice(["east", "west"]),
                "policy_status": self.mostly(
                    "in_force", [None, "terminated", "IN_FORCE"], 0.1
                ),
                "product_code": self.choice(PRODUCT_CODES),
                "issue_date": self.mostly(
                    day - timedelta(self.randrange(4500)),
                    [None, day, day + timedelta(1)],
                    0.1,
                ),
                "tenure_qtr": self.mostly(self.randrange(40), [None, -1, 0], 0.1),
                **self.features(),
                "premium_usd": self.mostly(800.0, [*EDGE_CASE_NUMBERS, -1.0, 0.0], 0.1),
                "paid_to_date": (
                    None
                    if day == RUN_DATES[1]
                    else self.mostly(self.day_before(day), [None])
                ),
            }
            for snapshot_id, day in enumerate(self.choices(RUN_DATES, k=1200))
        )

    def payments(self):
        return self.with_repeats(
            {
                "payment_id": payment_id,
                "policy_id": self.mostly(self.policy_id(), [None], 0.03),
                "entry_type": self.choice(
                    ["paid", "missed", "missed", "reversed", "reinstated", "Paid", None]
                ),
                "entry_date": day,
                "recorded_at": self.moment_after(day, [-3, 0, 0, 1, 200]),
                "amount_cents": self.choice([None, 0, 1250, -300, 2**40]),
            }
            for payment_id, day in enumerate(
                map(self.day_before, self.choices(RUN_DATES, k=1200))
            )
        )

    def service_events(self):
        event_types = [
            "call",
            " CALL ",
            "Complaint",
            "portal",
            "change_request",
            "call\t",
            "letter",
            None,
        ]
        return self.with_repeats(
            {
                "event_id": event_id,
                "policy_id": self.mostly(self.policy_id(), [None], 0.03),
                "event_type": self.choice(event_types),
                "occurred_at": self.moment_after(day, [0]),
                "recorded_at": self.moment_after(day, [-3, 0, 1, 200]),
            }
            for event_id, day in enumerate(
                map(self.day_before, self.choices(RUN_DATES, k=800))
            )
        )

    def terminations(self):
        return self.with_repeats(
            {
                "notice_id": notice_id,
                "policy_id": self.policy_id(),
                "cause": self.choice(
                    ["lapse", "lapse", "surrender", "death", "rescinded", "Lapse", None]
                ),
                "effective_date": self.mostly(
                    day + timedelta(self.choice(HORIZON_EDGES)), [None], 0.1
                ),
                "reported_at": self.moment_after(day, [-30, 0, 0, 1]),
            }
            for notice_id, day in enumerate(self.choices(RUN_DATES, k=220))
        )

    def score_log(self):
        runs = [("old", day) for day in RUN_DATES[:-1]] + [
            ("new 2", day) for day in [RUN_DATES[3], date(2008, 3, 31)]
        ]
        return self.with_repeats(
            {
                "run_id": run_id,
                "policy_id": policy_id,
                "model_name": model,
                "as_of_date": day,
                "model_version": str(run_id % 2),
                "lapse_risk": self.mostly(
                    self.score(), [*EDGE_CASE_NUMBERS, -1.0, 1.01], 0.1
                ),
                "scored_at": self.moment_after(day, [0, 1, 2]),
            }
            for run_id, (model, day) in enumerate([*runs, *self.sample(runs, 4)])
            for policy_id in self.sample(
                range(1, 2 * N_POLICIES), self.choice([1, 25, 150, 250])
            )
        )

    def score_requests(self):
        edge_cases = [
            None,
            0,
            1.5,
            12.0,
            "7",
            " 7",
            "1e1",
            "x",
            True,
            [1],
            {"a": 1},
            -3,
            "",
        ]
        rows = []
        for _ in range(300):
            fields = {
                "tenure_qtr": self.randrange(1, 40),
                **self.features(),
                "annual_premium": self.gauss(),
            }
            fields = {
                name: self.mostly(value, edge_cases, 0.05)
                for name, value in fields.items()
            }
            payload = json.dumps(
                self.mostly(fields, [{}, [fields], {**fields, "more": [{}]}, 5], 0.1)
            )
            # Span the DST gap: New York skipped from 2:00 to 3:00 on this date.
            received_at = datetime(2008, 3, 9, 1) + timedelta(
                minutes=self.randrange(180)
            )
            rows.append(
                {
                    "received_at": self.mostly(
                        received_at, [datetime(2008, 12, 31, 23, 59, 59, 999999)]
                    ),
                    "caller": self.choice([None, "__NA__", "crm", "CRM"]),
                    "payload": self.mostly(
                        payload,
                        [None, "", payload[:-1], f" {payload}\n", f"{payload} x"],
                        0.1,
                    ),
                }
            )
        return rows

    def holdout_predictions(self):
        event_rates = {
            "train": 0.2,
            "val": 0.3,
            "test": 0.3,
            "no events": 0,
            "all events": 1,
            "lone": 1,
        }
        splits = [*self.choices(list(event_rates)[:-1], [5, 5, 5, 1, 1], k=500), "lone"]
        labels = [int(self.random() < event_rates[split]) for split in splits]
        return [
            {
                "case_id": case_id,
                "model_name": model,
                "split": self.mostly(split, ["train"], 0.02),
                "y_true": self.mostly(label, [2], 0.02),
                "y_prob": self.mostly(self.score(), [*EDGE_CASE_NUMBERS, -0.1], 0.05),
            }
            for case_id, (split, label) in enumerate(zip(splits, labels))
            for model in ("logreg", "network", "third")
        ]

    def products(self):
        rows = [
            ("WL", "WL", 10, 5, 3, 12, 4.0, 300.0, 0.1, 7.5),
            ("UL", "UL", None, None, None, None, None, math.nan, 0.1, 2.0),
            ("T1", "Term", 20, 1, None, 7, 9.0, 250.0, 0.125, 0.0),
            ("T5", "Term", 5, 5, 4, 0, None, 100.0, 0.25, 20.25),
            ("T10", "Term", 30, 10, 7, None, 135.0, 200.0, 0.2, -1.0),
            ("TX", "Term", None, None, None, 12, 3.0, 90.0, 0.5, 3.0),
        ]
        return [dict(zip(TABLE_SCHEMAS["products"], row)) for row in rows]

    def macro_releases(self):
        quarters = [
            date(year, month, 30) for year in range(2003, 2009) for month in (6, 9)
        ]
        publish_dates = [
            self.day_before(day)
            for day in self.choices([date(2004, 5, 30), *RUN_DATES], k=40)
        ]
        releases = sorted({(self.choice(quarters), day) for day in publish_dates})
        indicator_columns = list(TABLE_SCHEMAS["macro_releases"])[2:]
        return [
            {"quarter_end": quarter, "published_on": day}
            | {
                name: self.mostly(self.gauss(), EDGE_CASE_NUMBERS)
                for name in indicator_columns
            }
            for quarter, day in releases
        ]

    def mostly(self, default, edge_cases, edge_case_rate=0.2):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def features(self):
        categories = {
            name: self.mostly(
                self.choice(CATEGORY_VALUES[name]), EDGE_CASE_STRINGS, 0.1
            )
            for name in CATEGORICAL_FEATURES
        }
        return {
            **categories,
            "annual_premium": self.mostly(
                round(self.gauss(), 1), [*EDGE_CASE_NUMBERS, 1 / 3]
            ),
        }

    def policy_id(self):
        return self.mostly(self.randrange(1, 2 * N_POLICIES + 20, 2), [1], 0.33)

    def score(self):
        return self.mostly(
            self.random(), [0.0, 0.07, 0.3, 0.5, 0.5, 0.5, 0.7, 1.0], 0.6
        )

    def day_before(self, day):
        return day - timedelta(
            self.choice([-1, 0, 1, 30, 31, 60, 61, 90, 91, 179, 180])
        )

    def moment_after(self, day, day_offsets):
        return datetime.combine(
            day + timedelta(self.choice(day_offsets)), self.choice([time.min, time.max])
        )

    def with_repeats(self, rows):
        rows = list(rows)
        return rows + self.choices(rows, k=len(rows) // 10) + [rows[0]] * 50
