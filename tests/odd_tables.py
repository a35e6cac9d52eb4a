"""Generate small input tables dominated by edge-case values, ties and duplicates.

All data is synthetic, including the malformed JSON and CSV. Values are sampled from short lists
so that keys collide often, and the data is skewed: one hospital has about a third of the rows.
"""

import csv
import io
import json
import random
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import EARLIER, create_arrow_table
from wardstar.schemas import INPUT_TABLES

MISSING = [None, "", "N/A", "Not Available"]
STORED_PROVIDERS = [f"{number:03d}" for number in range(1, 25)]
PROVIDERS = (
    STORED_PROVIDERS + ["001"] * 16 + ["1", " 001", "n/a", "900", "901", "é", "x" * 11]
)
MEASURES = {
    "RA": ("Readmission with CAUTI", "Readmission"),
    "RB": ("Readmission with CAUTI", "Readmission"),
    "IA": ("Fall precautions", "Infection"),
    "IB": ("Urinary infection", "Infection"),
    "MO": ("Deaths " + "é" * 300, "Mortality"),
    "NN": (None, None),
}
DAYS = [
    date(2017, 12, 31),
    date(2018, 1, 1),
    date(2020, 2, 29),
    date(2020, 3, 1),
    date(2021, 2, 1),
    date(2023, 9, 30),
    date(2023, 10, 1),
    date(2024, 6, 15),
    date(2026, 12, 31),
    date(2027, 1, 1),
    None,
]
# The second timestamp falls in the daylight saving time gap in America/New_York.
TIMES = [
    datetime(2025, 3, 9, 3, 15),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 12, 26, 23, 59, 59, 999_999),
    datetime(2025, 12, 27),
    datetime(2025, 12, 30, 6, 45),
]
NUMBERS = [
    "0",
    "-1",
    ".5",
    "2.5",
    "-2.5",
    "27.",
    " 12.5 ",
    "1e3",
    "+3E-1",
    "28.5",
    "15",
    "15",
]
INVALID_NUMBERS = [
    "1,204",
    "14%",
    "1d",
    "NaN",
    "Infinity",
    "1e999",
    "0x10",
    "1_0",
    "١",
    "\t1",
    ".",
]
DATES = [f"{day.month}/{day.day:02d}/{day.year}" for day in DAYS if day]
INVALID_DATES = [
    "2020-07-01",
    "02/30/2020",
    "07/01/20",
    " 7/1/2020",
    "13/1/2020",
    "1/1/0000",
]

HOSPITAL_VALUES = {
    "hospital_name": [
        "Mercy",
        "Mercy",
        "Mercy ",
        "MERCY",
        'St. "Ann", East',
        "ｚ",
        "😀",
        "n" * 201,
    ],
    "address": [f"{number} Elm St" for number in range(60)],
    "city": ["Oak", "oak", "Back\\slash"],
    "state": ["TX", "TX", "tx", "T.X.", "NY", "OH", "PR"],
    "zip_code": ["00501", "501", "00501-12345"]
    + [f"{number:05d}" for number in range(20)],
    "county_name": ["Ash", " "],
    "phone_number": [f"555-{number:04d}" for number in range(900)],
    "hospital_type": ["General", "Rural"],
    "hospital_ownership": ["Public", "Nonprofit, private"],
}
RESULT_VALUES = {
    "measure_id": [*MEASURES, *MEASURES, "ra", "NEW", "NAMELESS"],
    "measure_name": [
        "Death after infection",
        "CLABSI",
        "a complication",
        "Zeal",
        "re-admission",
    ],
    "score": NUMBERS * 3 + INVALID_NUMBERS,
    "sample": NUMBERS + INVALID_NUMBERS + ["1e19"],
    "footnote": ["See note", "f" * 501],
    "start_date": DATES * 3 + INVALID_DATES,
    "end_date": DATES + INVALID_DATES,
}
MEASURE_NAME_OVERRIDES = {
    "NAMELESS": MISSING,
    "RA": ["All READMISSIONS", "Zeal"],
    "RB": ["readmission"],
}
BAD_BODIES = [
    None,
    "",
    "null",
    "[]",
    "<html>Busy</html>",
    '{"results": [{"provider_id": "001"',
    '{"results": [{"provider_id": "001"}]} and more',
    '{"results": [{"provider_id": "001"}, null]}',
    '{"results": [{"provider_id": "001"}, 7], "count": 2}',
    '{"results": {"provider_id": "001"}}',
    '{"results": "none"}',
    "{'results': []}",
]
MINIMAL_BODIES = [
    "{}",
    '{"results": null, "count": 0}',
    '{"results": [{}], "count": "1"}',
]


class _RandomRowGenerator(random.Random):
    def cell(self, options):
        return self.choice(MISSING if self.random() < 0.12 else options)

    def delivered(self, column_values):
        row = {name: self.cell(options) for name, options in column_values.items()}
        if row.get("measure_id") in MEASURE_NAME_OVERRIDES:
            row["measure_name"] = self.cell(MEASURE_NAME_OVERRIDES[row["measure_id"]])
        return {"provider_id": self.cell(PROVIDERS), **row}

    def deliveries(self, column_values, count):
        rows = [
            {**self.delivered(column_values), "fetched_at": self.choice(TIMES)}
            for _ in range(count)
        ]
        return rows + self.choices(rows, k=count // 4)

    def hospital(self, key, provider_id):
        attributes = {
            name: self.choice([*options[:8], None])
            for name, options in HOSPITAL_VALUES.items()
        }
        region = self.choice(["South", "South", "West", "south", "A/B=é ", "", None])
        audit_fields = {
            "is_active": key % 2 == 0,
            "created_at": EARLIER,
            "updated_at": EARLIER,
        }
        return dict(
            attributes,
            hospital_key=key,
            provider_id=provider_id,
            region=region,
            **audit_fields,
        )

    def fact(self, key):
        start = self.choice(DAYS)
        default_date_key = int(f"{start or EARLIER:%Y%m%d}")
        return {
            "encounter_key": key * 3,
            "hospital_key": self.choice(
                [2] * 14 + list(range(2, 46, 2)) + [3, 49, 50, 60, None]
            ),
            "diagnosis_key": self.choice([1, 1, 2, 3, 3, 4, 5, 6, 7, 8, None]),
            "date_key": self.choice(
                [default_date_key] * 12 + [20210229, 20201301, 20200100, -1, None]
            ),
            "score": self.choice([0.0, 0.285, 2.5, 15.0, 15.0, -1.0, None]),
            "sample_size": self.choice([0, 3, 3, -2, None]),
            "readmission_rate": self.choice([0.0, 0.125, 0.285, None]),
            "avg_los_days": self.choice([0.0, 2.25, 7.0, None]),
            "cauti_index": self.choice([0.0, 1.0005, None, None]),
            "encounter_volume": self.choice([0, 0, 7, 2**40, None]),
            "period_start": start,
            "period_end": self.choice([start, start, self.choice(DAYS)]),
            "loaded_at": self.choice(
                [datetime(2019, 1, 31, 23), datetime(2025, 7, 1), EARLIER]
            ),
        }

    def stay_report(self):
        return {
            "provider_id": self.choice([*PROVIDERS, None]),
            "measure_id": self.choice([*MEASURES, None]),
            "period_start": self.choice(DAYS),
            "los_days": self.choice(
                [2.25, 7.0, 1e9, 0.0, -1.0, float("nan"), float("inf"), None]
            ),
            "reported_at": self.choice(TIMES),
        }

    def record(self, column_values):
        format_name = self.choice(
            [str, str.upper, lambda name: name.replace("_", " ").title()]
        )
        record = {
            format_name(k): v
            for k, v in self.delivered(column_values).items()
            if self.random() < 0.95
        }
        if self.random() < 0.2:
            record[self.choice(["City/Town", "a.b`c", "footnote ", "fetched-at"])] = (
                self.choice([True, 7, None, "x"])
            )
        if format_name("score") in record and self.random() < 0.2:
            record[format_name("score")] = self.choice([12, 2.5, False])
        return record

    def page(self, page_id):
        dataset = self.choice(
            ["hospital_general", "complications_deaths"] * 4 + ["other"]
        )
        column_values = (
            HOSPITAL_VALUES if dataset == "hospital_general" else RESULT_VALUES
        )
        payload = {
            "results": [self.record(column_values) for _ in range(self.randrange(9))],
            "count": self.choice([4, 12, 12.5, "12", None]),
        }
        body = json.dumps(
            payload, indent=self.choice([None, 1]), ensure_ascii=page_id % 2
        )
        edge_case_bodies = (BAD_BODIES + MINIMAL_BODIES) * 2
        return {
            "page_id": page_id,
            "download_id": self.randrange(20),
            "dataset": dataset,
            "page_offset": self.choice([0, 8, 16]),
            "http_status": self.choice([200] * 9 + [399, 400, 503]),
            "fetched_at": self.choice(TIMES),
            "body": (
                edge_case_bodies[page_id] if page_id < len(edge_case_bodies) else body
            ),
        }

    def csv_line(self, line_id):
        fields = list(self.delivered({**HOSPITAL_VALUES, **RESULT_VALUES}).values())
        fields = self.choice([fields] * 12 + [[], fields[:-1], [*fields, ""]])
        buffer = io.StringIO()
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        source_location = {
            "file_name": f"extract_{line_id // 50}.csv",
            "line_no": line_id % 50 + 1,
        }
        return {"line_id": line_id, **source_location, "line_text": buffer.getvalue()}


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _RandomRowGenerator(seed)
    logins = ["ana", "Ana", "ben", "cy", "dee", None]
    regions = ["South", "West", "West ", "", "Atlantis", None]
    return {
        "dim_hospital": [
            generator.hospital(2 * int(provider_id), provider_id)
            for provider_id in STORED_PROVIDERS
        ],
        "dim_diagnosis": [
            dict(
                diagnosis_key=key,
                measure_id=m,
                measure_name=name,
                category=c,
                created_at=EARLIER,
            )
            for key, (m, (name, c)) in enumerate(MEASURES.items(), start=1)
        ],
        "fact_encounters": [generator.fact(key) for key in range(1, 900)],
        "hospital_general": generator.deliveries(HOSPITAL_VALUES, 120),
        "complications_deaths": generator.deliveries(RESULT_VALUES, 700),
        "los_reports": [generator.stay_report() for _ in range(500)],
        "source_pages": [generator.page(page_id) for page_id in range(160)],
        "quality_csv_lines": [generator.csv_line(line_id) for line_id in range(300)],
        "user_regions": [
            {
                "user_login": generator.choice(logins),
                "region": generator.choice(regions),
            }
            for _ in range(14)
        ],
    }


def write_tables(
    output_dir: Path, tables: dict[str, list[dict]], files: int = 3
) -> str:
    """Write each input table as a directory of Parquet files. Omitted tables are written empty."""
    for name, schema in INPUT_TABLES.items():
        (output_dir / f"{name}.parquet").mkdir()
        for part_index in range(files):
            part = create_arrow_table(schema, tables.get(name, [])[part_index::files])
            pq.write_table(
                part, output_dir / f"{name}.parquet" / f"part-{part_index}.parquet"
            )
    return str(output_dir)
