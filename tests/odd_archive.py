"""Generate a random archive from low-cardinality values, so ties, nulls, duplicates and boundary cases are common.

All payloads and documents are synthetic, and many are deliberately malformed.
"""

import json
from datetime import date, timedelta
from decimal import Decimal
from random import Random

from filinglake.sources.dictionary import STANDARD_METRICS
from tests.archives import utc_timestamp

HOT_CIK = 7
CIKS = [*range(1, 31), 12345678901]
TICKERS = [
    *"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "a",
    " A",
    "B/WS",
    "C.U",
    "D_1",
    "007",
    'E"%=:',
    "",
    None,
]
AMOUNTS = [
    "0",
    "0",
    "1",
    "-1",
    "40",
    "59",
    "60",
    "97",
    "99",
    "100",
    "-100",
    "12.5",
    "101",
    "30000",
    "123456789012.25",
]
FORMS = ["10-K", "10-K", "10-K", "10-K/A", "10-Q", "10-Q/A", "10-k", "8-K", None]
FILED = [
    "2020-01-03",
    "2020-01-04",
    "2021-3-5",
    "2022-03-05",
    "2023-03-05",
    "2024-01-03",
    "2024-03-05",
    "2025-01-02",
]
BAD_DATES = [
    None,
    "",
    "2023-02-29",
    "2023-03",
    " 2023-03-05",
    "2023-03-05\n",
    "03/05/2023",
    "2023-03-05T00:00",
]
ACCESSION_NUMBERS = [f"9-{number}" for number in range(10, 17)] + ["91-0"]
TIMESTAMPS = [
    "2022-06-01T12:00",
    "2022-12-31T23:59",
    "2024-09-30T23:59",
    "2024-10-01T00:00",
    "2024-10-01T09:00",
]
NAMES = [
    "Tools",
    "tools!",
    "Café",
    "North <b>America</b>",
    "X",
    "Total",
    "TotalCare",
    'a,"b"\nc',
    "--",
    "\U0001f600",
    "d\r\ne",
]
CELLS = [
    "$100",
    "97",
    "(3)",
    "1,234(1)",
    "$",
    "",
    "n.a.",
    "1.2.3",
    "12.",
    "&minus;5",
    "0",
    "2023",
    "&nbsp;60&nbsp;",
    "9" * 30,
]
TITLES = [
    "Segment Information",
    "Reportable segments",
    "Revenue by&#32;Region",
    "GEOGRAPHIC REVENUE",
    "Taxes",
    "Segment\ndata",
]
LINE_NAMES = [
    "Tools",
    "Tool",
    "Toolkit",
    "Cafe",
    "Café",
    "Boats",
    "Ships",
    "Shops",
    "Land",
    " total",
    "-",
    None,
]
SPANS = ["2", "2", "'3'", '"02"', '" 2"', "0", "1000", "1001", '"100%"', "''"]
CELL_FRAGMENTS = [
    "",
    "",
    "Tools",
    "FY<br>2023",
    "12023",
    "2022<sup>(1)</sup>",
    "7",
    "($000s)",
    "Billions; millions",
    "&nbsp;",
]


def make_edge_case_tables(seed):
    gen = RandomDataGenerator(seed)
    return {
        "company_tickers": [
            gen.registry_entry() | {"entry_no": entry_no}
            for entry_no in gen.sample(range(200), 90)
        ],
        "registry_files": [gen.registry_file(file_id) for file_id in range(24)],
        "report_requests": [gen.request(request_id) for request_id in range(120)],
        "submissions": gen.fetches(120, lambda: {"body": gen.body(gen.submissions())}),
        "company_facts": gen.fetches(
            120, lambda: {"body": gen.body(gen.company_facts())}
        ),
        "filing_documents": gen.fetches(1200, gen.document),
        "fact_feed": gen.feed(24_000),
        "table_labels": [gen.label(label_id) for label_id in range(200)],
        "filing_series": [gen.notice(entry_id) for entry_id in range(20)],
        "archived_reports": [
            gen.archived_report(report_id) for report_id in range(600)
        ],
        "name_synonyms": [
            {"name_key": key, "meaning": "Boats"} for key in ("boats", "ships", "x")
        ],
        "report_exhibits": [gen.exhibit(exhibit_id) for exhibit_id in range(400)],
    }


class RandomDataGenerator(Random):
    def mostly(self, default, alternatives=(None,), chance=0.1):
        return self.choice(alternatives) if self.random() < chance else default

    def cik(self):
        return self.mostly(self.choice(CIKS), [HOT_CIK], 1 / 3)

    def body(self, payload):
        text = json.dumps(payload, indent=self.choice([None, 1]))
        malformed_bodies = [
            None,
            "",
            "{}",
            "null",
            text[:-1],
            text[: len(text) // 2],
            text + "}",
            text + text,
            f"[{text}]",
            "<html>",
        ]
        return self.mostly(text, malformed_bodies)

    def fetches(self, num_rows, make_content):
        return [
            {
                "fetch_id": fetch_id,
                "cik": self.cik(),
                "fetched_at": utc_timestamp(self.choice(TIMESTAMPS)),
                "http_status": self.mostly(200, [None, 503]),
                **make_content(),
            }
            for fetch_id in self.sample(range(num_rows), num_rows)
        ]

    def registry_entry(self):
        title = self.choice(["Acme", ' Acme, "Two"\nLines ', "Société", "", None])
        return {
            "cik": self.mostly(self.cik()),
            "ticker": self.choice(TICKERS),
            "title": title,
        }

    def registry_file(self, file_id):
        entries = [self.registry_entry() for _ in range(self.randrange(5))]
        body = self.body(
            {
                str(9 - key): entry | {"cik_str": entry["cik"]}
                for key, entry in enumerate(entries)
            }
        )
        return {
            "file_id": file_id,
            "snapshot_date": date(self.randrange(2019, 2024), 12, 31),
            "body": body,
        }

    def request(self, request_id):
        return {
            "request_id": request_id,
            "ticker": self.choice([*TICKERS, "NOBODY"]),
            "years_back": self.choice([None, 0, 1, 5, 10, -1]),
            "requested_at": utc_timestamp(self.choice(TIMESTAMPS)),
        }

    def label(self, label_id):
        kind = self.choice(["segment", "geographic", "other", None])
        return {
            "label_id": label_id,
            "fetch_id": self.randrange(200),
            "table_pos": self.randrange(4),
            "kind": kind,
        }

    def notice(self, entry_id):
        folder = self.choice(ACCESSION_NUMBERS).replace("-", "")
        return {
            "entry_id": entry_id,
            "cik": HOT_CIK,
            "accession_folder": folder,
            "series_id": self.series(),
        }

    def series(self):
        return self.choice([None, 1, 2])

    def archived_report(self, report_id):
        cik, year = self.cik(), self.randrange(2014, 2021)
        years = range(year - self.randrange(2), year + 1)
        items = [
            {
                "kind": "segment",
                "name": name,
                "year": item_year,
                "value": Decimal(self.choice(AMOUNTS[:11])),
            }
            for name in self.choices(LINE_NAMES, k=self.randrange(5))
            for item_year in years
        ]
        lines = [
            self.mostly(
                {name: self.mostly(value, chance=0.02) for name, value in item.items()}
            )
            for item in items
        ]
        return {
            "report_id": report_id,
            "cik": cik,
            "series_id": self.series() if cik == HOT_CIK else None,
            "filing_date": date(year + 1, 3, 5),
            "lines": self.mostly(lines),
        }

    def exhibit(self, exhibit_id):
        make_table = self.choice(
            [self.spanned_table, self.spanned_table, self.typed_table]
        )
        html = self.mostly("".join(make_table() for _ in range(self.randrange(4))))
        folder = self.choice(ACCESSION_NUMBERS).replace("-", "")
        return {
            "exhibit_id": exhibit_id,
            "cik": self.cik(),
            "accession_folder": folder,
            "html": html,
        }

    def spanned_table(self):
        def make_cell():
            names = self.sample(
                ["rowspan", "COLSPAN", "data-rowspan", "title"], self.randrange(3)
            )
            attributes = "".join(f" {name}={self.choice(SPANS)}" for name in names)
            content = (
                self.spanned_table()
                if self.random() < 0.03
                else self.choice(CELL_FRAGMENTS)
            )
            return f"<td{attributes}>{content}{self.mostly('</td>', ['', '<sup>', '</tr>', '<!-- -->!</td>'])}"

        rows = (
            "".join(make_cell() for _ in range(self.randrange(5)))
            for _ in range(self.randrange(6))
        )
        body = "".join(f"<tr>{row}{self.mostly('</tr>', [''])}" for row in rows)
        return f"<h3>{self.choice(TITLES)}</h3>{self.choice(CELL_FRAGMENTS)}<table>{body}</table>"

    def typed_table(self):
        parts = [
            *TITLES[:4],
            *CELL_FRAGMENTS[2:5],
            "2021",
            "in thousands",
            " ",
            "  ",
            "  ",
            "    ",
            "\t",
            "\xa0",
        ]
        lines = (
            "".join(self.choices(parts, k=self.randrange(6)))
            for _ in range(self.randrange(9))
        )
        return self.choice(["\n", "\r\n"]).join(lines)

    def submissions(self):
        error_rate = self.choice([0, 0, 0.15])
        factories = {
            "form": lambda: self.choice(FORMS),
            "filingDate": lambda: self.mostly(
                self.choice(FILED), BAD_DATES, error_rate
            ),
            "reportDate": lambda: self.choice(["2020-12-05", "2022-12-31", "", None]),
            "accessionNumber": lambda: self.mostly(
                self.choice(ACCESSION_NUMBERS), [None, ""], error_rate
            ),
            "primaryDocument": lambda: self.mostly("k.htm", [None, ""], error_rate),
        }
        arrays = {
            name: [factory() for _ in range(self.mostly(20, [0, 15, 25], error_rate))]
            for name, factory in factories.items()
        }
        recent = {
            name: self.mostly(array, chance=error_rate)
            for name, array in arrays.items()
        }
        return {
            "sic": self.choice(["10", "10", "20", "", None]),
            "filings": {"recent": recent},
        }

    def company_facts(self):
        error_rate = self.choice([0, 0, 0.05])
        tags = [
            tag for alternatives in STANDARD_METRICS.values() for tag in alternatives
        ] + ["Goodwill"]
        us_gaap = {
            tag: self.mostly(self.concept(error_rate), [None, {}, {"units": {}}], 0.03)
            for tag in tags
        }
        return {
            "facts": {
                "ifrs-full": {"Assets": self.concept(error_rate)},
                "dei": None,
                "us-gaap": us_gaap,
            }
        }

    def concept(self, error_rate):
        units = self.choice([["USD"], ["USD"], ["JPY", "EUR"], ["EUR", "USD"]])
        return {
            "units": {
                unit: self.mostly(
                    [self.figure(error_rate) for _ in range(12)], [[], None], 0.04
                )
                for unit in units
            }
        }

    def figure(self, error_rate):
        return {
            "start": self.choice([None, "2022-01-01", "2022-1-1", "soon"]),
            "end": self.mostly(
                self.choice(["2021-12-31", "2022-12-31"]), BAD_DATES, error_rate
            ),
            "filed": self.mostly(self.choice(FILED), BAD_DATES, error_rate),
            "val": self.mostly(
                json.loads(self.mostly("0", AMOUNTS, 0.6)), chance=error_rate
            ),
            "accn": self.mostly(self.choice(ACCESSION_NUMBERS)),
            "fy": self.mostly(self.choice([2020, 2021, 2022, 2024])),
            "fp": self.mostly("FY", ["Q1", "Q3", "fy", None], 0.2),
            "form": self.choice(FORMS),
        }

    def document(self):
        html = "".join(self.section() for _ in range(self.randrange(2, 6)))
        return {
            "accession_folder": self.choice(ACCESSION_NUMBERS).replace("-", ""),
            "document_name": self.mostly("k.htm", ["exhibit 1%.htm"]),
            "html": self.mostly(
                html,
                [None, "", "plain text", html[: html.find(">", len(html) // 2) + 1]],
            ),
        }

    def section(self):
        title = self.choice(TITLES)
        heading = self.choice(
            [
                f"<h2>{title}</h2>",
                f"<P><b>{title}</b></p>",
                f"<p>Note <b>{title}</b></p>",
                "",
            ]
        )
        years = self.choices(
            ["2020", "2021", "2022", "2024", "0999", "FY2022"], k=self.randrange(1, 4)
        )
        rows = [
            [self.choice(["(In Millions)", "in thousands", ""])]
            for _ in range(self.choice([0, 0, 0, 1, 1, 4, 5]))
        ]
        rows.append([self.choice(["", "", title, "2021"]), *years])
        rows += [
            [self.choice(NAMES), *self.choices(CELLS, k=self.mostly(len(years), [0]))]
            for _ in range(self.randrange(8))
        ]
        closing_tag = self.mostly("</td>", ["", "</font></TD>"])
        table = "".join(
            "<tr>"
            + "".join(f"<td title='>'>{cell}{closing_tag}" for cell in row)
            + "</tr>"
            for row in rows
        )
        table = self.mostly(
            f"<table>{table}</table>",
            [f"<table><tr><td><table>{table}</table></td></tr></table>"],
        )
        return self.mostly(
            f"<div>{heading}{table}</div>", [heading + table, f"<!-- {table} -->"], 0.2
        )

    def feed(self, num_rows):
        records = [self.record(record_id) for record_id in range(num_rows)]
        for record in records[::3]:
            record |= self.year_end_figure()
        return self.sample(records + records[::20], num_rows + len(records[::20]))

    def year_end_figure(self):
        """Return fiscal year-end field overrides, so that many years have enough metrics for ratios and models."""
        year = self.randrange(2019, 2024)
        return {
            "fy": year,
            "start_date": None,
            "end_date": date(year + 1, 1, 20),
            "filed": date(year + 1, 3, 1),
        }

    def record(self, record_id):
        year = self.randrange(2019, 2024)
        quarter = self.choice([1, 2, 3, 4, 4, 4])
        end = date(year, 1, 1) + timedelta(
            91 * quarter + self.mostly(0, [-12, -11, 9, 10, 16, 17])
        )
        period_days = self.mostly(
            self.choice([91, 91 * quarter]), [79, 80, 100, 101, 349, 350, 380, 381]
        )
        filed = end + timedelta(self.mostly(self.choice([40, 40, 400]), [-1, 0, 550]))
        fields = {
            "cik": self.cik(),
            "accn": self.choice(
                [*ACCESSION_NUMBERS, f"{filed}", f"{filed}", f"{filed}"]
            ),
            "taxonomy": self.mostly("us-gaap", ["ifrs-full"], 0.02),
            "tag": self.choice(self.choice(list(STANDARD_METRICS.values()))),
            "unit": self.mostly("USD", ["USD/shares", "usd"]),
            "val": Decimal(self.mostly(self.choice(AMOUNTS[:-1]), range(10, 900), 0.4)),
            "start_date": self.mostly(end - timedelta(period_days), chance=0.3),
            "end_date": end,
            "filed": filed,
            "fy": self.mostly(year, [year + 1]),
            "fp": self.mostly("FY", ["Q1"]),
            "form": self.choice(FORMS),
        } | self.mostly({}, [{"taxonomy": "dei", "tag": "EntityPublicFloat"}], 0.01)
        received_at = utc_timestamp(
            self.mostly(f"{filed + timedelta(self.randrange(4))}T23:30", TIMESTAMPS)
        )
        fields_with_nulls = {
            name: self.mostly(value, chance=0.005) for name, value in fields.items()
        }
        return {"record_id": record_id, "received_at": received_at, **fields_with_nulls}
